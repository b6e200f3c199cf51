"""Fuzz test the column expressions against plain Python reference implementations on thousands of random strings."""

import random
import re
import string
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import groupby
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from citescope.functions import cells, social, urls
from citescope.functions.domains import PublicSuffixes
from citescope.functions.labels import category_label
from citescope.functions.text import WHITE_SPACE, casing_rank
from tests.rows import evaluate


def generate_fuzz_strings(
    *tokens: str, longest: int = 7, joined_by: str = ""
) -> list[str]:
    rng = random.Random(1)
    return sorted(
        {
            joined_by.join(rng.choices(tokens, k=rng.randint(1, longest)))
            for _ in range(6000)
        }
    )


def assert_matches_reference(spark, expression, reference_fn, texts):
    actual = evaluate(spark, expression, texts)
    assert [
        (text, actual[text], reference_fn(text))
        for text in texts
        if actual[text] != reference_fn(text)
    ][:5] == []


def url_parts(url):
    rest, _, query = url.strip(WHITE_SPACE).partition("#")[0].partition("?")
    scheme, colon, after_scheme = rest.partition(":")
    if (
        colon
        and scheme[:1].isalpha()
        and set(scheme) <= set(string.ascii_letters + string.digits + "+.-")
    ):
        rest = after_scheme
    host = None
    if rest.startswith("//"):
        authority, slash, rest = rest[2:].partition("/")
        host = authority.rpartition("@")[2].partition(":")[0].lower()
        rest = slash + rest
    *parent_segments, last_segment = rest.split("/")
    segments = [*parent_segments, last_segment.partition(";")[0]]
    value = next(
        (pair[2:] for pair in query.split("&") if pair.startswith("v=") and pair[2:]),
        None,
    )
    if value and all(
        re.match("[0-9A-Fa-f]{2}", escape) for escape in value.split("%")[1:]
    ):
        value = unquote_plus(value)
    return (
        host or None,
        "/".join(segments) or None,
        [segment for segment in segments if segment],
        value,
    )


def test_url_parsing_matches_reference(spark):
    tokens = [
        "https://",
        "//",
        "Host.Example",
        "é",
        "?v=",
        "&v=",
        "%C3%A9",
        "%2",
        "%-1",
    ]
    parts = F.struct(
        urls.extract_host("x"),
        urls.path("x"),
        urls.extract_path_segments("x"),
        urls.extract_query_param("x", "v"),
    )
    assert_matches_reference(
        spark,
        parts,
        url_parts,
        generate_fuzz_strings(*tokens, *"/:@;?#&+v1 \n ", longest=9),
    )


def photo_parts(path):
    first, second, third = [*filter(None, path.split("/")), None, None, None][:3]
    is_marker = [
        (segment or "").lower() in social.POST_MARKERS for segment in (first, second)
    ]
    if is_marker[0] and second:
        return "post", second, None
    if is_marker[1] and third:
        return "post", third, first
    if first and not is_marker[0] and first.lower() not in social.PHOTO_SITE_PAGES:
        return "profile", None, first
    return "other", None, None


def test_photo_paths_are_classified_as_post_profile_or_other(spark):
    segments = F.array_remove(F.split("x", "/"), "")
    parts = (
        extract(segments)
        for extract in (
            social.photo_url_type,
            social.photo_shortcode,
            social.photo_username,
        )
    )
    paths = generate_fuzz_strings(
        "", "p", "REEL", "reels", "Explore", "Name", " ", longest=4, joined_by="/"
    )
    assert_matches_reference(spark, F.struct(*parts), photo_parts, paths)


SUFFIX_RULES = ["a", "b.a", "*.c", "!b.c", "*.*.b", "!a.a.a.b", "c.*.a"]


def suffix_and_domain(host):
    labels, matches = host.split("."), []
    for rule in SUFFIX_RULES:
        rule_labels = rule.removeprefix("!").split(".")
        if len(rule_labels) <= len(labels) and all(
            rule_label in ("*", label)
            for rule_label, label in zip(rule_labels[::-1], labels[::-1])
        ):
            matches.append((rule.startswith("!"), len(rule_labels)))
    if not matches:
        return None, (
            host if len(labels) == 4 and all(map(str.isdigit, labels)) else labels[-1]
        )
    is_exception, length = max(matches)
    return tuple(
        ".".join(labels[-count:])
        for count in (length - is_exception, length - is_exception + 1)
    )


def test_prevailing_suffix_rule_determines_domain(spark):
    suffixes = PublicSuffixes(SUFFIX_RULES)
    hosts = [
        host
        for host in generate_fuzz_strings(*"abc1é", "", longest=5, joined_by=".")
        if host and not host.endswith(".")
    ]
    assert_matches_reference(
        spark,
        F.struct(suffixes.suffix("x"), suffixes.domain("x")),
        suffix_and_domain,
        hosts,
    )


def label(key):
    words = [word for word in re.split(f"[_{WHITE_SPACE}]", key.lower()) if word]
    if words in (["earned", "institutions"], ["institution"]):
        return "Institutions"
    capitalised = (
        "".join("".join(run).capitalize() for _, run in groupby(word, str.isalpha))
        for word in words
    )
    return " ".join("PR" if word == "Pr" else word for word in capitalised) or None


def test_labels_capitalise_each_run_of_letters(spark):
    tokens = [
        "pr",
        "PR",
        "earned",
        "Institutions",
        "institution",
        "media",
        "wire",
        "ÉTÉ",
        "岚",
    ]
    assert_matches_reference(
        spark,
        category_label("x"),
        label,
        generate_fuzz_strings(*tokens, *"__ \t -'2$", longest=5),
    )


def spelling(name):
    letters = [c for c in name if c.isalpha()]
    rest = name[1:]
    if (
        name[0].isupper()
        and any(map(str.islower, rest))
        and not any(map(str.isupper, rest))
    ):
        return 0
    if letters and all(map(str.isupper, letters)):
        return 2
    return 3 if letters and all(map(str.islower, letters)) else 1


def test_casing_rank_matches_reference(spark):
    assert_matches_reference(
        spark,
        casing_rank("x"),
        spelling,
        generate_fuzz_strings(*"AaÉéЖж岚3 \n", longest=4),
    )


def day(cell):
    date_str = cell.strip(WHITE_SPACE)[:10]
    try:
        return (
            date.fromisoformat(date_str)
            if re.fullmatch(r"....-..-..", date_str)
            else None
        )
    except ValueError:
        return None


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    texts = generate_fuzz_strings(
        "2024",
        " 2026",
        "0000",
        "02",
        "12",
        "29",
        "31T08",
        "1",
        "٠٢",
        "+1",
        longest=3,
        joined_by="-",
    )
    assert_matches_reference(spark, cells.day("x"), day, texts)


def exact_number(cell):
    number_str = cell.strip(WHITE_SPACE)
    if not set(number_str) <= set("0123456789+-.eE"):
        return None
    try:
        # Short-circuit on zero, whose exponent may be too large for `Decimal`.
        return float(number_str) and Decimal(number_str).quantize(
            Decimal("1e-16"), ROUND_HALF_UP, Context(prec=38)
        )
    except (ArithmeticError, ValueError):
        return None


def test_number_parsing_matches_decimal_rounding(spark):
    texts = generate_fuzz_strings(
        "0",
        "5",
        "99999999999",
        "0000000000000000",
        "e-17",
        "E21",
        *"+-.. ed_",
        longest=5,
    )
    assert_matches_reference(spark, cells.exact_number("x"), exact_number, texts)
