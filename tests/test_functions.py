"""Tests for column expressions on hand-picked strings. All URLs and accounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from citescope.functions import cells, text, urls
from citescope.functions.domains import PublicSuffixes
from citescope.functions.json_values import parse_object_fields, string_value
from citescope.functions.labels import STANDARD_LABELS, category_label, title_case_label
from citescope.session import session_settings
from tests.rows import evaluate


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, list(expected)) == expected


def test_case_folding_trims_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.folded("x"),
        {f"\t{chr(0xA0)} Éa B{chr(0x3000)}\n": "éa b", " ": "", None: None},
    )
    assert_evaluates_to(
        spark,
        text.is_not_blank("x"),
        {chr(0x2003): False, "": False, None: False, " a": True},
    )


def test_casing_rank_orders_names_by_preferred_casing(spark):
    names_by_rank = [
        ["Acme", "Éclat", "Brand#1"],
        ["AcMe", "907", " Acme", "岚砾"],
        ["ACME", "3M", "A"],
        ["acme"],
        ["", None],
    ]
    assert_evaluates_to(
        spark,
        text.casing_rank("x"),
        {name: rank for rank, names in enumerate(names_by_rank) for name in names},
    )


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2026-02-30",
        "2026-9-1",
        "2026",
        "+2026-09-01",
        "0000-01-01",
        "10/03/2026",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        cells.day("x"),
        {"\t2026-09-01T23:00": date(2026, 9, 1)} | dict.fromkeys(invalid),
    )


def test_parses_only_valid_decimal_numbers(spark):
    invalid = ["0,25", "62%", "NaN", "Infinity", "1d", "0x1p3", "1e999", ".", "", None]
    assert_evaluates_to(
        spark,
        cells.number("x"),
        {" 3. ": 3.0, "-.5": -0.5, "+1E-2": 0.01} | dict.fromkeys(invalid),
    )


def test_exact_numbers_round_half_up_without_casting_to_double(spark):
    expected = {
        "0.12345678901234565": Decimal("0.1234567890123457"),
        "9999999999999999999999.5": Decimal("9999999999999999999999.5"),
        "5e-17": Decimal("1e-16"),
        "1e-17": 0,
        "1e-999999999": 0,
        "0e99": 0,
        "1e22": None,
        "1e999999999": None,
    }
    assert_evaluates_to(spark, cells.exact_number("x"), expected)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Toronto"])
def test_timestamps_parse_to_toronto_local_time_in_any_session_time_zone(spark, zone):
    expected = {
        "2026-11-01T05:30:00Z": datetime(2026, 11, 1, 1, 30),
        "2026-11-01T06:30:00Z": datetime(2026, 11, 1, 1, 30),
        "2026-07-01 12:00:00.25+05:30": datetime(2026, 7, 1, 2, 30, 0, 250000),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        " 2026-10-05 ": datetime(2026, 10, 5),
        "2026-10-05T24:00:00": None,
        "2026-10-05 10:00": None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_evaluates_to(spark, cells.parse_reporting_timestamp("x"), expected)


def test_extracts_url_host_and_path(spark):
    expected = {
        " HTTP://me:a@b@News.Example:80/A b;x/c;y?q=/z#f ": (
            "news.example",
            "/A b;x/c",
        ),
        "//news.example": ("news.example", None),
        "news.example/a|b": (None, "news.example/a|b"),
        "mailto:desk@news.example": (None, "desk@news.example"),
        "https://?x=//y": (None, None),
        "": (None, None),
    }
    assert_evaluates_to(
        spark, F.struct(urls.extract_host("x"), urls.path("x")), expected
    )


def test_extracts_query_param(spark):
    expected = {
        "?a=1&v=&v=x%C3%A9+y&v=z#v=w": "xé y",
        "?v=50%+off": "50%+off",
        "?vv=1&V=2": None,
        "/a#?v=1": None,
    }
    assert_evaluates_to(spark, urls.extract_query_param("x", "v"), expected)


def test_extracts_public_suffix_and_domain(spark):
    suffixes = PublicSuffixes(
        ["example", "co.example", "*.zone.test", "!www.zone.test", "mid.*.test"]
    )
    expected = {
        "a.b.co.example": ("co.example", "b.co.example"),
        "co.example": ("co.example", "co.example"),
        "a.b.c.zone.test": ("c.zone.test", "b.c.zone.test"),
        "a.www.zone.test": ("zone.test", "www.zone.test"),
        "a.b.mid.any.test": ("mid.any.test", "b.mid.any.test"),
        "zone.test": (None, "test"),
        "192.0.2.1": (None, "192.0.2.1"),
        "localhost": (None, "localhost"),
        "": (None, None),
    }
    assert_evaluates_to(
        spark, F.struct(suffixes.suffix("x"), suffixes.domain("x")), expected
    )
    assert_evaluates_to(spark, PublicSuffixes([]).domain("x"), {"a.example": "example"})
    assert_evaluates_to(
        spark,
        PublicSuffixes(["it's", "back\\"]).suffix("x"),
        {"a.it's": "it's", "a.back\\": "back\\"},
    )


def test_category_label_normalization_is_idempotent(spark):
    expected = {
        "earned_media": "Earned Media",
        " pr__WIRE\t": "PR Wire",
        "press_pr": "Press PR",
        "pr-press": "Pr-Press",
        "b2b": "B2B",
        "buyer's": "Buyer'S",
        "études_de_cas": "Études De Cas",
        "EARNED institutions": "Institutions",
        "institution": "Institutions",
        "institution_news": "Institution News",
        "_ _": None,
    }
    assert_evaluates_to(spark, category_label("x"), expected)
    assert_evaluates_to(spark, category_label(category_label("x")), expected)
    assert_evaluates_to(spark, title_case_label("x"), expected | STANDARD_LABELS)


def test_extracts_only_string_fields_from_valid_json_objects(spark):
    invalid = [
        '{"a": 1}',
        '{"a": "x"} y',
        '{"a": "x"}}',
        '{"a": "x",}',
        '{"a": "x"',
        "{'a': 'x'}",
        '[{"a": "x"}]',
    ]
    expected = {
        ' {"a": "x", "b": [1]} ': "x",
        '{"a": "x", "a": "y"}': "y",
    } | dict.fromkeys(invalid)
    assert_evaluates_to(
        spark, string_value(parse_object_fields("x", ["a"])["a"]), expected
    )
