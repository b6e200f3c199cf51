"""Tests for URL filtering. All hosts are fictional."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from citescope.llm import queries
from citescope.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_rules_df,
    mine_patterns,
    build_seed_labels,
)
from citescope.sql_definitions import build_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import CLASHING_COLUMNS
from tests.rows import make_df, values

LABELS_SCHEMA = "url string, verdict string"
WORDS = [a + b for a in "cdefgh" for b in "ijklmnop"]


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string").withColumns(
        {name: F.lit(1) for name in CLASHING_COLUMNS}
    )


def test_longest_matching_rule_takes_precedence(spark, capsys):
    long_path = "/de/" + "x/" * 50_000
    expected = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://example.org?to=x://a.com/de/": ("example.org", "", None, ALLOW),
        "ftp://É.com:21/de/": ("É.com:21", "/de/", None, ALLOW),
        f"://com{long_path}": ("com", long_path, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(expected), (None, "https://example.org/en/15"), (8, ""), (8, "")]
    classified_df = classify_urls(
        make_pages_df(spark, rows),
        create_rules_df(spark, queries.URL_RULES),
        mine_patterns(make_df(spark, [], LABELS_SCHEMA)),
    )
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert_same_rows(actual, [(page_id, *expected[url]) for page_id, url in rows])
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_rule_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        (BLOCK, "com", "/ab"),
        (ALLOW, "a.com", "/"),
        (ALLOW, "net", "/"),
        (BLOCK, "NET", "/"),
        (BLOCK, None, None),
    ]
    empty_patterns_df = mine_patterns(make_df(spark, [], LABELS_SCHEMA))
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "x://a.com/ab"), (2, "x://a.net/")]),
        create_rules_df(spark, rules),
        empty_patterns_df,
    )
    assert values(classified_df, "rule", "verdict") == [
        ("a.com/", ALLOW),
        ("net/", BLOCK),
    ]


def test_learns_combinations_when_single_tokens_are_not_predictive(spark, either_plan):
    rng = random.Random(1)

    def make_labeled_url(page_id: int) -> tuple[str, str]:
        host = rng.choice(["free", "news", "shop", "wiki", "luckyspin"])
        path_segment = rng.choice(["prizes", "a", "b"])
        is_blocked = host == "luckyspin" or (host, path_segment) == ("free", "prizes")
        return f"https://{host}.example/{path_segment}/{page_id}", (
            BLOCK if is_blocked else ALLOW
        )

    long_url = "https://long.example/" + "/".join(
        a + b for a in "cdefgh" for b in "ijklmnop"
    )
    train_rows = [make_labeled_url(page_id) for page_id in range(600)]
    held_out = [make_labeled_url(page_id) for page_id in range(600, 800)]
    edge_case_rows = [
        (None, BLOCK),
        ("https://wiki.example/", None),
        *[(long_url, ALLOW)] * 300,
    ]
    patterns_df = mine_patterns(
        make_df(spark, [*train_rows, *edge_case_rows], LABELS_SCHEMA)
    )
    assert values(patterns_df, "pattern", "key") == [
        (["host:free", "path:prizes"], "host:free"),
        (["host:luckyspin"], "host:luckyspin"),
    ]
    unseen_df = make_pages_df(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(held_out)]
    )
    classified_df = classify_urls(unseen_df, create_rules_df(spark, []), patterns_df)
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == [
        verdict for _, verdict in held_out
    ]


def test_learns_token_pair_regardless_of_distance(spark):
    def make_url(host: str, query: str, slug: list[str] = WORDS[:20]) -> str:
        return f"https://{host}.example/{'-'.join(slug)}?{query}=1"

    allowed_urls = [
        make_url("free", "page"),
        make_url("news", "prizes"),
        make_url("news", "page"),
    ]
    train_rows = [
        (make_url("free", "prizes"), BLOCK),
        *((url, ALLOW) for url in allowed_urls),
    ] * 5
    patterns_df = mine_patterns(make_df(spark, train_rows, LABELS_SCHEMA))
    assert values(patterns_df, "pattern", "confidence", "support") == [
        (["host:free", "query:prizes"], 1.0, 0.25)
    ]
    unseen_df = make_pages_df(
        spark,
        [
            (1, make_url("free", "prizes", WORDS[20:])),
            (2, make_url("free", "page", WORDS[20:])),
        ],
    )
    assert values(
        classify_urls(unseen_df, create_rules_df(spark, []), patterns_df),
        "page_id",
        "verdict",
    ) == [(1, BLOCK), (2, ALLOW)]


def test_long_blocked_url_of_allowed_tokens_yields_all_token_pairs(spark):
    train_rows = [
        ("https://a.example/" + "-".join(WORDS), BLOCK),
        *((f"https://a.example/{word}", ALLOW) for word in WORDS),
    ]
    patterns_df = mine_patterns(make_df(spark, train_rows * 2, LABELS_SCHEMA))
    assert values(patterns_df, "pattern") == [
        [f"path:{a}", f"path:{b}"] for a, b in combinations(WORDS, 2)
    ]


def test_patterns_and_metrics_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    train_rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    sizes = [2, 4, 5, 6, 13]
    verdicts = [ALLOW, BLOCK, BLOCK]
    samples = [
        (rng.sample(WORDS[:13], rng.choice(sizes)), rng.choice(verdicts))
        for _ in range(24)
    ]
    for words, verdict in [
        *samples,
        (["x", "y"], BLOCK),
        (["y", "x"], BLOCK),
        (["x"], ALLOW),
        (["y"], ALLOW),
    ]:
        train_rows.append(("https://a.example/" + "/".join(words), verdict))
        tokens = ["host:a", "host:example", *sorted(f"path:{word}" for word in words)]
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if verdict == BLOCK else [])

    confident_itemsets = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 2 and count / total_counts[itemset] >= 0.7
    }
    expected = [
        (
            list(itemset),
            min(itemset, key=lambda token: total_counts[(token,)]),
            blocked_counts[itemset] / total_counts[itemset],
            blocked_counts[itemset] / len(train_rows),
        )
        for itemset in confident_itemsets
        if confident_itemsets.isdisjoint(combinations(itemset, len(itemset) - 1))
    ]
    assert {1, 2, 3} <= {len(row[0]) for row in expected}
    patterns_df = mine_patterns(make_df(spark, train_rows, LABELS_SCHEMA))
    assert values(patterns_df, "pattern", "key", "confidence", "support") == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [])
    rules_df = create_rules_df(spark, queries.URL_RULES)
    assert (
        classify_urls(
            empty_df, rules_df, mine_patterns(build_seed_labels(empty_df, rules_df))
        ).collect()
        == []
    )


def test_query_listed_rules_match_sql_definition(spark, medium_tables):
    classified_df = queries.url_filter(spark, str(medium_tables))
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"),
        build_sql_definition("listed_url_rules"),
        medium_tables,
    )
    assert set(values(classified_df.where("rule IS NULL"), "verdict")) == {ALLOW, BLOCK}
