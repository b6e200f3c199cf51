"""Test that sketch estimates stay within their error bounds and pruned searches have no false negatives."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from citescope.periods import SNAPSHOT
from citescope.reports import queries, similarity, sketches
from citescope.sources.datasets import Dataset
from citescope.sources.storage import Location
from citescope.sql_definitions import build_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql_definition
from tests.rows import answer, visibility, write_tables


@pytest.fixture(scope="module")
def long_tail(spark, tmp_path_factory):
    """Write input tables whose URL and score cardinalities far exceed the capacity of any sketch."""
    rng = random.Random(1)

    def generate_url():
        return f"https://a.example/{int(rng.paretovariate(0.15))}"

    answers = [
        answer(*(generate_url() for _ in range(50)), date=f"2026-11-0{seq % 9 + 1}")
        for seq in range(2000)
    ]
    records = [
        visibility("Acme", rng.random(), topic={"name": f"Topic {seq}"})
        for seq in range(20_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tail"), answers=answers, visibility_records=records
    )


@pytest.fixture(params=["odd_tables", "long_tail"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_url_estimates_are_within_tolerance_and_match_saved_sketches(
    spark, folder, tmp_path
):
    urls_by_group = defaultdict(list)
    for row in run_sql_definition("dated_citations", folder):
        if row.url and (row.platform or "").strip():
            for period in (
                ("day", row.date),
                ("week", row.week),
                ("all", SNAPSHOT.start),
            ):
                urls_by_group[row.market, row.platform.strip().lower(), *period].append(
                    row.url
                )

    estimates = queries.approx_distinct_urls(spark, folder, save_to=tmp_path).collect()
    assert {row[:4]: row.citations for row in estimates} == {
        key: len(urls) for key, urls in urls_by_group.items()
    }
    for row in estimates:
        assert row.urls == pytest.approx(
            len(set(urls_by_group[row[:4]])), rel=0.05, abs=2
        )
    sketches_df = Dataset(Location(spark, tmp_path)).read()
    recomputed = sketches.estimate_distinct_urls(sketches_df, SNAPSHOT.start).collect()
    assert_same_rows([row[:5] for row in recomputed], [row[:5] for row in estimates])


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    scores_by_group = defaultdict(list)
    for row in run_sql_definition("visibility_latest", folder):
        if row.visibility is not None:
            scores_by_group[
                row.market, row.platform.strip().lower(), row.asset.strip().lower()
            ].append(row.visibility)

    estimates = queries.approx_visibility_quantiles(spark, folder).collect()
    assert {row[:3]: row.records for row in estimates} == {
        key: len(scores) for key, scores in scores_by_group.items()
    }
    for row in estimates:
        scores, tolerance = sorted(scores_by_group[row[:3]]), 0.01 * row.records + 1
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.records
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_urls_in_long_tail(spark, long_tail):
    assert_matches_sql(
        queries.approx_heavy_urls(spark, long_tail),
        build_sql_definition("approx_heavy_urls"),
        long_tail,
    )


def test_finds_all_similar_pairs_with_skewed_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 7)
    rng = random.Random(2)
    answers = [
        answer(
            "hot",
            *(f"page {int(rng.paretovariate(0.4))}" for _ in range(rng.randint(3, 40))),
            prompt=f"Prompt {seq}",
        )
        for seq in range(150)
    ]
    input_dir = write_tables(tmp_path, answers=answers)
    pairs_df = queries.approx_similar_prompts(spark, input_dir)
    assert pairs_df.filter("jaccard = 0.25").count() > 0
    assert_matches_sql(
        pairs_df, build_sql_definition("approx_similar_prompts"), input_dir
    )
