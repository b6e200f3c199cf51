"""Tests for the per-task data volume and shuffle size of the exports."""

import re
from collections.abc import Callable
from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from citescope.operators import quality
from citescope.plans.staging import stage
from citescope.session import session_settings
from citescope.sources.tables import CITATIONS, SCORES
from tests.rows import answer, sentiment, values, visibility

BRANDS = [f"Brand {i}" for i in range(19)]
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def sparse_figures() -> list[dict]:
    """Return one visibility record for each of 2000 slices: 40,000 rows once densified, including the owned brand."""
    return [
        visibility(BRANDS[i % 19], 0.5, model={"name": f"Bot {i}"}) for i in range(2000)
    ]


@pytest.mark.parametrize(
    ("copies", "most_compared"), [(0, 0), (3, 200), (3000, 213_000)]
)
def test_duplicate_key_check_compares_only_candidate_rows(spark, copies, most_compared):
    base_df = spark.range(0, 420_000, numPartitions=2).selectExpr(
        "id",
        "DATE '2026-10-01' AS date",
        "IF(id < 210000, 'Aland', NULL) AS country",
        "'North' AS region",
        "concat('Topic ', id DIV 70) AS topic",
        "'Bot' AS platform",
        "IF(id % 70 = 0, NULL, concat('Brand ', id % 70)) AS asset",
    )
    key_variants = {
        "topic": F.upper("topic"),
        "asset": F.concat_ws("", F.lower("asset"), F.lit("\t")),
    }
    duplicates_df = base_df.filter(
        f"id DIV 70 < {copies} AND id % 70 = id DIV 70 % 70"
    ).withColumns(key_variants)
    null_date_df = base_df.filter("id = 5").withColumn("date", F.lit(None).cast("date"))
    staged_df = stage(
        base_df.union(duplicates_df).union(null_date_df).union(null_date_df)
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        counts = quality.check_constraints(staged_df, SCORES)
        candidate_count = quality._find_duplicate_key_candidates(
            staged_df.dropna(subset="date"), SCORES
        ).count()
    bad_rows = {count.rule: count.bad_rows for count in counts}
    assert bad_rows == {"required": 2, "too_long": 0, "repeated_key": 2 * copies}
    assert {count.rows_checked for count in counts} == {420_002 + copies}
    assert 2 * copies <= candidate_count <= most_compared


@pytest.fixture
def cited_sites() -> dict[str, list]:
    """Return 4000 citations of 200 sites (10% in the domain list). A few have a null or rarely used country name."""
    countries = ["AL", None, *["Aland", "Borland"] * 49]
    answers = [
        answer(
            *(
                f"https://site{(4 * i + position) % 200}.example/{i}"
                for position in range(4)
            ),
            date=f"2026-10-{i % 29 + 1:02}",
            region=countries[i % 100],
            topic={"name": f"Topic {i % 7}"},
            prompt="Which pump? " * 80,
        )
        for i in range(1000)
    ]
    domains = [
        {"market": "east", "domain": f"site{site}.example", "category": "social"}
        for site in range(0, 200, 10)
    ]
    return {"answers": answers, "citation_domains": domains}


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long-running sessions evict skipped stages from the status store first. Those stages wrote no shuffle records.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
