"""Tests for how often the exports scan their input, and that reading summaries instead gives the same results."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

import pytest
from citescope.operators.quality import check_constraints
from citescope.sources.datasets import Dataset
from citescope.sources.storage import Location
from citescope.sources.tables import CITATIONS, SCORES
from tests.rows import answer, stored_score, values, visibility

# At this threshold, a brand list is small enough to broadcast but a fact table is not.
LARGE_FACTS_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
RAW_SCORES_SCHEMA = ", ".join(f"{name} string" for name in SCORES.columns)

# Deliberately invalid synthetic rows: 9 with duplicate keys, 3 with no valid date, 2 with an over-long topic and brand.
EDGE_CASE_SCORES = [
    stored_score("Acme", country="Côte 100% d'Or", region="South"),
    stored_score(
        " ACME\t", country="CÔTE 100% D'OR", region="South", date=" 2026-10-01T08:00"
    ),
    *[stored_score("Rival", region="South")] * 3,
    stored_score(None, country=None, region="Borland", topic=None, platform=None),
    stored_score(" ", country="", topic="", platform=" "),
    *[stored_score("x" * 201, country="Nowhere", topic="t" * 201, date="2026-10-02")]
    * 2,
    *[
        stored_score("Undated", region="South", topic="PUMPS", date=raw_date)
        for raw_date in (None, "n/a", "n/a")
    ],
]


def rows_read(spark, action: Callable[[], object]) -> int:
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
    # Long-running sessions evict skipped stages from the status store first. Those stages read no input records.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def summarize_violations(counts) -> dict[str, int]:
    return {
        f"{count.rule} {count.column_name}": count.bad_rows
        for count in counts
        if count.bad_rows
    }


@pytest.fixture
def figures() -> list[dict]:
    """Return one visibility record for each of 2000 slices: 40,000 rows once densified, including the owned brand."""
    return [
        visibility(
            f"Brand {i % 19}",
            0.5,
            date=f"2026-11-0{i % 4 + 1}",
            model={"name": f"Bot {i // 4 % 10}"},
            topic={"name": f"Topic {i // 40}" if i >= 40 else "Pumps"},
        )
        for i in range(2000)
    ]


@pytest.mark.parametrize("is_csv", [True, False])
def test_empty_fact_table_has_no_constraint_violations(
    spark, cluster_plans, tmp_path, is_csv
):
    dataset = Dataset(Location(spark, tmp_path), is_csv)
    dataset.create(SCORES.stored_schema)
    assert {
        (count.rows_checked, count.bad_rows)
        for count in check_constraints(dataset.read(), SCORES)
    } == {(0, 0)}
