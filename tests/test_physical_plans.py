"""Tests for physical plan properties that timing on small datasets can't reveal."""

import re
from datetime import date

import pytest

from citescope.cli import discover_queries
from citescope.operators.answers import filter_visibility_answers
from citescope.session import session_settings
from citescope.sources.tables import CITATIONS
from tests.rows import answer, values, write_table

# The JVM doesn't JIT-compile methods above this bytecode size; interpreting them is many times slower.
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield capture_plan


def test_scan_pushes_down_filters_and_prunes_nested_fields(
    spark, small_tables, plan_of
):
    plan = plan_of(discover_queries()["citation_streaks"](spark, small_tables))
    (filters,), (schema,) = (
        re.findall(rf"{label}: (.*)", plan) for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThanOrEqual(date,2026-09-01)" in filters
        and "EqualTo(analysis_type,visibility)" in filters
    )
    assert (
        "citation_details:array<struct<url:string>>" in schema
        and "prompt" not in schema
    )


def test_flattening_prunes_unused_citation_detail_fields(spark, small_tables, plan_of):
    plan = plan_of(
        discover_queries()["answers_flatten"](spark, small_tables).select("hostname")
    )
    assert "citation_details:array<struct<url:string,hostname:string>>" in plan


def test_approx_heavy_urls_preserves_scan_parallelism(spark, small_tables, plan_of):
    plan = plan_of(discover_queries()["approx_heavy_urls"](spark, small_tables))
    assert (
        "partial_approx_top_k_accumulate" in plan
        and "approx_top_k_combine" in plan
        and "Coalesce" not in plan
    )
