"""Tests for job outputs, input validation and failure recovery."""

import logging
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from citescope.errors import SchemaMismatchError, UnmappedCountryError
from citescope.jobs.reload import reload_tables
from citescope.jobs.run import Run
from citescope.jobs.upgrade import migrate_fact_schema
from citescope.sources import schemas
from citescope.sources.inputs import Inputs
from citescope.sources.tables import CITATIONS, SCORES, TABLES
from tests.rows import (
    answer,
    prompt,
    stored_citation,
    stored_score,
    values,
    visibility,
    write_table,
)
from tests.runs import LATER_LOADED_AT, read_csv_records


class FakeAnswerBatches:
    """Three single-answer batches that record each read and can simulate interrupted ingestion."""

    def __init__(self, run: Run, fail_at: int | None = None):
        self.read = []
        self.batches = {
            f"batch-{seq}": partial(self._deliver, run, seq, fail_at)
            for seq in (1, 2, 3)
        }

    def _deliver(self, run, seq, fail_at):
        if seq == fail_at:
            raise InterruptedError
        self.read.append(seq)
        return run.inputs.answers.filter(F.col("seq") == seq)


def test_answer_files_are_split_into_batches(spark, tmp_path):
    for seq in range(5):
        write_table(
            tmp_path / "some inputs" / "answers.parquet" / f"{seq}.parquet",
            [answer(seq=seq)],
            schemas.ANSWERS,
        )
    batches = Inputs(spark, tmp_path / "some inputs").answer_batches(files_per_batch=2)
    assert [values(read_batch(), "seq") for read_batch in batches.values()] == [
        [0, 1],
        [2, 3],
        [4],
    ]


def test_reload_casts_available_exports_to_table_schemas(new_run, tmp_path):
    run = new_run({})
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    csv_lines = [
        ",".join(SCORES.columns),
        "2026-10-01,aland,,Pumps,Bot,RIVAL,no,0.25,,2,",
        "2026-10-01,Aland,,Pumps,Bot,Rival,yes,0.5,1e-17,3,0.1",
        '2026-10-01,Aland,,"Two\nlines",Bot,Rival,no,"0,25",,,',
    ]
    (export_dir / f"{SCORES.name}.csv").write_text("\n".join(csv_lines))
    (export_dir / "dim_topic.csv").write_text("topic\npumps\nPumps\n")

    reload_tables(run, str(export_dir), create_only=True)
    assert [run.warehouse.table(table).read().count() for table in TABLES] == [0] * 8

    for current_run, source_dir in (
        (run, str(export_dir)),
        (replace(run, load_date=LATER_LOADED_AT), None),
    ):
        report_df = reload_tables(current_run, source_dir)
        loaded = values(
            report_df.filter("status = 'loaded'"),
            "table_name",
            "rows_read",
            "rows_rejected",
            "rows_loaded",
        )
        assert loaded == [("dim_topic", 2, 0, 1), (SCORES.name, 3, 1, 1)]
        (row,) = run.warehouse.table(SCORES).read().collect()
        assert row[1:-1] == (
            "aland",
            "North",
            "Pumps",
            "Bot",
            "Rival",
            True,
            0.5,
            0,
            2,
            Decimal("0.1"),
        )
        assert row.load_date == current_run.load_date
        load_dates = [
            datetime.fromisoformat(record["load_date"])
            for record in read_csv_records(run.warehouse.files(SCORES))
        ]
        assert load_dates == [current_run.load_date] * 3
    assert set(
        values(run.warehouse.quarantine(f"{SCORES.name}_loaded").read(), "reason")
    ) == {"unreadable visibility"}

    (export_dir / "dim_prompt.csv").write_text("topic,prompt,tags,regions,platforms\n")
    with pytest.raises(SchemaMismatchError):
        reload_tables(run, str(export_dir))


def test_legacy_schema_migration_is_idempotent(new_run):
    rows = [
        stored_score(" ACME", region="Aland"),
        stored_score("Rival"),
        stored_score("Lost", region="Nowhere"),
    ]
    run = new_run({"stored_scores": rows})
    table = run.warehouse.table(SCORES)
    table.replace(
        run.inputs.stored_scores.drop("seq", "country", "is_owned", "load_date")
    )
    with pytest.raises(UnmappedCountryError):
        migrate_fact_schema(replace(run, strict=True), SCORES, table)
    assert "country" not in table.read().columns

    for _ in range(2):
        migrate_fact_schema(run, SCORES, table)
        assert table.read().columns == [*SCORES.columns, "load_date"]
        migrated = values(table.read(), "asset", "country", "region", "is_owned")
        assert migrated == [
            (" ACME", "Aland", "North", True),
            ("Rival", None, "", False),
        ]
