"""Test that streaming results match batch results regardless of row order, micro-batch boundaries or restarts."""

import os
import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from citescope.jobs.run import Run
from citescope.jobs.streams import Stream, catch_up
from citescope.periods import SNAPSHOT, Calendar
from citescope.sources import schemas
from citescope.sources.datasets import Dataset
from citescope.sources.inputs import Inputs
from citescope.sources.storage import Location
from citescope.sources.warehouse import Warehouse
from citescope.streaming import citations, scores
from citescope.streaming.drops import (
    process_available_batches,
    get_deferred_dataset,
    read_drops,
)
from tests.comparison import assert_same_rows, run_sql_definition
from tests.rows import (
    answer,
    sentiment,
    stored_citation,
    values,
    visibility,
    write_table,
    write_tables,
)


class FailOnceAfterWrite(Dataset):
    """Dataset that fails right after its second commit, forcing the restarted stream to replay an already written batch."""

    writes = 0

    def _commit(self, changed):
        super()._commit(changed)
        self.writes += 1
        if self.writes == 2:
            raise InterruptedError


@pytest.fixture
def table(spark, tmp_path):
    return FailOnceAfterWrite(Location(spark, tmp_path / "table"))


@pytest.fixture
def stream_of(spark, odd_tables, tmp_path):
    def build_stream(name: str):
        source_table = pq.read_table(odd_tables / f"{name}.parquet")
        drop_dir = tmp_path / name
        shuffled_indices = random.Random(name).sample(
            range(len(source_table)), len(source_table)
        )
        drop_dir.mkdir()
        for part in range(3):
            pq.write_table(
                source_table.take(shuffled_indices[part::3]),
                drop_dir / f"{part}.parquet",
            )
        return read_drops(
            spark, str(drop_dir), getattr(schemas, name.upper()), files_per_batch=1
        )

    return build_stream


def run_with_restart(job, *args):
    with pytest.raises(StreamingQueryException):
        job(*args)
    job(*args)


def test_each_unresolved_lookup_key_is_queued_once(spark, odd_tables, stream_of, table):
    run_with_restart(
        citations.queue_lookups,
        stream_of("answers"),
        Inputs(spark, odd_tables),
        SNAPSHOT,
        table,
    )
    author_rows = run_sql_definition("pulled_authors", odd_tables)
    rows_without_author = (
        row for row in author_rows if not (row.url_author or row.found_author)
    )
    unresolved_keys = {
        (row.family, row.lookup_key) for row in rows_without_author if row.lookup_key
    }
    assert_same_rows(table.read().collect(), list(unresolved_keys))


def test_upsert_keeps_highest_seq_regardless_of_arrival_order(
    odd_tables, stream_of, table
):
    run_with_restart(
        scores.upsert_visibility, stream_of("visibility_records"), SNAPSHOT.scan, table
    )
    expected = [
        (*row[:6], *row[7:])
        for row in run_sql_definition("visibility_latest", odd_tables)
    ]
    assert_same_rows(table.read().drop("seq").collect(), expected)


def test_sentiment_is_joined_regardless_of_arrival_order(odd_tables, stream_of, table):
    streams = map(stream_of, ("visibility_records", "sentiment_records"))
    run_with_restart(scores.attach_sentiment, *streams, SNAPSHOT.scan, table)
    shares_by_key = {
        row[:6]: row.share for row in run_sql_definition("sentiment_latest", odd_tables)
    }
    visibility_rows = run_sql_definition("visibility_latest", odd_tables)
    expected = [
        (*row[:6], row.visibility, shares_by_key.get(row[:6]))
        for row in visibility_rows
    ]
    assert_same_rows(scores.read_scores_with_sentiment(table).collect(), expected)


def test_each_answer_counts_in_seven_sliding_windows(
    spark, odd_tables, stream_of, table
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    markets = Inputs(spark, odd_tables).markets
    run_with_restart(
        scores.track_owned_mentions, stream_of("answers"), markets, SNAPSHOT.scan, table
    )
    answer_counts, owned_counts = Counter(), Counter()
    for row in run_sql_definition("dated_answers", odd_tables):
        if row.in_market and (row.platform or "").strip():
            windows = [
                (
                    row.market,
                    row.platform.strip().lower(),
                    row.date - timedelta(days=offset),
                )
                for offset in range(7)
            ]
            answer_counts.update(windows)
            owned_counts.update(windows if row.owned else [])
    expected = [
        (*key, count, owned_counts[key], owned_counts[key] / count)
        for key, count in answer_counts.items()
    ]
    assert_same_rows(table.read().collect(), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_restarted_refresh_preserves_initial_watermarks(spark, table, tmp_path: Path):
    def make_inputs(name: str, *days: str) -> Inputs:
        stored = [stored_citation(f"stored {day}", date=day) for day in days]
        return Inputs(spark, write_tables(tmp_path / name, stored_citations=stored))

    def write_drop_file(name: str, *rows: dict) -> None:
        write_table(tmp_path / "drops" / f"{name}.parquet", list(rows), schemas.ANSWERS)

    write_drop_file(
        "first",
        answer("too early", date="2026-09-30"),
        answer("first", date="2026-10-01"),
    )
    stream_df = read_drops(spark, str(tmp_path / "drops"), schemas.ANSWERS)
    with pytest.raises(StreamingQueryException):
        citations.refresh_window(
            stream_df,
            make_inputs("before", "2026-09-30", "2026-10-01", "n/a"),
            SNAPSHOT,
            table,
        )
    write_drop_file(
        "second",
        answer("second", date="2026-10-01"),
        answer("lost", region="Nowhere"),
        answer("undated", date=""),
    )
    citations.refresh_window(
        stream_df, make_inputs("after", "2026-11-05"), SNAPSHOT, table
    )

    assert values(table.read(), "origin", "url", "date") == [
        ("kept", "stored 2026-09-30", date(2026, 9, 30)),
        ("kept", "stored n/a", None),
        ("new", "first", date(2026, 10, 1)),
        ("new", "second", date(2026, 10, 1)),
    ]


@pytest.mark.parametrize("stream", list(Stream))
def test_incremental_daily_runs_match_single_run_on_last_day(spark, tmp_path, stream):
    days = ["2026-11-08", "2026-11-09", "2026-11-10"]
    rows_by_table = {
        "answers": [answer(f"https://photo.example/p/{day}", date=day) for day in days],
        "visibility_records": [visibility("Acme", 0.5, date=day) for day in days],
        "sentiment_records": [sentiment("Acme", 80, date=day) for day in days],
    }
    for name, rows in rows_by_table.items():
        write_table(
            tmp_path / "drops" / name / "first.parquet",
            rows,
            schemas.INPUT_TABLES[name],
        )
    inputs = Inputs(spark, write_tables(tmp_path / "inputs"))

    def run_and_collect(day: int, warehouse: str) -> list:
        run = Run(
            inputs,
            Warehouse(spark, tmp_path / warehouse),
            Calendar(date(2026, 11, day)),
        )
        return catch_up(run, stream, str(tmp_path / "drops")).read().collect()

    first_rows = run_and_collect(9, "daily")
    second_rows = run_and_collect(10, "daily")
    assert (len(first_rows), len(second_rows)) == (
        (7, 8) if stream is Stream.OWNED_MENTIONS else (1, 2)
    )
    assert_same_rows(second_rows, run_and_collect(10, "once"))


def test_interrupted_release_of_deferred_rows_creates_no_duplicates_on_later_run(
    spark, table, tmp_path
):
    days = [f"2026-11-0{day}" for day in (1, 2, 3, 4)]
    write_table(
        tmp_path / "drops" / "first.parquet",
        [answer(day, date=day) for day in days],
        schemas.ANSWERS,
    )
    inputs = Inputs(spark, write_tables(tmp_path / "inputs"))
    quarantine = Dataset(Location(spark, tmp_path / "aside"))

    def ingest(day: int) -> None:
        stream_df = read_drops(spark, str(tmp_path / "drops"), schemas.ANSWERS)
        citations.ingest_citations(
            stream_df, inputs, Calendar(date(2026, 11, day)), table, quarantine
        )

    ingest(2)
    with pytest.raises(InterruptedError):
        ingest(3)
    ingest(4)
    assert (
        values(table.read(), "url") == days[:3]
        and values(get_deferred_dataset(table).read(), "url") == days[3:]
    )


def test_file_with_old_modification_time_is_processed_exactly_once(spark, tmp_path):
    table = Dataset(Location(spark, tmp_path / "table"))
    drop_dir = tmp_path / "drops"
    processed_seqs = []

    def process_new_files() -> list[int]:
        process_available_batches(
            read_drops(spark, str(drop_dir), "seq bigint"),
            table,
            lambda batch_df, _: processed_seqs.extend(values(batch_df, "seq")),
        )
        return processed_seqs

    write_table(drop_dir / "recent.parquet", [(1,)], "seq bigint")
    assert process_new_files() == [1]
    write_table(drop_dir / "old.parquet", [(2,)], "seq bigint")
    os.utime(drop_dir / "old.parquet", (0, 0))
    assert process_new_files() == [1, 2]
    assert process_new_files() == [1, 2]


def test_upsert_rewrites_only_affected_market_date_partitions(spark, tmp_path):
    table = Dataset(Location(spark, tmp_path / "table"))
    drop_dir = str(tmp_path / "drops")

    def upsert_and_list_files(name: str, *records: dict) -> set[str]:
        write_table(
            tmp_path / "drops" / name, list(records), schemas.VISIBILITY_RECORDS
        )
        scores.upsert_visibility(
            read_drops(spark, drop_dir, schemas.VISIBILITY_RECORDS),
            SNAPSHOT.scan,
            table,
        )
        return set(table.read().inputFiles())

    initial_records = [
        visibility("Acme", 0.1, date=f"2026-11-0{day}", market=slug)
        for day in (2, 3)
        for slug in ("east", "west")
    ]
    files_before = upsert_and_list_files("first.parquet", *initial_records)
    files_after = upsert_and_list_files(
        "second.parquet", visibility("Acme", 0.9, date="2026-11-03", seq=99)
    )
    assert (
        len(files_before) == len(files_after) == 4
        and len(files_after - files_before) == 1
    )
    assert values(table.read(), "visibility") == [0.1, 0.1, 0.1, 0.9]


def test_queue_buckets_are_compacted_as_they_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(citations, "_QUEUE_BUCKETS", 1)
    monkeypatch.setattr(citations, "_FOLDERS_PER_BUCKET", 2)
    for key in "abc":
        answer_row = answer(
            "https://photo.example/p/Always", f"https://photo.example/p/{key}"
        )
        write_table(
            tmp_path / "drops" / f"{key}.parquet", [answer_row], schemas.ANSWERS
        )
    stream_df = read_drops(spark, str(tmp_path / "drops"), schemas.ANSWERS, 1)
    queue = Dataset(Location(spark, tmp_path / "q"))
    citations.queue_lookups(
        stream_df, Inputs(spark, write_tables(tmp_path / "inputs")), SNAPSHOT, queue
    )
    assert (
        values(queue.read(), "lookup_key") == ["Always", "a", "b", "c"]
        and len(queue.folders()) == 1
    )
