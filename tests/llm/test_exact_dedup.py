import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from citescope.llm import queries
from citescope.llm.exact_dedup import CopyTracker, track_duplicates
from citescope.sources.storage import Location
from citescope.sql_definitions import build_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tests.rows import values, write_table

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (member_id, ids[-1], len(ids), i == len(ids) - 1)
        for ids in groups.values()
        for i, member_id in enumerate(ids)
    ]


def write_drop(base_dir, name: str, rows: list[tuple]) -> None:
    write_table(
        base_dir / "some drops" / f"{name}.parquet", rows, "doc_id bigint, text string"
    )


def test_keeps_one_row_per_text_ignoring_only_ascii_case(spark, capsys):
    texts = [
        "Same text",
        "sAME TEXT",
        "Same  text",
        "Été",
        "été",
        "ÉTé",
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    rows = [
        *enumerate(texts),
        *((doc_id, "A third of the rows") for doc_id in range(100, 110)),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    tracker = track_duplicates(docs)
    expected = brute_force_exact_dedup(rows)
    assert_same_rows(values(tracker.groups(), *RESULT_COLUMNS), expected)
    deduplicated_df = tracker.kept_rows()
    deduplicated_df.explain()
    assert (
        deduplicated_df.columns == docs.columns
        and capsys.readouterr().out.count("Exchange") == 1
    )
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [row[:1] for row in expected if row[3]],
    )


def test_state_survives_crash_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path, monkeypatch, cluster_plans
):
    def make_tracker() -> CopyTracker:
        return CopyTracker(
            str(tmp_path / "some drops"),
            Location(spark, tmp_path / "known"),
            digest=lambda text: text[:1],
        )

    def decide_then_crash(self, *args):
        original_decide(self, *args)
        raise InterruptedError

    first_batch = [(5, "apple"), (6, "avocado"), (7, "pear")]
    second_batch = [(1, "APPLE"), (9, "Avocado"), (2, "almond"), (8, "pear")]
    write_drop(tmp_path, "b", first_batch)
    make_tracker().catch_up()
    write_drop(tmp_path, "a", second_batch)
    original_decide = CopyTracker._decide
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CopyTracker, "_decide", decide_then_crash)
        make_tracker().catch_up()

    groups = make_tracker().catch_up().groups()
    assert_same_rows(
        values(groups, *RESULT_COLUMNS),
        brute_force_exact_dedup([*first_batch, *second_batch]),
    )
    assert set(values(groups, "first_id")) == {5, 7}
    assert values(make_tracker().kept_rows(), "doc_id") == [2, 5, 8, 9]
    state = spark.read.format("statestore").load(str(tmp_path / "known" / "state"))
    assert "text" not in state.schema.simpleString() and list(
        tmp_path.glob("known/state/state/0/0/*.zip")
    )


def test_file_with_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    tracker = CopyTracker(
        str(tmp_path / "some drops"), Location(spark, tmp_path / "known")
    )
    recent_rows = [(1, "apple"), (2, "pear")]
    old_rows = [(3, "APPLE"), (4, "plum")]
    write_drop(tmp_path, "recent", recent_rows)
    tracker.catch_up()
    write_drop(tmp_path, "old", old_rows)
    os.utime(tmp_path / "some drops" / "old.parquet", (0, 0))
    assert_same_rows(
        values(tracker.catch_up().groups(), *RESULT_COLUMNS),
        brute_force_exact_dedup([*recent_rows, *old_rows]),
    )
    assert tracker.catch_up().groups().count() == 4
    assert values(tracker.kept_rows(), "doc_id") == [2, 3, 4]


def test_empty_input_returns_no_groups(spark):
    tracker = track_duplicates(make_documents_df(spark, []))
    assert tracker.groups().collect() == tracker.kept_rows().collect() == []


def test_query_matches_sql_definition(spark, small_tables):
    assert_matches_sql(
        queries.exact_dedup(spark, str(small_tables)),
        build_sql_definition("exact_dedup"),
        small_tables,
    )


def test_mounted_path_uses_filesystem_checkpoint_manager_without_changing_session_conf(
    spark, monkeypatch
):
    def spy_decide(self, updates, batch_id):
        managers.append(updates.sparkSession.conf.get(conf_key, "").rpartition(".")[2])
        original_decide(self, updates, batch_id)

    conf_key = "spark.sql.streaming.checkpointFileManagerClass"
    managers = []
    original_decide = CopyTracker._decide
    monkeypatch.setattr(CopyTracker, "_decide", spy_decide)
    assert values(
        track_duplicates(
            make_documents_df(spark, [(1, "apple"), (2, "APPLE")])
        ).kept_rows(),
        "doc_id",
    ) == [2]
    assert (
        managers == ["FileSystemBasedCheckpointFileManager"]
        and spark.conf.get(conf_key, None) is None
    )
