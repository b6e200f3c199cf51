import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from citescope.llm import queries, suffix_index
from citescope.llm.span_dedup import remove_duplicate_spans, get_spans_from_index
from citescope.llm.suffix_index import DEPTH, SuffixIndex, merge_scan
from citescope.plans.staging import stage
from citescope.session import session_settings
from citescope.sources.storage import Location
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_words,
    prose,
    texts_by_id,
)


def brute_force_span_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's duplicate spans and remaining bytes by counting every sliding window."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + window]
        for data in encoded.values()
        for i in range(len(data) - window + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return result


def test_span_dedup_matches_brute_force(spark):
    passage = prose(1, 90)
    random_text = "".join(random.Random(1).choices("abcdefgh", k=1000))
    texts = [
        *(
            f"{prose(seed, 40)} {passage} {prose(seed + 50, 40)}"
            for seed in range(10, 20)
        ),
        *(edit_words(prose(2, 400), seed, 6) for seed in range(4)),
        *(
            f"{delimiter}{random_text[:200]}{delimiter}{random_text[300:499]}{delimiter}"
            for delimiter in "01"
        ),
        random_text[500:650],
        random_text[650:800],
        random_text[500:800],
        f"{prose(3, 60)} twice in one text {prose(3, 60)}",
        "z" * 200,
        "y" * 201,
        "ab" * 100_000,
        f"é{random_text[800:]}é",
        f"©{random_text[800:]}è",
        LONG_TEXT[-700:],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = remove_duplicate_spans(make_documents_df(spark, rows)).collect()
    expected = brute_force_span_dedup(texts_by_id(rows), 200)
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in actual
    } == expected
    assert len(actual) == len(expected)


@pytest.mark.parametrize("group_limit", [3, 1000])
def test_indexes_batches_incrementally_and_splits_oversized_groups(
    spark, tmp_path, cluster_plans, group_limit
):
    rng = random.Random(group_limit)
    blocks = ["".join(rng.choices("ab", k=rng.randint(5, 45))) for _ in range(25)]
    rows = [(doc_id, "".join(rng.choices(blocks, k=12))) for doc_id in range(90)]
    for batch_start in range(0, 90, 30):
        index = SuffixIndex(
            Location(spark, tmp_path / "an index"), window=70, buckets=2
        )
        index.add(make_documents_df(spark, rows[batch_start : batch_start + 30]))
    actual = get_spans_from_index(
        make_documents_df(spark, rows), index, group_limit
    ).collect()
    expected = {
        doc_id: spans
        for doc_id, (spans, _) in brute_force_span_dedup(dict(rows), 70).items()
        if spans
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_merges_equal_sized_levels_and_scans_without_shuffle(spark, tmp_path, capsys):
    index = SuffixIndex(Location(spark, tmp_path), buckets=2)
    relative_sizes = []
    for seed in range(5):
        index.add(make_documents_df(spark, [(seed, prose(seed, 5000))]))
        relative_sizes.append(
            [round(size / index.level_sizes()[-1]) for size in index.level_sizes()]
        )
    assert relative_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]

    older_level, newer_level = (
        index.read_level(folder.name) for folder in tmp_path.glob("level-*")
    )
    merge_scan(newer_level, [older_level]).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [
        len(list(folder.glob("*.parquet"))) for folder in tmp_path.glob("level-*")
    ] == [2, 2]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("window", [32, 33, 70, 200])
def test_selects_leftmost_minimizer_suffix_per_window(monkeypatch, window):
    monkeypatch.setattr(suffix_index, "_WINDOWS_AT_ONCE", 1000)
    texts = [
        prose(1, 400),
        "",
        "z" * 700 + prose(2, 60) + "ab" * 300,
        "short",
        prose(3, 200),
        "y" * window,
    ]
    expected = []
    for doc_id, data in enumerate(map(str.encode, texts)):
        prefixes = (int.from_bytes(data[i : i + 8], "little") for i in range(len(data)))
        hashes = [prefix * 0x9E3779B97F4A7C15 % 2**64 >> 32 for prefix in prefixes]
        for start in range(len(data) - window + 1):
            expected.append(
                (
                    doc_id,
                    start,
                    min(
                        range(start, start + window - DEPTH + 1), key=hashes.__getitem__
                    ),
                )
            )

    (selected_suffixes,) = suffix_index._select_suffixes(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], window
    )
    assert expected == [
        (row["doc_id"], row["start"] + offset, row["start"] + row["lead"])
        for row in selected_suffixes.to_pylist()
        for offset in range(row["windows"])
    ]


def test_task_count_depends_on_corpus_size_not_shuffle_partitions(spark):
    sc = spark.sparkContext
    docs = stage(
        make_documents_df(spark, [(seed, prose(seed % 5)) for seed in range(10)])
    )
    num_partitions = 10 * sc.defaultParallelism
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        assert {row.kept for row in remove_duplicate_spans(docs).collect()} == {b""}
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stage_infos = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert (
        max(stage_info.numCompletedTasks for stage_info in stage_infos) < num_partitions
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


def test_query_hashes_remaining_bytes(spark, small_tables):
    texts = dict(
        queries.read_table(spark, str(small_tables), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force_span_dedup(
            texts, 200
        ).items()
    ]
    assert_same_rows(
        queries.suffix_array_dedup(spark, str(small_tables)).collect(), expected
    )
