from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from citescope.llm.buckets import estimate_bucket_count
from citescope.plans.buckets import write_buckets
from citescope.plans.staging import create_scratch_folder, stage
from citescope.session import session_settings
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, edit_words, junk, prose
from tests.rows import make_df, values, write_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = prose(500, 60)
INJECTED_TEXTS = {
    600: junk(600),
    601: prose(601, 200),
    602: prose(601, 200).replace("the", "THE", 1),
    603: prose(603, 300),
    604: edit_words(prose(603, 300), 1, 2),
    605: f"{prose(605, 150)} é{PASSAGE}é {prose(6050, 150)}",
    606: f"{prose(606, 150)} ©{PASSAGE}è {prose(6060, 150)}",
}


def with_null_columns(rows) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        seed: (prose if seed % 5 else junk)(seed, 20 + seed) for seed in range(200)
    } | INJECTED_TEXTS
    write_table(
        path / "documents.parquet", with_null_columns(texts.items()), DOCUMENTS_SCHEMA
    )
    write_table(
        path / "labels.parquet",
        [(seed, int(seed % 5 > 0)) for seed in range(200)],
        "doc_id bigint, quality int",
    )
    return str(path)


@pytest.fixture
def partitions(spark, cluster_plans):
    """Set a fixed shuffle partition count, well above what the test data needs."""
    num_partitions = 4 * spark.sparkContext.defaultParallelism + 1
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        yield num_partitions


def collect_stage_results(spark, rows: list, folder: str) -> list:
    docs, results = make_df(spark, with_null_columns(rows), DOCUMENTS_SCHEMA), []
    for _, transform in corpus_pipeline.STAGES:
        docs = stage(
            transform(
                spark,
                docs.withColumns({name: F.lit(0) for name in CLASHING_COLUMNS}),
                folder,
            )
        )
        results.append(docs)
    assert all(
        docs.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        for docs in results[:-1]
    )
    return results


def test_each_stage_removes_expected_content_and_handles_edge_cases(spark, folder):
    edge_case_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (1004, 1005)]
    *filtered_dfs, span_deduped_df, packed_df = collect_stage_results(
        spark, [*INJECTED_TEXTS.items(), *edge_case_rows], folder
    )
    assert [values(docs, "doc_id") for docs in filtered_dfs] == [
        [1003, 1007, 1007, 1008, 1008, 601, 602, 603, 604, 605, 606, None],
        [1003, 1007, 1008, 1008, 602, 603, 604, 605, 606, None],
        [1003, 1007, 1008, 602, 603, 605, 606],
    ]
    texts = {row.doc_id: (row.text, row.n_chars) for row in span_deduped_df.collect()}
    remaining_text = f"{prose(606, 150)}  {prose(6060, 150)}"
    assert texts[606] == (remaining_text, len(remaining_text)) and texts[603] == (
        INJECTED_TEXTS[603],
        None,
    )
    assert set(values(packed_df, "doc_id")) == set(texts)


@pytest.mark.parametrize(
    "number", [1, 2, 3], ids=lambda number: corpus_pipeline.STAGES[number][0]
)
def test_dedup_stages_handle_null_and_empty_text(spark, folder, number):
    docs = make_df(
        spark, with_null_columns([(1, None), (2, ""), (3, " ")]), DOCUMENTS_SCHEMA
    )
    actual = values(
        corpus_pipeline.STAGES[number][1](spark, docs, folder), "doc_id", "text"
    )
    assert actual == [(1, None), (2, ""), (3, " ")][number == 1 :]


def test_all_stages_handle_empty_input(spark, folder):
    assert [docs.count() for docs in collect_stage_results(spark, [], folder)] == [
        0
    ] * 5


def test_pipeline_packs_all_clean_documents(spark, folder):
    clean_ids = {seed for seed in range(200) if seed % 5}
    assert set(values(corpus_pipeline.run(spark, folder), "doc_id")) == clean_ids | {
        602,
        603,
        605,
        606,
    }


def test_small_stages_do_not_write_one_file_per_partition(
    spark, folder, partitions, monkeypatch
):
    def write_and_count_files(writer, path):
        original_write(writer, path)
        file_counts.append(len(list(Path(path).glob("part-*"))))

    texts = [prose(seed, 100) for seed in range(3 * partitions)]
    rows = enumerate([*texts, *texts, *(f"{text} more" for text in texts)])
    docs = stage(make_df(spark, with_null_columns(rows), DOCUMENTS_SCHEMA))
    file_counts = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_files)
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, corpus_pipeline.drop_exact_copies(spark, docs, folder), folder
    )
    assert sorted(values(deduped_df, "doc_id")) == list(
        range(len(texts), 2 * len(texts))
    )
    # Only the streaming updates are written per state store partition.
    assert sum(count > partitions / 2 for count in file_counts) == 1


def test_fixed_partition_count_writes_one_file_per_bucket(spark, partitions):
    docs = spark.range(100 * partitions).toDF("doc_id").repartition("doc_id")
    bucketed_df = write_buckets(
        docs, "doc_id", estimate_bucket_count(docs), create_scratch_folder(spark)
    )
    assert (bucketed_df.count(), len(bucketed_df.inputFiles())) == (
        100 * partitions,
        partitions,
    )
