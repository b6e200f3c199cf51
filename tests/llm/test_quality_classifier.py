import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from citescope.llm import queries
from citescope.llm.attention import GatedAttention
from citescope.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, junk, prose
from tests.rows import make_df, values

LABELS_SCHEMA = "doc_id bigint, label int"


def make_ten_passage_text(seed: int) -> str:
    """Build a ten-passage text. If the seed is divisible by 3, the passage at index `seed % 10` is junk."""
    junk_index = seed % 10 if seed % 3 == 0 else None
    return " ".join(
        junk(3 * seed + seed % 2, 64) if i == junk_index else prose(10 * seed + i, 64)
        for i in range(10)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [
            *((seed, make_ten_passage_text(seed)) for seed in range(240)),
            *EDGE_CASE_ROWS,
        ],
    )
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (-5, 0),
        (1003, 1),
        (1007, 1),
        (1007, 1),
        (5000, 0),
    ]
    labels = make_df(
        spark,
        [*((seed, int(seed % 3 > 0)) for seed in range(240)), *edge_case_labels],
        LABELS_SCHEMA,
    )
    return train_quality_model(docs, labels, max_passages=2000)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention(5, prior=0.5)
    network.weights = {
        name: rng.normal(0, 0.4, weight.shape)
        for name, weight in network.weights.items()
    }
    features = rng.normal(size=(9, 5))
    counts = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        scores, _ = network.predict(features, counts)
        network.weights[name] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(features, counts, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_identifies_junk_passage_in_unseen_documents(spark, model):
    unseen_df = make_documents_df(
        spark, [(seed, make_ten_passage_text(seed)) for seed in range(300, 390)]
    )
    scores = score_quality(unseen_df, model).collect()
    assert all(
        (row.score >= 0.7) == (row.doc_id % 3 > 0) and row.n_passages == 10
        for row in scores
    )
    assert all(
        row.key_passage == row.doc_id % 10 for row in scores if row.doc_id % 3 == 0
    )


def test_scores_all_edge_case_rows(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(row for row in scores if not row.n_passages) == [
        (doc_id, 0, 0, None) for doc_id in (-5, 1001, 1002, 2**62)
    ]
    assert max(row.n_passages for row in scores) == -(-150_000 // 64)

    filtered_df = filter_by_quality(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id").collect(),
        [row[:1] for row in scores if row.score >= 0.7],
    )


def test_score_defaults_to_prior_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = train_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_df, untrained_model).collect() == []
    assert values(
        score_quality(make_documents_df(spark, [(1, "Some words")]), untrained_model),
        "score",
    ) == [pytest.approx(0.8)]


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    labels = queries.read_table(spark, str(medium_tables), "labels")
    scored_df = queries.quality_classifier(spark, str(medium_tables))
    held_out = scored_df.filter("held_out").join(labels, "doc_id").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )

    shutil.copy(medium_tables / "documents.parquet", tmp_path)
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        queries.quality_classifier(spark, str(tmp_path)).collect(), scored_df.collect()
    )
