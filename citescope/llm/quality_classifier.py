"""Document quality scoring with multiple-instance learning over passages.

Labels are per document, but a quality issue may be confined to one passage. Each text is therefore split into evenly
sized passages, and a gated attention model learns from the document labels how to weight them.

Passage features are byte, word-length and hashed-word frequencies, plus repetition rates. Scores depend only on the
text. Features are extracted on the executors. The model is trained on a bounded sample of labelled documents and
shipped in the task closure, so scoring the corpus needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.attention import GatedAttention
from citescope.llm.blocks import (
    MEBIBYTE,
    indices_within_runs,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
    split_batches_by_size,
    split_words,
)
from citescope.llm.blocks import to_offsets, hash_words
from citescope.llm.documents import select_id_and_text, deduplicate_by_id, sample_by_id
from citescope.plans.staging import stage

PASSAGE_WORDS = 64

_BYTE_KINDS = 129
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
_LONGEST_PHRASE = 3
_NUM_FEATURES = _BYTE_KINDS + _WORD_LENGTHS + _WORD_BUCKETS + _LONGEST_PHRASE + 2

# Pseudo-counts for the class prior: four in five texts are assumed to be good.
_PRIOR_GOOD, _PRIOR_TEXTS = 4, 5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_passages: int = 100_000,
    steps: int = 600,
) -> GatedAttention:
    """Train the model on a sample of whole documents, capped at `max_documents` and `max_passages` in total.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and the minimum is used if an id has
    several. Texts without words are skipped. With no training examples, every text with a word scores 0.8.
    """
    labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    docs = select_id_and_text(docs)
    sampled_labels = sample_by_id(
        labels.join(docs, "doc_id", "left_semi"), max_documents
    )
    sample = deduplicate_by_id(
        stage(
            docs.join(sampled_labels, "doc_id").select(
                "doc_id", "text", F.col("label").cast("int")
            )
        )
    )
    bags = stage(
        sample.mapInArrow(
            _encode_bags, "doc_id bigint, label int, passages bigint, features binary"
        )
    )

    train_ids, passage_budget = [], max_passages
    for doc_id, n_passages in (
        bags.select("doc_id", "passages")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        .collect()
    ):
        if 0 < n_passages <= passage_budget:
            train_ids.append(doc_id)
            passage_budget -= n_passages
    if not train_ids:
        return GatedAttention(_NUM_FEATURES, _PRIOR_GOOD / _PRIOR_TEXTS)

    bags = (
        bags.filter(f"doc_id IN ({', '.join(map(str, train_ids))})")
        .toArrow()
        .sort_by("doc_id")
    )
    labels = bags["label"].to_numpy()
    features = to_byte_buffer(bags["features"].combine_chunks())[0]
    model = GatedAttention(
        _NUM_FEATURES, (labels.sum() + _PRIOR_GOOD) / (len(labels) + _PRIOR_TEXTS)
    )
    model.fit(
        features.view(np.float16).reshape(-1, _NUM_FEATURES),
        bags["passages"].to_numpy(),
        labels,
        steps,
    )
    return model


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_passages` and `key_passage` for each row.

    `key_passage` is the zero-based index of the first passage with the highest attention weight. Null, empty and
    blank texts have no passages and score 0. Rows are scored independently, so null ids and duplicates pass through.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, "text", MEBIBYTE):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], **_scores(block["text"], model)}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches,
        "doc_id bigint, score double, n_passages bigint, key_passage bigint",
    )


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score` under `score_quality`, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, "text", MEBIBYTE):
            yield block.filter(
                _scores(block["text"].fill_null(""), model)["score"] >= min_score
            )

    return docs.mapInArrow(filter_batches, docs.schema)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text."""
    words, offsets = split_words(*to_byte_buffer(texts))
    n_words = np.diff(offsets)
    passage_counts = -(-n_words // PASSAGE_WORDS)
    doc_indices = np.repeat(np.arange(len(texts)), n_words)
    passage_ids = (
        to_offsets(passage_counts)[doc_indices]
        + indices_within_runs(n_words)
        * passage_counts[doc_indices]
        // n_words[doc_indices]
    )
    n_passages = passage_counts.sum()
    passage_sizes = np.bincount(passage_ids, minlength=n_passages)

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = (
            np.bincount(rows * n_bins + bins, minlength=n_passages * n_bins)
            .reshape(n_passages, n_bins)
            .astype(np.float32)
        )
        return histogram / histogram.sum(axis=1, keepdims=True)

    word_bytes, word_offsets = to_byte_buffer(words)
    lengths = np.diff(word_offsets)
    hashes = hash_words(words)
    columns = [
        compute_frequencies(
            np.repeat(passage_ids, lengths),
            np.minimum(word_bytes, _BYTE_KINDS - 1),
            _BYTE_KINDS,
        ),
        compute_frequencies(
            passage_ids, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_frequencies(
            passage_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        )
        ** 2,
        passage_sizes / PASSAGE_WORDS,
    ]
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        passage_ids[1:] == passage_ids[:-1]
    )
    columns.append(
        np.bincount(passage_ids[1:][is_adjacent_repeat], minlength=n_passages)
        / passage_sizes
    )

    ngram_hashes = hashes
    for shift in range(_LONGEST_PHRASE):
        end_passages = passage_ids[shift:]
        keys = np.sort(
            (end_passages << 32 | (ngram_hashes >> 32).astype(np.int64))[
                end_passages == passage_ids[: len(end_passages)]
            ]
        )
        columns.append(
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages)
            / passage_sizes
        )
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[shift + 1 :]
    return np.sqrt(np.column_stack(columns).astype(np.float32)), passage_counts


def _encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches, "text", MEBIBYTE):
        features, passage_counts = extract_passage_features(block["text"])
        packed = from_byte_buffer(
            features.astype(np.float16).ravel().view(np.uint8),
            to_offsets(passage_counts) * 2 * _NUM_FEATURES,
        )
        yield block.drop_columns("text").append_column(
            "passages", pa.array(passage_counts)
        ).append_column("features", packed)


def _scores(texts: pa.Array, model: GatedAttention) -> dict[str, np.ndarray | pa.Array]:
    features, passage_counts = extract_passage_features(texts)
    non_empty = passage_counts > 0
    scores = np.zeros(len(texts))
    key_passages = np.zeros(len(texts), np.int64)
    if non_empty.any():
        scores[non_empty], attention = model.predict(
            features, passage_counts[non_empty]
        )
        attention_order = np.lexsort(
            (-attention, np.repeat(np.arange(len(texts)), passage_counts))
        )
        key_passages[non_empty] = indices_within_runs(passage_counts)[
            attention_order[to_offsets(passage_counts[non_empty])[:-1]]
        ]
    return {
        "score": scores,
        "n_passages": passage_counts,
        "key_passage": pa.array(key_passages, mask=~non_empty),
    }
