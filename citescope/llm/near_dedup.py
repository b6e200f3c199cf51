"""Near-duplicate detection with HyperMinHash.

1. Sketch each text and keep one representative of each set of exact duplicates.
2. Bucket sketches by LSH band. Buckets with many unrelated texts are split using longer bands.
3. Within buckets, cluster candidates using the collision-corrected Jaccard estimate.
4. Within clusters, verify edges on the full shingle sets. Only this step shuffles text, and only for candidates.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.llm.blocks import flag_first_and_duplicated, to_offsets
from citescope.llm.documents import (
    early_shuffle_cleanup,
    select_id_and_text,
    deduplicate_by_id,
)
from citescope.llm.hyperminhash import (
    BUCKETS,
    SKETCH_SCHEMA,
    decode_registers,
    compute_band_keys,
    estimate_jaccard,
    longer_bands,
    sketch_texts,
)
from citescope.llm.linking import find_connected_components, build_similarity_edges
from citescope.plans.joins import broadcast_if_small
from citescope.plans.staging import stage, stage_compact, temporary_stages

_ENTRY = "group bigint, doc_id bigint, is_first boolean, met boolean"

# Pairs whose estimate is up to this many standard errors below the threshold still go to exact verification.
_STANDARD_ERRORS = 5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_sketches: int = 256,
    block_shingles: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` for each document.

    A text's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter text is one
    shingle. Two documents share an edge if their Jaccard similarity is at least `threshold`. Null, empty and blank
    texts have no shingles and no edges. Null and duplicate ids are handled by `deduplicate_by_id`.

    There are no false positives. At the default threshold, banding and estimation miss at most a few edges per
    million. The bands are tuned for thresholds of 0.7 and above. Splitting oversized buckets can miss up to about 2
    in 100,000 more of the edges right at the threshold (see `build_similarity_edges`). The block sizes bound memory
    per task.
    """
    with early_shuffle_cleanup(docs.sparkSession), temporary_stages():
        docs = deduplicate_by_id(select_id_and_text(docs))
        sketches = stage(
            docs.mapInArrow(
                partial(sketch_texts, shingle_words=shingle_words), SKETCH_SCHEMA
            )
        )
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "registers")
        )
        unique_sketches = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )
        unique_sketches = stage_compact(unique_sketches)

        approx_comparator = partial(_estimated_jaccard_comparator, threshold=threshold)
        candidates = build_similarity_edges(
            _find_bucket_members(unique_sketches),
            unique_sketches.drop("digest"),
            approx_comparator,
            block_sketches,
            _finer_buckets,
        )
        members = find_connected_components(candidates).join(unique_sketches, "doc_id")
        members = members.select(
            "doc_id",
            F.col("component_id").alias("group"),
            F.col("n_shingles").alias("weight"),
        )
        members = stage_compact(members)
        texts = docs.join(
            broadcast_if_small(stage(members.select("doc_id"))), "doc_id", "left_semi"
        )
        exact_comparator = partial(
            _exact_jaccard_comparator,
            threshold=Fraction(str(threshold)),
            shingle_words=shingle_words,
        )
        components = find_connected_components(
            build_similarity_edges(members, texts, exact_comparator, block_shingles)
        )

        component_id = F.coalesce("component_id", "doc_id")
        digest_components = unique_sketches.join(components, "doc_id", "left").select(
            "digest", component_id.alias("component_id")
        )
        clustered = sketches.join(
            broadcast_if_small(stage_compact(digest_components)), "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return stage_compact(clustered, lasting=True)


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, deduplicating buckets with identical membership.

    Sketches that collide within a block are already known not to be singletons. To limit skew, only the first is
    shuffled to the bucket's task, so even a bucket with a third of all rows sends that task one row per block.
    """
    entries = sketches.select("doc_id", "registers").mapInArrow(_explode_bands, _ENTRY)
    bucket_window = Window.partitionBy(
        "group", F.when(~F.col("is_first"), F.col("doc_id"))
    )
    entries = entries.withColumn(
        "met", F.col("met") | (F.count("*").over(bucket_window) > 1)
    )
    members = stage_compact(
        entries.filter("met").select("group", "doc_id", F.lit(1).alias("weight"))
    )

    fingerprint = F.struct(
        F.count("*"), F.min("doc_id"), F.bit_xor(F.xxhash64("doc_id"))
    ).alias("who")
    unique_buckets = (
        members.groupBy("group")
        .agg(fingerprint)
        .groupBy("who")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    return stage_compact(
        members.join(
            broadcast_if_small(stage_compact(unique_buckets)), "group", "left_semi"
        )
    )


def _explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in compute_band_keys(batches):
        keys = block["bands"].flatten()
        ids = block["doc_id"].take(block["bands"].value_parent_indices())
        is_first, is_duplicated = flag_first_and_duplicated(keys)
        yield pa.record_batch(
            {"group": keys, "doc_id": ids, "is_first": is_first, "met": is_duplicated}
        )


def _finer_buckets(members: DataFrame) -> DataFrame:
    sub_buckets = members.select("group", "doc_id", "registers").mapInArrow(
        longer_bands, "group bigint, doc_id bigint"
    )
    return sub_buckets.withColumn("weight", F.lit(1))


def _estimated_jaccard_comparator(
    rows: pa.RecordBatch, threshold: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    registers = decode_registers(rows["registers"])
    sizes = rows["n_shingles"].to_numpy()
    min_estimate = (
        threshold - _STANDARD_ERRORS * (threshold * (1 - threshold) / BUCKETS) ** 0.5
    )

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        estimates, n_filled = estimate_jaccard(
            registers[index], sizes[index], registers[candidates], sizes[candidates]
        )
        # Allow extra tolerance for small sets, where one bucket collision shifts the estimate by 1 / n_filled.
        return estimates + 1 / n_filled >= min_estimate

    return is_similar


def _exact_jaccard_comparator(
    rows: pa.RecordBatch, threshold: Fraction, shingle_words: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    shingle_to_id: dict[tuple[bytes, ...], int] = {}
    shingle_sets = []
    for text in rows["text"].cast(pa.binary()).to_pylist():
        words = text.lower().split()
        shingles = set(
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
        )
        shingle_sets.append(
            np.array(
                [
                    shingle_to_id.setdefault(shingle, len(shingle_to_id))
                    for shingle in shingles
                ]
            )
        )
    sizes = np.array([len(ids) for ids in shingle_sets])
    flat_ids = np.concatenate(shingle_sets)
    offsets = to_offsets(sizes)
    query_mask = np.zeros(len(shingle_to_id), np.int32)

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        first = candidates[0]
        start = offsets[candidates[0]]
        query_mask[shingle_sets[index]] = 1
        overlap = np.add.reduceat(
            query_mask[flat_ids[start:]], offsets[first:-1] - start, dtype=np.int64
        )[candidates - first]
        query_mask[shingle_sets[index]] = 0
        return (
            overlap * threshold.denominator
            >= (sizes[index] + sizes[candidates] - overlap) * threshold.numerator
        )

    return is_similar
