"""Exact substring deduplication: remove every long byte sequence that occurs more than once in a corpus.

The suffix index identifies suffixes that share a prefix. For each one, the windows that selected it as their
minimizer are extracted as a single *piece*. Identical windows contain the same minimizer at the same offset (its
*depth*), so pieces are grouped by minimizer and their windows are compared byte for byte. The result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.blocks import (
    MEBIBYTE,
    indices_within_runs,
    fixed_length_slices,
    to_byte_buffer,
    split_batches_by_size,
    rebatch_by_key,
)
from citescope.llm.buckets import bucket_by_id, estimate_bucket_count
from citescope.llm.documents import (
    early_shuffle_cleanup,
    select_id_and_text,
    deduplicate_by_id,
)
from citescope.llm.suffix_index import DEPTH, SuffixIndex
from citescope.plans.joins import broadcast_if_small
from citescope.plans.staging import (
    create_scratch_folder,
    stage,
    stage_compact,
    temporary_stages,
)
from citescope.sources.storage import Location

_SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint"
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_NARROWING_FACTOR = 6


def remove_duplicate_spans(
    docs: DataFrame, window: int = 200, batches: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, removed `spans` and remaining bytes (`kept`).

    A byte of the UTF-8 text is removed if it is part of a `window`-byte sequence that also occurs at another
    position, in any document. All occurrences are removed, so the result does not depend on ordering or tie-breaking.
    Null texts, empty texts and texts shorter than `window` are unchanged. Null and duplicate ids are resolved by
    `deduplicate_by_id`, so a duplicate row does not count as duplicate text.
    """
    docs = bucket_by_id(deduplicate_by_id(select_id_and_text(docs)))
    annotated = with_spans(docs, find_duplicate_spans(docs, window, batches))
    stripped = strip_spans(F.col("text"), F.col("spans"), as_text=False)
    return annotated.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        stripped.alias("kept"),
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 200, batches: int = 4, folder: Location | None = None
) -> DataFrame:
    """Build a new index in batches by id range and return the result of `get_spans_from_index`.

    Document ids must be unique. Pass `folder` to persist the index for later batches. Otherwise the index is
    temporary, with a bucket count sized for these documents only.
    """
    scratch = create_scratch_folder(docs.sparkSession)
    index = (
        SuffixIndex(folder, window)
        if folder
        else SuffixIndex(scratch, window, estimate_bucket_count(docs))
    )
    doc_id = F.col("doc_id")
    quantiles = [(i + 1) / batches for i in range(batches)]
    upper_bounds = docs.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(upper_bounds[:-1])), None]
    ):
        batch = docs if lower_bound is None else docs.filter(doc_id > lower_bound)
        index.add(batch if upper_bound is None else batch.filter(doc_id <= upper_bound))
    spans = get_spans_from_index(docs, index)
    scratch.remove()
    return spans


def get_spans_from_index(
    docs: DataFrame, index: SuffixIndex, group_limit: int = 1000
) -> DataFrame:
    """Return the sorted, maximal duplicate `spans` (`start`, `stop` byte offsets) of each document that has any.

    `docs` must be the full set of indexed documents. No task compares more than `group_limit` pieces at once. In
    larger groups, identical pieces are detected by counting. The rest are split into narrower bands, whose windows
    share more bytes, and regrouped by those bytes. In the worst case, splitting ends at single-window pieces.
    """
    window = index.window
    band_width = index.window - DEPTH + 1
    with early_shuffle_cleanup(docs.sparkSession), temporary_stages():
        positions = F.collect_set(F.struct("start", "lead", "windows"))
        # Staging discards the positions' partitioning, so Spark cannot shuffle the texts to match it.
        positions_by_doc = stage_compact(
            index.matches().groupBy("doc_id").agg(positions.alias("places"))
        )
        matched_docs = select_id_and_text(docs).join(positions_by_doc, "doc_id")
        extract = partial(_extract_pieces, window=window)
        pieces = stage_compact(
            matched_docs.mapInArrow(
                extract, f"{_SPAN_SCHEMA}, lead int, content binary"
            )
        )
        span_dfs = [pieces.filter(F.col("content").isNull())]
        pieces = pieces.filter(F.col("content").isNotNull())

        while band_width:
            pieces = _split_by_depth(pieces, window, band_width)
            skewed_keys = stage(
                pieces.groupBy("key")
                .count()
                .filter(F.col("count") > group_limit)
                .select("key")
            )
            groups = pieces.join(
                broadcast_if_small(skewed_keys), "key", "left_anti"
            ).drop("stop", "lead")
            compare = partial(_compare_windows, window=window)
            duplicate_spans = (
                groups.repartition("key")
                .sortWithinPartitions("key")
                .mapInArrow(compare, _SPAN_SCHEMA)
            )
            span_dfs.append(stage_compact(duplicate_spans))
            if skewed_keys.isEmpty():
                break
            duplicates, pieces = _deduplicate_pieces(
                stage(pieces.join(broadcast_if_small(skewed_keys), "key", "left_semi"))
            )
            span_dfs.append(duplicates)
            band_width = 0 if band_width == 1 else -(-band_width // _NARROWING_FACTOR)

        spans = reduce(
            DataFrame.union, (df.select("doc_id", "start", "stop") for df in span_dfs)
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
        return stage_compact(
            spans_by_doc.withColumn(
                "spans", F.arrow_udf(_merge_spans, _SPANS_TYPE)("spans")
            ),
            lasting=True,
        )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add or replace the `spans` column, using an empty array for documents with no duplicate spans."""
    joined = docs.drop("spans").join(broadcast_if_small(spans), "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))


def strip_spans(text: Column, spans: Column, as_text: bool = True) -> Column:
    """Remove `spans` from `text`, preserving nulls. With `as_text`, also drop partially removed characters."""

    def strip_bytes(
        text_bytes: bytes | None, starts: list[int], stops: list[int]
    ) -> bytes | None:
        if not starts:
            return text_bytes
        segments = [
            text_bytes[begin:end]
            for begin, end in zip([0, *stops], [*starts, len(text_bytes)])
        ]
        return b"".join(
            segment.decode(errors="ignore").encode() if as_text else segment
            for segment in segments
        )

    def strip_batch(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        stripped_texts = map(
            strip_bytes, texts.to_pylist(), starts.to_pylist(), stops.to_pylist()
        )
        return pa.array(stripped_texts, pa.binary(), size=len(texts))

    # Only send texts with spans to remove to the Python UDF.
    binary = text.cast("binary")
    stripped = F.coalesce(
        F.arrow_udf(strip_batch, "binary")(
            F.when(F.size(spans) > 0, binary), spans["start"], spans["stop"]
        ),
        binary,
    )
    return stripped.cast("string") if as_text else stripped


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct pieces with their content, plus a null-content row per occurrence of a duplicate."""
    for block in split_batches_by_size(batches, "text", 2 * MEBIBYTE):
        data, offsets = to_byte_buffer(block["text"])
        doc_indices = block["places"].value_parent_indices().to_numpy()
        starts, leads, window_counts = (
            values.to_numpy() for values in block["places"].flatten().flatten()
        )
        stops = starts + window_counts + window - 1

        data, content_to_id = data.tobytes(), {}
        bounds = zip(
            (offsets[doc_indices] + starts).tolist(),
            (offsets[doc_indices] + stops).tolist(),
        )
        content_ids = np.array(
            [
                content_to_id.setdefault(data[begin:end], len(content_to_id))
                for begin, end in bounds
            ]
        )
        _, first_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )

        pieces = pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "stop": stops,
                "lead": leads,
            }
        )
        yield pieces.take(first_rows).append_column(
            "content", pa.array(list(content_to_id), pa.binary())
        )
        duplicates = pieces.filter(counts[content_ids] > 1)
        yield duplicates.append_column(
            "content", pa.nulls(len(duplicates), pa.binary())
        )


def _split_by_depth(pieces: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split pieces by the minimizer's offset within each window, into bands of `band_width` offsets.

    The grouping `key` is a hash of the band and the bytes around the minimizer that all its windows share.
    """
    lead, band = F.col("lead"), F.col("band")
    last_lead = lead - (F.length("content") - window)
    bands = F.sequence(
        F.floor(last_lead / band_width).cast("int"),
        F.floor(lead / band_width).cast("int"),
    )
    max_lead = F.least(lead, (band + 1) * band_width - 1)
    min_lead = F.greatest(last_lead, band * band_width)
    offset = lead - max_lead
    length = max_lead - min_lead + window
    return pieces.withColumn("band", F.explode(bands)).select(
        F.xxhash64(
            band,
            F.substring(
                "content", lead - band * band_width + 1, window - band_width + 1
            ),
        ).alias("key"),
        "doc_id",
        (F.col("start") + offset).alias("start"),
        (F.col("start") + offset + length).alias("stop"),
        max_lead.alias("lead"),
        F.substring("content", offset + 1, length).alias("content"),
    )


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all pieces with duplicate content, and one representative piece per distinct content."""
    first_position = F.min(F.struct("doc_id", "start", "stop", "lead")).alias("place")
    content_counts = stage_compact(
        pieces.groupBy("content").agg(first_position, F.count("*").alias("copies"))
    )
    duplicates = pieces.join(
        content_counts.filter("copies > 1"), "content", "left_semi"
    )
    return duplicates, content_counts.select("place.*", "content")


def _compare_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "key", 1000):
        encoded = block["content"].dictionary_encode()
        content_ids = encoded.indices.to_numpy()
        starts = block["start"].to_numpy()
        data, offsets = to_byte_buffer(encoded.dictionary)
        lengths = np.diff(offsets)
        _, first_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicates = np.flatnonzero(counts[content_ids] > 1)
        yield _build_span_batch(
            block,
            duplicates,
            starts[duplicates],
            starts[duplicates] + lengths[content_ids[duplicates]],
        )

        # Only groups with multiple distinct contents need a window-level comparison.
        _, group_ids, distinct_counts = np.unique(
            block["key"].to_numpy()[first_rows], return_inverse=True, return_counts=True
        )
        window_counts = np.where(
            distinct_counts[group_ids] > 1, lengths - window + 1, 0
        )
        parent_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        shifts = indices_within_runs(window_counts)
        window_ids = (
            fixed_length_slices(data, offsets[parent_ids] + shifts, window)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = (np.bincount(window_ids)[window_ids] > 1) & (
            counts[parent_ids] == 1
        )
        parent_ids = parent_ids[is_shared]
        shifts = shifts[is_shared]

        is_boundary = np.diff(offsets[parent_ids] + shifts, prepend=-2, append=-2) != 1
        rows = first_rows[parent_ids[is_boundary[:-1]]]
        yield _build_span_batch(
            block,
            rows,
            starts[rows] + shifts[is_boundary[:-1]],
            starts[rows] + shifts[is_boundary[1:]] + window,
        )


def _build_span_batch(
    block: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": block["doc_id"].take(rows), "start": starts, "stop": stops}
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each list of spans and merge overlapping or adjacent ones."""
    # Offset consecutive documents by 2 ** 32 bytes so that all of them can be merged in one pass.
    doc_offsets = spans.value_parent_indices().to_numpy() << 32
    starts, stops = (
        np.sort(values.to_numpy() + doc_offsets) for values in spans.flatten().flatten()
    )
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    stops = np.append(stops[gaps], stops[-1:])
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, stops & 0xFFFFFFFF], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(spans) + 1)).astype(np.int32),
        merged,
    )
