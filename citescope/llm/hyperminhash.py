"""HyperMinHash sketches of a text's word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select one of 256 buckets. For the minimum hash in each bucket, a 16-bit register
stores the position of the leading one and the 10 bits after it; 0 marks an empty bucket. A sketch takes 512 bytes.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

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

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTERS_PER_BAND = 4
BANDS = BUCKETS // REGISTERS_PER_BAND
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, registers binary"

_LONGER_BANDS, _FURTHER_REGISTERS = 4, 3

# A double represents this many bits exactly, so its exponent gives the number of leading zeros.
_VALUE_BITS = 53


def sketch_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute a `SKETCH_SCHEMA` row per `doc_id` and `text`. Texts with the same `digest` are equal ignoring ASCII case."""
    for batch in split_batches_by_size(batches, "text", MEBIBYTE):
        data, offsets = to_byte_buffer(batch["text"])
        lowercased = data.tobytes().lower()
        words, word_offsets = split_words(np.frombuffer(lowercased, np.uint8), offsets)
        hashes, counts = _hash_shingles(hash_words(words), word_offsets, shingle_words)
        distinct_counts = [
            _count_distinct(hashes[start:stop])
            for start, stop in pairwise(to_offsets(counts))
        ]
        digests = [
            hashlib.sha256(lowercased[start:stop]).digest()
            for start, stop in pairwise(offsets)
        ]
        registers = build_registers(hashes, counts).view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(distinct_counts, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "registers": from_byte_buffer(
                    registers.ravel(), np.arange(len(batch) + 1) * registers.shape[1]
                ),
            }
        )


def build_registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one row of registers for each run of `hashes`, with run lengths given by `counts`."""
    empty_sentinel = 1 << _VALUE_BITS
    flat_indices = np.repeat(np.arange(len(counts)) * BUCKETS, counts) + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_hashes = np.full(len(counts) * BUCKETS, empty_sentinel, np.uint64)
    np.minimum.at(min_hashes, flat_indices, hashes & (empty_sentinel - 1) | 1)
    fraction, exponent = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((_VALUE_BITS + 1 - exponent) << MANTISSA_BITS | mantissa)
        .astype("<u2")
        .reshape(-1, BUCKETS)
    )


def decode_registers(column: pa.Array) -> np.ndarray:
    return to_byte_buffer(column)[0].view("<u2").reshape(-1, BUCKETS)


def compute_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute LSH `bands` per non-empty sketch. Sets of similarity s share none with probability (1 - s ** 4) ** 64."""
    for batch, register_hashes in _densify_sketches(batches):
        keys = (
            register_hashes.reshape(-1, REGISTERS_PER_BAND).sum(axis=1).view(np.int64)
        )
        bands = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * BANDS, keys
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "bands": bands})


def longer_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each sketch's band key (`group`) into four longer bands, each adding three registers selected by the key.

    Two sets of similarity s that shared the band share 4 * s ** 3 of the longer bands on average. That is less than
    one for s below 0.63, so dissimilar pairs are gradually pruned, while pairs at 0.75 or more collide more often.
    """
    for batch, register_hashes in _densify_sketches(batches):
        for seeds in np.arange(
            _LONGER_BANDS * _FURTHER_REGISTERS, dtype=np.uint64
        ).reshape(_LONGER_BANDS, -1):
            band_hashes = mix64(mix64(batch["group"].to_numpy())[:, None] + seeds)
            extra_hashes = np.take_along_axis(
                register_hashes, (band_hashes % BUCKETS).astype(np.int64), axis=1
            )
            yield pa.record_batch(
                {
                    "group": (band_hashes ^ extra_hashes).sum(axis=1).view(np.int64),
                    "doc_id": batch["doc_id"],
                }
            )


def estimate_jaccard(
    sketch: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of `sketch` to each candidate, and the bucket count behind each estimate.

    Two different minima occasionally collide on the same register value. With a and b elements per bucket, the
    minima are approximately exponentially distributed, and a register value at x has an average width of
    x / (2 ln 2 * 2 ** MANTISSA_BITS). Integrating over x gives the expected collision count, which is subtracted.
    """
    num_matches = np.count_nonzero((candidates == sketch) & (sketch > 0), axis=1)
    num_filled = np.count_nonzero(candidates | sketch, axis=1)
    load = (size + sizes) / BUCKETS
    overlap = (
        size
        / (size + sizes)
        * sizes
        / (size + sizes)
        * (1 - (1 + load) * np.exp(-load))
    )
    expected_collisions = BUCKETS * overlap / (2 * math.log(2) * (1 << MANTISSA_BITS))
    return (num_matches - expected_collisions) / num_filled, num_filled


def _densify_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of non-empty sketches along with a hash of every densified register.

    Short texts would otherwise all match on their empty buckets, so each empty bucket first copies the register of
    a filled bucket, found using its own fixed pseudorandom probe sequence.
    """
    buckets = np.arange(BUCKETS)
    probe_keys = mix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS)
    np.fill_diagonal(probe_keys, 0)
    probe_order = np.argsort(probe_keys, axis=0)
    probe_ranks = np.argsort(probe_order, axis=0).astype(np.uint8)

    for batch in split_batches_by_size(batches, "registers", MEBIBYTE):
        registers = decode_registers(batch["registers"])
        min_ranks = np.array(
            [probe_ranks[is_filled].min(axis=0) for is_filled in registers > 0]
        )
        densified = np.take_along_axis(
            registers, probe_order[min_ranks, buckets], axis=1
        )
        yield batch, mix64((buckets << 8 | min_ranks) << 16 | densified)


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, including duplicates, and their count per text. A text below the shingle size is one shingle."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = np.repeat(offsets[:-1], counts) + indices_within_runs(counts)
    text_ends = np.repeat(offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(shingle_words):
        hashes = mix64(
            hashes
            + word_hashes.take(starts + step, mode="clip") * (starts + step < text_ends)
        )
    return hashes, counts


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return len(sorted_hashes) - np.count_nonzero(
        sorted_hashes[1:] == sorted_hashes[:-1]
    )
