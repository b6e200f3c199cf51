"""Array helpers for executor-side code, which processes rows in small batches to bound memory use."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEBIBYTE = 1 << 20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so a text or list column has about `target_size` bytes or elements per batch."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(length_fn(batch[column]).fill_null(0).to_numpy())
        split_points = np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key to about `target_rows` rows per batch, keeping each key in one batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        key_boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        split_points = [
            0,
            *key_boundaries[np.diff(key_boundaries // target_rows, prepend=0) > 0],
        ]
        for start, stop in pairwise(split_points):
            yield pending.slice(start, stop - start)
        pending = pending.slice(split_points[-1])
    if pending is not None and len(pending):
        yield pending


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def fixed_length_slices(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    """Return `length` bytes from each start offset. Slices may overlap."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    return from_byte_buffer(windows.ravel(), np.arange(len(starts) + 1) * length)


def to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based indices within each run: lengths 2, 3 give 0, 1, 0, 1, 2."""
    offsets = to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flag_first_and_duplicated(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each value, and all values that occur more than once."""
    codes = values.dictionary_encode().indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        np.bincount(codes)[codes] > 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def split_words(
    data: np.ndarray, offsets: np.ndarray, extra_boundaries: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts in `to_byte_buffer` format on whitespace. Return the words and each text's offset into them.

    A new word also starts at each position in `extra_boundaries`.
    """
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.concatenate([[True], ~is_word_byte])
    is_boundary[offsets] = True
    if extra_boundaries is not None:
        is_boundary[extra_boundaries] = True
    is_word_start = is_boundary[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    words = from_byte_buffer(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty word, deterministic across tasks."""
    data, offsets = to_byte_buffer(words)
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.add.reduceat(
        mix64(indices_within_runs(np.diff(offsets)) << 8 | data), offsets[:-1]
    )


class WordCache:
    """A per-worker cache of token ids by word, to avoid encoding the same word repeatedly.

    The cache stops growing once it reaches `capacity` bytes. Frequent words are already cached by then.
    """

    def __init__(self, capacity: int = 48 * MEBIBYTE):
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        words: pa.Array,
        offsets: np.ndarray,
        encode_fn: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return each text's token ids from its words. `encode_fn` maps the distinct uncached words to their ids."""
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, encode_fn(new_words.view(pa.string()))])
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids

        ids_per_word = ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )
