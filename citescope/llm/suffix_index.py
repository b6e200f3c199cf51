"""Incremental, leveled sparse suffix arrays for finding candidate long duplicate substrings in a corpus.

A *window* is a string of `window` bytes inside one document. Its *minimizer* is the suffix within it whose first
bytes have the lowest hash. The minimizer depends only on the window's content, so two identical windows have
minimizers that share at least `DEPTH` leading bytes. Only minimizers are indexed, about two per window length, and
no duplicate is missed.

A suffix array is a table of these suffixes, bucketed and sorted by their first `DEPTH` bytes. Each batch of
documents produces one, which is merge-scanned against the existing levels and then becomes the newest level. Levels
of similar size are compacted, so both the number of levels and the number of rewrites per suffix are logarithmic.
All levels use the same bucketing: a suffix is shuffled once, and scans and merges run bucket by bucket.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.errors import ConcurrentWriteError, UsageError
from citescope.llm.blocks import (
    MEBIBYTE,
    indices_within_runs,
    flag_first_and_duplicated,
    fixed_length_slices,
    to_byte_buffer,
    split_batches_by_size,
)
from citescope.llm.buckets import default_bucket_count
from citescope.llm.documents import early_shuffle_cleanup, select_id_and_text
from citescope.plans.buckets import read_buckets, write_buckets
from citescope.plans.staging import (
    with_pushdown_barrier,
    repartition_for_write,
    stage,
    temporary_stages,
)
from citescope.session import session_settings
from citescope.sources.storage import Location, OwnFolder

DEPTH = 32

# A suffix is the minimizer of `windows` consecutive windows. The first begins at `start`, `lead` bytes before it.
PLACE = "doc_id bigint, start bigint, lead int, windows int"
_SUFFIX = f"prefix binary, {PLACE}"
_EQUAL_SIZE_RATIO = 1.5
_WINDOWS_AT_ONCE = 1 << 19

# One hash in 16 is below this threshold, so nearly every window's minimizer is too.
_LOW_HASH = np.uint64(1 << 60)

# Prefixes are nearly unique, so Parquet would build a dictionary for each file only to discard it.
_NO_DICTIONARY = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class _IndexState:
    window: int
    buckets: int
    batches: int = 0
    levels: list[tuple[str, int]] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)


class SuffixIndex:
    """A suffix index persisted in a directory. An existing index keeps its original `window` and `buckets`.

    `buckets` defaults to the session's shuffle partitions; allow one per gigabyte of text that the index will hold.
    """

    def __init__(
        self, location: Location, window: int = 200, buckets: int | None = None
    ):
        if window < DEPTH:
            raise UsageError(f"A window must have at least {DEPTH} bytes")
        self._location = location
        self._spark = location.spark
        self._own: dict[str, OwnFolder] = {}
        if state_files := (location / "states").names():
            self._state = _IndexState(
                **json.loads((location / "states" / state_files[-1]).read_text())
            )
        else:
            self._state = _IndexState(
                window, buckets or default_bucket_count(self._spark)
            )

    @property
    def window(self) -> int:
        return self._state.window

    def level_sizes(self) -> list[int]:
        """Return the number of suffixes in each level, oldest first."""
        return [size for _, size in self._state.levels]

    def matches(self) -> DataFrame:
        """Return the positions of all suffixes that share a `DEPTH`-byte prefix with another. May contain duplicates."""
        return self._spark.read.schema(PLACE).parquet(
            *(str(self._location / name) for name in self._state.matches)
        )

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents with unique IDs. On failure, the index is left unchanged."""
        with early_shuffle_cleanup(self._spark), temporary_stages():
            levels = self._merge_equal_levels(self._state.levels)
            select_suffixes = partial(_select_suffixes, window=self.window)
            suffixes_df = stage(
                select_id_and_text(docs).mapInArrow(
                    select_suffixes, f"{_SUFFIX}, matched boolean"
                ),
                **_NO_DICTIONARY,
            )
            indexed_df = suffixes_df.filter(F.col("prefix").isNotNull()).drop("matched")
            new_level = self._write_level(
                _sort_within_buckets(indexed_df, self._state.buckets)
            )

            matches_folder = self._location.new_folder("matches-")
            scan_matches_df = merge_scan(
                self.read_level(new_level[0]),
                [self.read_level(name) for name, _ in levels],
            )
            matches_df = scan_matches_df.unionByName(
                suffixes_df.filter("matched").drop("prefix", "matched")
            )
            repartition_for_write(matches_df).write.parquet(matches_folder.path)
        self._save([*levels, new_level], matches_folder.name)

    def read_level(self, name: str) -> DataFrame:
        return read_buckets(
            self._location / name, _SUFFIX, "prefix", self._state.buckets
        )

    def _write_level(self, suffixes_df: DataFrame) -> tuple[str, int]:
        folder = self._location.new_folder("level-")
        self._own[folder.name] = folder
        return (
            folder.name,
            write_buckets(
                suffixes_df, "prefix", self._state.buckets, folder, **_NO_DICTIONARY
            ).count(),
        )

    def _merge_equal_levels(
        self, levels: list[tuple[str, int]]
    ) -> list[tuple[str, int]]:
        """Compact the newest levels of similar size. Deferred until the next batch, so the last batch avoids a merge."""
        retained, to_merge = levels[:-1], levels[-1:]
        while retained and retained[-1][1] <= _EQUAL_SIZE_RATIO * sum(
            size for _, size in to_merge
        ):
            to_merge.append(retained.pop())
        if len(to_merge) < 2:
            return levels
        # Force a bucketed scan: a plain write does not require one, so Spark would otherwise split the files freely.
        with session_settings(
            self._spark,
            {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
        ):
            return [
                *retained,
                self._write_level(
                    _union_by_bucket(self.read_level(name) for name, _ in to_merge)
                ),
            ]

    def _save(self, levels: list[tuple[str, int]], matches_folder_name: str) -> None:
        state = self._state
        state = replace(
            state,
            batches=state.batches + 1,
            levels=levels,
            matches=[*state.matches, matches_folder_name],
        )
        if not (self._location / "states" / f"{state.batches:010d}.json").create_text(
            json.dumps(asdict(state))
        ):
            raise ConcurrentWriteError(
                f"{self._location} was changed by another writer; add the batch again"
            )
        self._state = state
        for name in self._own.keys() - dict(levels).keys():
            self._own.pop(name).remove()


def merge_scan(new_level_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Merge each bucket's sorted runs and return the positions of duplicate prefixes that occur in the new level."""
    runs = [
        level_df.withColumn("is_new", F.lit(level_df is new_level_df))
        for level_df in (*levels, new_level_df)
    ]
    prefix_window = Window.partitionBy("prefix")
    is_match = (F.count("*").over(prefix_window) > 1) & F.max("is_new").over(
        prefix_window
    )
    return (
        _union_by_bucket(runs)
        .withColumn("matched", is_match)
        .filter("matched")
        .drop("prefix", "is_new", "matched")
    )


def _sort_within_buckets(suffixes_df: DataFrame, buckets: int) -> DataFrame:
    """Presort each bucket. The writer's sort hashes both prefixes per comparison, so it is only fast on sorted rows."""
    sorted_df = suffixes_df.repartition(buckets, "prefix").sortWithinPartitions(
        "prefix"
    )
    # The barrier's generator expression keeps Catalyst from eliminating this sort as redundant.
    return with_pushdown_barrier(sorted_df, "prefix", F.col("prefix"))


def _union_by_bucket(levels: Iterable[DataFrame]) -> DataFrame:
    """Union levels with one task per bucket. Spark detects matching bucketing only if the key has no table qualifier."""
    union_df = reduce(
        DataFrame.union,
        (level_df.withColumnRenamed("prefix", "key") for level_df in levels),
    )
    return union_df.withColumnRenamed("key", "prefix")


def _select_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield minimizer suffixes, flagging duplicates within a block. Only the first keeps its prefix for indexing.

    This limits skew: even a passage shared by a third of all documents sends only one row per block to its bucket.
    """
    for block in split_batches_by_size(batches, "text", 8 * MEBIBYTE):
        data, offsets = to_byte_buffer(block["text"])
        if np.diff(offsets).max() < window:
            continue
        runs = [
            _find_minimizer_runs(data, offsets, first_window, window)
            for first_window in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE)
        ]
        minimizers, starts, window_counts = map(np.concatenate, zip(*runs))
        doc_indices = np.searchsorted(offsets, starts, "right") - 1

        prefixes = fixed_length_slices(data, minimizers, DEPTH)
        is_first, is_duplicated = flag_first_and_duplicated(prefixes)
        yield pa.record_batch(
            {
                "prefix": pc.if_else(is_first, prefixes, None),
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts - offsets[doc_indices],
                "lead": (minimizers - starts).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "matched": is_duplicated,
            }
        )


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, first_window: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return each minimizer's position, run start and window count for the chunk starting at `first_window`."""
    choices = window - DEPTH + 1
    last_window = min(first_window + _WINDOWS_AT_ONCE - 1, len(data) - window)

    # Rank each suffix by the upper 32 bits of the hash of its first 8 bytes, breaking ties by leftmost position.
    hashes = np.ndarray(
        last_window - first_window + choices, "<u8", data, first_window, (1,)
    ) * np.uint64(0x9E3779B97F4A7C15)
    candidates = _find_candidates(hashes < _LOW_HASH, choices)
    minimizers, rank_decreases = _find_window_minima(
        first_window + candidates, hashes[candidates] >> 32, choices
    )

    # Limit each run to windows that lie inside the minimizer's document and contain no lower-ranked neighbour.
    doc_end_indices = np.searchsorted(offsets, minimizers, "right")
    starts = np.maximum(
        minimizers - choices + 1, np.maximum(offsets[doc_end_indices - 1], first_window)
    )
    ends = np.minimum(
        minimizers, np.minimum(offsets[doc_end_indices] - window, last_window)
    )
    np.maximum(starts[1:], minimizers[:-1] + 1, out=starts[1:], where=~rank_decreases)
    np.minimum(ends[:-1], minimizers[1:] - choices, out=ends[:-1], where=rank_decreases)
    is_nonempty = starts <= ends
    return (
        minimizers[is_nonempty],
        starts[is_nonempty],
        (ends - starts + 1)[is_nonempty],
    )


def _find_candidates(is_low_hash: np.ndarray, choices: int) -> np.ndarray:
    """Return the low-hash positions, plus every position in a gap of at least `choices` without a low hash."""
    positions = np.flatnonzero(is_low_hash)
    gap_starts = np.append(0, positions + 1)
    gap_lengths = np.append(positions, len(is_low_hash)) - gap_starts
    long_gaps = np.flatnonzero(gap_lengths >= choices)
    gap_indices = np.repeat(long_gaps, gap_lengths[long_gaps])
    return np.insert(
        positions,
        gap_indices,
        gap_starts[gap_indices] + indices_within_runs(gap_lengths[long_gaps]),
    )


def _find_window_minima(
    positions: np.ndarray, ranks: np.ndarray, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the sliding-window minima, and whether the rank decreases from each to the next.

    A position is pruned if no window fits between its two lower-ranked neighbours. This takes at most `choices` passes.
    """
    while True:
        rank_decreases = ranks[1:] < ranks[:-1]
        keep_mask = np.ones(len(positions), bool)
        keep_mask[1:-1] = (
            rank_decreases[:-1]
            | ~rank_decreases[1:]
            | (positions[2:] - positions[:-2] > choices)
        )
        if keep_mask.all():
            return positions, rank_decreases
        keep_indices = np.flatnonzero(keep_mask)
        positions = positions[keep_indices]
        ranks = ranks[keep_indices]
