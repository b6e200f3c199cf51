"""Pack documents into fixed-length training sequences using first-fit decreasing.

Documents are hashed into groups that are packed independently. Spark sorts each group's pieces by descending
length, and each task streams through them, holding only a tournament tree of the remaining capacity per sequence.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.blocks import (
    MEBIBYTE,
    indices_within_runs,
    from_byte_buffer,
    split_batches_by_size,
    to_offsets,
)
from citescope.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    broadcast_to_workers,
)
from citescope.llm.tokens import TextEncoder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_GROUP_SHIFT = 32


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    end_id: int = 1,
    group_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its `sequence_id` and `offset`.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` in total, so a null or empty text is
    one token. Only documents longer than `capacity` are split, into full pieces and a remainder. A piece holds
    `length` tokens beginning at `start`, stored in `ids` as little-endian 32-bit integers. Each group has about
    `group_size` documents. Ties in length are broken by id, so the result depends only on the rows and the seed.
    Null and duplicate ids are handled by `deduplicate_by_id`. Sequence ids are unique but not consecutive.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    n_groups = max(1, round(docs.count() / group_size))
    broadcast_encoder = broadcast_to_workers(docs.sparkSession, encoder)
    return (
        docs.mapInArrow(
            partial(
                _split_into_pieces,
                encoder=broadcast_encoder,
                capacity=capacity,
                end_id=end_id,
            ),
            _PIECE_SCHEMA,
        )
        .withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_groups)))
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start")
        .mapInArrow(
            partial(_pack_pieces, capacity=capacity),
            f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, the padded `ids`, and the `doc_ids` and `offsets` of its pieces.

    A sequence is padded to `capacity` unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    pad_ids = F.substring(
        F.lit(pad_id.to_bytes(4, "little") * capacity), 1, 4 * pad_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            pad_ids,
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class TournamentTree:
    """Binary tree with bins as leaves. Each node stores its subtree's maximum free capacity. Doubles when full."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bins = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset in that bin."""
        if self._room[1] < length:
            self._double()
        remaining, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._bins, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._bins :] + [self._capacity] * self._bins
        self._bins = len(leaves)
        self._room = remaining = [0] * self._bins + leaves
        for node in range(self._bins - 1, 0, -1):
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches, "text", 4 * MEBIBYTE):
        encoded = encoder().encode(block["text"])
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4")
        token_counts += 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(block)), piece_counts)
        starts = indices_within_runs(piece_counts) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": from_byte_buffer(ids.view(np.uint8), 4 * to_offsets(lengths)),
            }
        )


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    current_group = tree = None
    for batch in batches:
        groups = batch["group"].to_numpy()
        placements = np.zeros((len(batch), 2), np.int64)
        for row, (group, length) in enumerate(
            zip(groups.tolist(), batch["length"].to_numpy().tolist())
        ):
            if group != current_group:
                current_group = group
                tree = TournamentTree(capacity)
            placements[row] = tree.place(length)
        batch = batch.drop_columns("group").append_column(
            "sequence_id", pa.array(groups << _GROUP_SHIFT | placements[:, 0])
        )
        yield batch.append_column("offset", pa.array(placements[:, 1]))
