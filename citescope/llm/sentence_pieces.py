"""SentencePiece encoding and decoding, reusing the Viterbi lattice across words with a common prefix.

Normalised text is split into words, each starting with the markers for its leading spaces. No piece crosses a word
boundary. Each task sorts its distinct uncached words, which is equivalent to a depth-first traversal of their trie,
and keeps one lattice column per character of the current path. For each new word it truncates the lattice to the
common prefix and computes only the remaining columns.

For a unigram model, the best path maximises the sum of piece scores. For a BPE model, it is the unique path on which
no two adjacent pieces would have been merged differently. In both cases the ids match the SentencePiece library,
which is used here only to load the model and normalise text.
"""

import math
import re
from collections.abc import Iterator
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citescope.errors import SettingsError
from citescope.llm.blocks import (
    MEBIBYTE,
    WordCache,
    from_byte_buffer,
    to_byte_buffer,
    split_batches_by_size,
    to_offsets,
)
from citescope.llm.documents import select_id_and_text, broadcast_to_workers

SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 600_000

# A lattice column: the score of the best path to this position, and that path's last piece.
_Column = tuple[float, str]


def encode_pieces(docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Tokenize each row, returning `doc_id`, the piece `ids`, and `text_sha256` for round-trip checks.

    A null or empty text has no ids. Rows are encoded independently, so null ids and duplicates pass through.
    """
    broadcast_model = broadcast_to_workers(docs.sparkSession, model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, "text", 4 * MEBIBYTE):
            yield block.set_column(1, "ids", broadcast_model().encode(block["text"]))

    texts = select_id_and_text(docs).select(
        "doc_id", F.col("text").cast("binary"), F.sha2("text", 256).alias("text_sha256")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, text_sha256 string"
    )


def decode_pieces(df: DataFrame, model: "PieceModel") -> DataFrame:
    """Add or replace `text` by decoding `ids`. Null arrays give empty text; null or out-of-range ids are skipped.

    The round trip is lossless if the model has byte fallback and doesn't normalise, except that a literal
    `SPACE_MARKER` decodes to a space.
    """
    broadcast_model = broadcast_to_workers(df.sparkSession, model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, "ids", MEBIBYTE):
            yield block.append_column("text", broadcast_model().decode(block["ids"]))

    df = df.drop("text")
    return df.mapInArrow(
        decode_batches, df.withColumn("text", F.lit(None).cast("string")).schema
    )


class PieceModel:
    """A SentencePiece model whose `kind` is `bpe` or `unigram`. The model file is read on the driver."""

    def __init__(self, path: str | Path, kind: str = "bpe"):
        if kind not in ("bpe", "unigram"):
            raise SettingsError(f"Unknown kind of model: {kind}")
        self._is_bpe = kind == "bpe"
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in self._ids
        ):
            raise SettingsError(f"{path} has pieces that span words")

        self._surfaces = pa.array([*surfaces, b""], pa.binary())
        self._adds_space = processor.normalize("a").startswith(SPACE_MARKER)
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._longest = max(map(len, self._ids))
        self._pairs: dict[int, bool] = {}
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids for each text. Texts must be non-null UTF-8 bytes."""
        normalised = [
            self._library.normalize(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        data, offsets = to_byte_buffer(pa.array(normalised, pa.string()))
        first, second, third = SPACE_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.encode(
            from_byte_buffer(data, boundaries),
            np.searchsorted(boundaries, offsets),
            self._walk_trie,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        empty_id = len(self._surfaces) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        data, offsets = to_byte_buffer(
            self._surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        joined = from_byte_buffer(
            data, offsets[to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        texts = (text.decode(errors="replace") for text in joined.to_pylist())
        return pa.array(
            [text.removeprefix(" ") if self._adds_space else text for text in texts],
            pa.string(),
        )

    def _walk_trie(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        compute_column = self._merged_column if self._is_bpe else self._likeliest_column
        previous_word = ""
        lattice = [(0.0, "")]
        encoded = []
        for word in words.take(order).to_numpy(zero_copy_only=False):
            del lattice[len(commonprefix([previous_word, word])) + 1 :]
            for end in range(len(lattice), len(word) + 1):
                lattice.append(
                    compute_column(lattice, word[max(0, end - self._longest) : end])
                )
            previous_word = word
            encoded.append(self._trace_back(lattice))
        return pa.array(encoded, pa.list_(pa.int32())).take(pc.sort_indices(order))

    def _last_pieces(self, prefix: str) -> list[str]:
        """Return the pieces that `prefix` ends with, shortest first, including the last character even if unknown."""
        pieces = [prefix[-1]]
        for start in range(len(prefix) - 2, -1, -1):
            if (suffix := prefix[start:]) not in self._endings:
                break
            if suffix in self._ids:
                pieces.append(suffix)
        return pieces

    def _likeliest_column(self, lattice: list[_Column], prefix: str) -> _Column:
        def score(piece: str) -> float:
            return lattice[-len(piece)][0] + self._scores.get(
                piece, self._unknown_score
            )

        best = max(reversed(self._last_pieces(prefix)), key=score)
        return score(best), best

    def _merged_column(self, lattice: list[_Column], prefix: str) -> _Column:
        """Compute the next BPE lattice column. Exactly one piece extends a valid path, so the shortest needs no check."""
        best, *longer_pieces = self._last_pieces(prefix)
        for piece in reversed(longer_pieces):
            if self._stay_apart(lattice[-len(piece)][1], piece):
                best = piece
                break
        return (
            lattice[-len(best)][0] + self._scores.get(best, self._unknown_score),
            best,
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right`, highest score first, yields these same two pieces."""
        key = self._ids.get(left, -1) * len(self._surfaces) + self._ids[right]
        if (is_valid_pair := self._pairs.get(key)) is None:
            symbols = list(left + right)
            while scores := [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]:
                if (best := max(scores)) == -math.inf:
                    break
                i = scores.index(best)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            is_valid_pair = symbols[-1] == right
            if len(self._pairs) < _PAIR_CACHE_SIZE:
                self._pairs[key] = is_valid_pair
        return is_valid_pair

    def _trace_back(self, lattice: list[_Column]) -> list[int]:
        """Return the ids along the best path. Unknown characters use byte fallback if the model supports it;
        otherwise consecutive unknown characters collapse into one unknown id."""
        ids, end = [], len(lattice) - 1
        while end:
            piece = lattice[end][1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids[::-1]
