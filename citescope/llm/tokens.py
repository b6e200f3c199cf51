"""Encode documents as token ids using a vocabulary file from the `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from citescope.errors import SettingsError
from citescope.llm.blocks import WordCache, to_byte_buffer, split_words, to_offsets

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  One WORD,\tthen\r\nanother... 12.5 Été!"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


class TextEncoder:
    """Encodes whole texts. The vocabulary file is loaded on the driver, and the encoder is then broadcast."""

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens. Texts must be non-null."""
        token_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_utf8(texts)
        )
        return pa.array(token_ids, pa.list_(pa.int32()), size=len(texts))


class UncasedWordEncoder(TextEncoder):
    """Produces the same token ids as `TextEncoder` several times faster by caching them per word.

    Requires a tokenizer that folds case, drops whitespace and splits on punctuation. A text's ids are then the
    concatenation of its words' ids, so a worker encodes each distinct word only once.
    """

    def __init__(self, path: str | Path):
        super().__init__(path)
        self._cache = WordCache()
        if self.encode(pa.array([_PROBE_TEXT])) != super().encode(
            pa.array([_PROBE_TEXT])
        ):
            raise SettingsError(f"{path} doesn't encode word by word; use TextEncoder")

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        is_lower = (data >= ord("a")) & (data <= ord("z"))
        split_positions = (
            np.flatnonzero(
                ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_lower[:-1]
            )
            + 1
        )

        # Only lowercase capitals between whitespace and a lowercase ASCII letter, since these can neither take a
        # combining mark nor be part of a special token.
        capitals = np.flatnonzero(
            (data[1:-1] >= ord("A"))
            & (data[1:-1] <= ord("Z"))
            & (data[:-2] <= 0x20)
            & is_lower[2:]
        )
        data = data.copy()
        data[capitals + 1] += ord("a") - ord("A")
        return self._cache.encode(
            *split_words(data, offsets, split_positions), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, using token offsets to map the tokens back to their words."""
        token_ids = []
        token_counts = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = _decode_utf8(words[batch_start : batch_start + _WORDS_PER_CALL])
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_bounds = np.searchsorted(
                [begin for begin, _ in encoded.offsets],
                to_offsets([len(w) + 1 for w in batch]),
            )
            token_ids.extend(encoded.ids)
            token_counts.append(np.diff(word_bounds))
        return pa.ListArray.from_arrays(
            to_offsets(np.concatenate(token_counts)).astype(np.int32),
            pa.array(token_ids, pa.int32()),
        )


def _decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts, which Spark does not validate. As in Spark, invalid UTF-8 becomes the replacement character."""
    return [
        text.decode(errors="replace")
        for text in pc.cast(texts, pa.binary()).to_numpy(zero_copy_only=False)
    ]
