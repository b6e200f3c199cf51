import random
import zlib
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citescope.errors import SettingsError
from citescope.llm import queries
from citescope.llm.blocks import WordCache
from citescope.llm.packing import TournamentTree, assemble_sequences, pack_documents
from citescope.llm.tokens import (
    TextEncoder,
    UncasedWordEncoder,
    resolve_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, texts_by_id

VOCABULARY_PATH = resolve_vocabulary_path(queries.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_file(str(VOCABULARY_PATH))
ENCODER = UncasedWordEncoder(VOCABULARY_PATH)
FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\u00a0",
    "a",
    "The",
    "J",
    "\u030c",
    ".",
    ",",
    "'s",
    "7",
    "Σ",
    "<|endoftext|>",
    "<|Endoftext|>",
]


def ids_of(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


def group_rows(rows: list, group_key: str, sort_key: str) -> dict[int, list]:
    return {
        value: list(group)
        for value, group in groupby(
            sorted(rows, key=attrgetter(group_key, sort_key)), attrgetter(group_key)
        )
    }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_full_cache_does_not_change_token_ids():
    encoder = UncasedWordEncoder(VOCABULARY_PATH)
    texts = list(map(prose, range(6)))
    encoder._cache = WordCache(capacity=3000)
    assert [encoder.encode(pa.array([text]))[0].as_py() for text in texts] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_vocabulary_requires_text_encoder():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(SettingsError):
        UncasedWordEncoder(path)
    assert TextEncoder(path).encode(pa.array(["Hello  world"])).to_pylist() == [
        [15496, 220, 995]
    ]


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_selects_first_fit_bin(lengths):
    tree = TournamentTree(20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            i for i, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_every_token_exactly_once_without_gaps(spark):
    rng = random.Random(1)
    boundary_rows = [
        (900, "a " * 255),
        (901, "a " * 256),
        *((doc_id, "a tie") for doc_id in range(902, 950)),
    ]
    rows = [
        *((seed, prose(seed, rng.randint(1, 150))) for seed in range(600)),
        *boundary_rows,
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    packed_df = pack_documents(docs, ENCODER, capacity=256, group_size=200)
    chunks = packed_df.collect()

    by_document = group_rows(chunks, "doc_id", "start")
    assert by_document.keys() == texts_by_id(rows).keys()
    for doc_id, text in texts_by_id(rows).items():
        token_ids, group_chunks = [*ids_of(text), 1], by_document[doc_id]
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in group_chunks), "<u4").tolist()
            == token_ids
        )
        assert [(chunk.start, chunk.doc_tokens) for chunk in group_chunks] == [
            (start, len(token_ids)) for start in range(0, len(token_ids), 256)
        ]

    by_sequence = group_rows(chunks, "sequence_id", "offset")
    for sequence in assemble_sequences(packed_df, capacity=256).collect():
        group_chunks = by_sequence[sequence.sequence_id]
        assert [*sequence.offsets, sequence.n_tokens] == [
            0,
            *accumulate(chunk.length for chunk in group_chunks),
        ]
        padded_length = sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 256
        assert (
            sequence.ids
            == b"".join(chunk.ids for chunk in group_chunks).ljust(
                4 * padded_length, b"\0"
            )
            and sequence.n_tokens <= 256
        )

    partial_chunks = [chunk for chunk in chunks if chunk.length < 256]
    assert sum(chunk.length for chunk in partial_chunks) > 0.95 * 256 * len(
        {chunk.sequence_id for chunk in partial_chunks}
    )
    assert sorted(
        pack_documents(
            docs.coalesce(1), ENCODER, capacity=256, group_size=200
        ).collect()
    ) == sorted(chunks)


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_documents_df(spark, []), ENCODER).collect() == []


def test_query_checksums_token_ids_per_chunk(spark, small_tables):
    docs = queries.read_table(spark, str(small_tables), "documents")
    token_ids = {
        row.doc_id: np.array([*ids_of(row.text), 1], "<u4") for row in docs.collect()
    }
    chunks = queries.packing(spark, str(small_tables)).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
