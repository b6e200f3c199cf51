import struct
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from citescope.llm import queries
from citescope.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from citescope.llm.tokens import resolve_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.rows import make_df, values

MODEL_PATH = resolve_vocabulary_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = PieceModel(MODEL_PATH)


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    return model.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aaeth  ▁\n\r;)é梦🦜") | st.characters(codec="utf-8"),
            max_size=60,
        ),
        max_size=5,
    )
)
def test_token_ids_match_sentencepiece_library(texts):
    assert encode_texts(MODEL, texts) == [
        REFERENCE_PROCESSOR.encode(text) for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    # Appending a trainer setting to the file turns the same pieces into a unigram model. Runs of spaces are rescored
    # because their -1e9 score would dominate all other scores in the library's single-precision sums.
    path = tmp_path / "unigram.model"
    rescored_bytes = MODEL_PATH.read_bytes().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -32_000)
    )
    path.write_bytes(rescored_bytes + b"\x12\x02\x18\x01")
    reference = SentencePieceProcessor(model_file=str(path))
    words = [*prose(1, 400).split(), "unbelievably", "a🦜🦜b"]

    def sum_scores(ids: list[int]) -> float:
        return sum(map(reference.get_score, ids))

    actual = encode_texts(PieceModel(path, "unigram"), words)
    assert list(map(sum_scores, actual)) == [
        sum_scores(reference.encode(word)) for word in words
    ]
    assert reference.decode(actual) == words and actual != encode_texts(MODEL, words)


def test_reuses_lattice_columns_for_common_prefixes(monkeypatch):
    model, prefixes = PieceModel(MODEL_PATH), []
    original_merged_column = model._merged_column
    monkeypatch.setattr(
        model,
        "_merged_column",
        lambda lattice, prefix: prefixes.append(prefix)
        or original_merged_column(lattice, prefix),
    )
    encode_texts(model, ["tested testing tested", "test"])
    encode_texts(model, ["testing"])
    assert prefixes == [
        "▁",
        "▁t",
        "▁te",
        "▁tes",
        "▁test",
        "▁teste",
        "▁tested",
        "▁testi",
        "▁testin",
        "▁testing",
    ]


def test_memory_usage_is_linear_for_text_without_spaces():
    text = "".join(prose(1, 5000).split())
    tracemalloc.start()
    try:
        actual = encode_texts(MODEL, [text, "z"])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == REFERENCE_PROCESSOR.encode([text, "z"]) and peak < 1000 * len(text)


def test_edge_case_rows_match_reference_and_round_trip(spark):
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, EDGE_CASE_ROWS), MODEL), MODEL
    )
    expected = [
        (doc_id, REFERENCE_PROCESSOR.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "text").collect(), expected)
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), MODEL), MODEL
        ).collect()
        == []
    )


def test_decoding_skips_control_and_invalid_ids(spark):
    word_ids = REFERENCE_PROCESSOR.encode("word")
    encoded_df = make_df(
        spark,
        [(1, None), (2, []), (3, [1, *word_ids, None, -1, 10**6, 2]), (4, [200])],
        "n int, ids array<int>",
    )
    assert values(decode_pieces(encoded_df, MODEL), "n", "text") == [
        (1, ""),
        (2, ""),
        (3, "word"),
        (4, "\ufffd"),
    ]


def test_all_sample_documents_round_trip(spark, small_tables):
    assert set(
        values(queries.sentence_pieces(spark, str(small_tables)), "round_trip")
    ) == {True}
