"""Tests for the backtracking encoder and the decoder against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cagebook.llm.pieces import Codec, PieceTokenizer, read_vocabulary
from cagebook.llm.queries import piece_digests
from tests.helpers import bag, collect_dicts
from tests.llm import by_hand
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    generate_text,
    doc,
    documents,
    write_tables,
)


@pytest.fixture(scope="module")
def codec(library) -> Codec:
    return Codec(**read_vocabulary(library))


def assert_same_encoding(codec, library, texts: list[str]) -> None:
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aeinrst  \n\r.=-\u2581é", max_size=80))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, text):
    assert_same_encoding(codec, library, [text])


def test_encode_matches_sentencepiece_on_runs_and_concatenated_pieces(codec, library):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    rng = random.Random(7)
    stripped_pieces = [piece.lstrip("\u2581") for piece in pieces]
    concatenations = ["".join(rng.choices(stripped_pieces, k=5)) for _ in range(3000)]
    runs = [
        f"{unit * n}x" for unit in (" ", "=", "-", "a", "ab", "\r") for n in range(70)
    ]
    runs += [" " * 30_001, "=" * 30_001]
    assert_same_encoding(codec, library, pieces[::3] + concatenations + runs)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 2, 28_705])
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


def test_null_and_out_of_range_ids_decode_as_unknown(codec, library):
    decoded = codec.decode(
        pa.array([None, [None], [-1], [32_000]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", *[library.decode([0])] * 3]


def test_rejects_model_that_normalizes_text(library, monkeypatch):
    original_encode = library.encode
    monkeypatch.setattr(
        library,
        "encode",
        lambda texts, **kwargs: original_encode([texts[0].strip()], **kwargs),
    )
    with pytest.raises(ValueError, match="must not normalize"):
        read_vocabulary(library)


def test_job_matches_reference_on_corpus_with_edge_cases(
    spark, corpus, library, tmp_path
):
    rows = (
        corpus["documents"] + EDGE_CASE_DOCS + [doc(9100, generate_text(9, 500) * 800)]
    )
    result_df = piece_digests(spark, write_tables(tmp_path, documents=rows))
    expected = [
        (row["doc_id"], *by_hand.compute_token_digests(library, row["text"]))
        for row in rows
    ]
    assert bag(result_df) == bag(expected)


def test_encode_decode_round_trip(spark):
    tokenizer = PieceTokenizer(spark)
    decoded = tokenizer.decode(tokenizer.encode("text"))
    assert bag(documents(spark, EDGE_CASE_DOCS).select(decoded)) == bag(
        [(row["text"] or "").replace("\u2581", " ")] for row in EDGE_CASE_DOCS
    )
    assert collect_dicts(documents(spark, []).select(decoded)) == []
