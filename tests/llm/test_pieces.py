"""Tests for the priority-queue BPE tokenizer against the sentencepiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)
from tollwake.functions.frames import literal_frame
from tollwake.llm import pieces
from tollwake.llm.queries import vocabulary_file
from tollwake.llm.segments import SegmentEncoder


@pytest.fixture(scope="module")
def model() -> str:
    return vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model):
    return pieces.PieceCodec(Path(model).read_bytes())


def test_merges_highest_priority_pair_first_and_leftmost_on_ties():
    assert list(pieces.merge_by_agenda("abc", {"ab": 2, "bc": 1})) == ["a", "bc"]
    assert list(pieces.merge_by_agenda("aaa", {"aa": 1})) == ["aa", "a"]
    assert list(
        pieces.merge_by_agenda("abcd", {"bc": 3, "abc": 2, "abcd": 1, "cd": 4})
    ) == ["abcd"]
    assert list(pieces.merge_by_agenda("", {})) == []


@given(texts=st.lists(st.text() | st.text(" \u2581\r\n.;=-thea01é")))
@settings(deadline=None, max_examples=200)
def test_token_ids_match_sentencepiece_for_arbitrary_texts(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_incorrect_merge_raises_mismatch_error(model, monkeypatch):
    monkeypatch.setattr(pieces, "merge_by_agenda", lambda segment, _: list(segment))
    with pytest.raises(pieces.PieceMismatchError):
        pieces.PieceCodec(Path(model).read_bytes()).encode(pa.array(["", "the"]))


@pytest.mark.parametrize(("memory", "encoded"), [(10_000, 3), (1, 5)])
def test_segment_is_encoded_once_unless_evicted_from_cache(memory, encoded):
    cache_misses = []

    def encode_as_lengths(segments):
        cache_misses.extend(segments)
        return [[len(segment)] for segment in segments]

    encoder = SegmentEncoder(lambda data: data == ord(" "), encode_as_lengths, memory)
    assert encoder.encode(pa.array([" a bb a", ""])).to_pylist() == [[2, 3, 2], []]
    assert encoder.encode(pa.array([" ccc bb a"])).to_pylist() == [[4, 3, 2]]
    assert len(cache_misses) == encoded


def test_edge_case_round_trip_matches_sentencepiece(spark, model, library):
    docs = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS), "ids", "decoded"
    )
    rows = collect_records(pieces.round_trip(docs, model))
    expected = library.encode([text or "" for text in EDGE_CASE_TEXTS])
    assert [(row["ids"], row["decoded"]) for row in rows] == [
        (ids, library.decode(ids)) for ids in expected
    ]
    assert collect_records(pieces.decode(pieces.encode(docs, model), model)) == rows
    assert_conflicting_columns_preserved(rows)


def test_null_ids_decode_to_empty_string(spark, model, library):
    df = literal_frame(
        spark,
        [(1, None), (2, [None, *library.encode("the")])],
        "doc_id long, ids array<int>",
    )
    assert [row["decoded"] for row in collect_records(pieces.decode(df, model))] == [
        "",
        "the",
    ]
