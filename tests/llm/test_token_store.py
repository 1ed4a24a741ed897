"""Tests for lossless token ID round trips through the entropy coder and token store, and for corruption detection."""

from pathlib import Path
from string import ascii_lowercase
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tollwake.functions.frames import literal_frame
from tollwake.llm.queries import vocabulary_file
from tollwake.llm.rans import (
    PRECISION,
    RansCoder,
    CorruptBlockError,
    normalize_frequencies,
)
from tollwake.llm.segment_table import SegmentTable
from tollwake.llm.token_store import read_tokens, text_encoder, write_tokens

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def build_coder(ids: np.ndarray) -> RansCoder:
    return RansCoder(normalize_frequencies(np.bincount(ids).tolist()))


@given(st.lists(st.integers(0, 300), min_size=1, max_size=700).map(np.array))
@settings(deadline=None, max_examples=40)
def test_block_round_trip_preserves_ids(ids):
    coder = build_coder(ids)
    payload, [checkpoint] = coder.encode(ids)
    assert coder.decode(payload, checkpoint).tolist() == ids.tolist()


def test_checkpoints_decode_in_any_order_and_size_is_near_entropy():
    ids = np.random.default_rng(6).zipf(1.3, 1_200_003) % 40_000
    coder = build_coder(ids)
    payload, checkpoints = coder.encode(ids)
    reversed_chunks = [
        coder.decode(payload, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert len(checkpoints) == 3
    np.testing.assert_array_equal(np.concatenate(reversed_chunks[::-1]), ids)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert (
        len(payload) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.06 * entropy_bytes
    )


def test_normalization_keeps_nonzero_frequency_for_rare_ids():
    frequencies = normalize_frequencies([10**15, 0, 1])
    assert (sum(frequencies), frequencies[1:]) == (2**PRECISION, [0, 1])


def test_rejects_corrupted_payloads_and_unknown_ids():
    ids = np.arange(5000) % 77
    coder = build_coder(np.append(ids, 78))
    payload, [checkpoint] = coder.encode(ids)
    # Simulate corruption with a flipped bit and a truncated payload.
    for corrupted in (bytes([payload[0] ^ 1]) + payload[1:], payload[:-9]):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted, checkpoint)
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(np.array([77]))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_splitting_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    encode = text_encoder(Path(vocabulary_file(name)).read_bytes())

    @given(
        st.lists(st.text() | st.text(" \t\n\xa0\u2003\u3000\x85\x1c.,;!'sΣİé\u0301a1"))
    )
    @settings(deadline=None, max_examples=200)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", VOCABULARIES)
def test_uncached_words_are_tokenized_in_batches(monkeypatch, name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    text = generate_text(1, 20_000)
    tokenizer_spy = Mock(wraps=tokenizer, model=tokenizer.model)
    monkeypatch.setattr(
        "tollwake.llm.token_store.Tokenizer", Mock(from_buffer=lambda _: tokenizer_spy)
    )
    encode = text_encoder(b"")
    tokenizer_spy.reset_mock()
    assert encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert 0 < len(tokenizer_spy.method_calls) < len(set(text.split())) / 20


@pytest.mark.parametrize("name", VOCABULARIES)
def test_batching_preserves_per_word_token_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    encode = text_encoder(Path(vocabulary_file(name)).read_bytes())
    # Synthetic words cover every candidate delimiter, plus inputs that split into multiple words or none.
    pairs = [first + second for first in ascii_lowercase for second in ascii_lowercase]
    templates = (
        " {}",
        " x{}x",
        " {0}-{0}",
        ".\n{}",
        "{}",
        " {}\n\n",
        " é{}",
        " 漢{}",
        " {}<|endoftext|>",
        " \u0301{}",
    )
    texts = [
        " ",
        "\n",
        "",
        *(template.format(pair) for pair in pairs for template in templates),
    ]
    assert encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_prefix_space_tokenizer_receives_unsplit_texts():
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    encode = text_encoder(tokenizer.to_str().encode())
    text = "one,two.three"
    assert encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


@given(
    st.lists(
        st.lists(
            st.text("a\x00é😀", min_size=1, max_size=20)
            | st.text("ab", min_size=14, max_size=17)
        )
    ),
    st.sampled_from([0, 500, 1 << 20]),
)
@settings(deadline=None, max_examples=200)
def test_segment_table_returns_correct_ids_despite_eviction(batches, memory):
    def to_code_points(segments):
        return pa.array(
            [list(map(ord, segment)) for segment in segments.to_pylist()],
            pa.list_(pa.int32()),
        )

    table = SegmentTable(to_code_points, memory)
    for segments in (pa.array(batch, pa.string()) for batch in batches * 2):
        ids, offsets = table.ids_of(segments)
        assert (
            pa.ListArray.from_arrays(offsets, ids).to_pylist()
            == to_code_points(segments).to_pylist()
        )


@pytest.mark.parametrize("width", [4, 15, 16, 40])
@pytest.mark.parametrize(("memory", "forgets"), [(1 << 20, False), (10_000, True)])
def test_segment_table_encodes_each_segment_once_unless_evicted(width, memory, forgets):
    segments = [f"{i:0{width}}" for i in range(1000)]
    cache_misses = []

    def encode_segments(uncached):
        cache_misses.extend(uncached.to_pylist())
        return pa.array(
            [[int(segment)] for segment in uncached.to_pylist()], pa.list_(pa.int32())
        )

    table = SegmentTable(encode_segments, memory)
    assert table.ids_of(pa.array(segments * 2))[0].tolist() == [*range(1000)] * 2
    assert cache_misses == segments
    assert table.ids_of(pa.array(segments[::-1]))[0].tolist() == [*range(1000)][::-1]
    assert (cache_misses != segments) == forgets


@pytest.mark.parametrize("name", VOCABULARIES)
def test_stored_ids_match_tokenizer_and_are_sorted_by_doc_id(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(i, 60) for i in range(60))]
    rows = [(None, "no id"), (-(2**62), "same"), (-(2**62), "same"), *enumerate(texts)]
    docs = with_conflicting_columns(
        literal_frame(spark, reversed(rows), "doc_id long, text string").repartition(3),
        "ids",
        "file",
    )
    write_tokens(
        docs, str(tmp_path), vocabulary_file(name), end_id=1, n_files=3, block_ids=1000
    )

    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": np.array(ids, "<u4").tobytes(),
            }
        )
        start += len(ids)
    assert collect_records(read_tokens(spark, str(tmp_path)), "start") == expected

    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) == 3
    assert [doc_id for block in blocks for doc_id in block] == [
        doc_id for doc_id, _ in rows
    ]
