"""SentencePiece encoding and decoding for BPE vocabularies, with merges driven by a score-ordered priority queue."""

from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from tollwake.functions.frames import quoted
from tollwake.llm.batches import (
    cache_per_worker,
    set_default_arrow_batch_size,
    with_text_fields,
)
from tollwake.llm.segments import SegmentEncoder

# SentencePiece's whitespace marker. This module replaces it with a plain space, which takes one byte instead of three.
_SPACE_MARK = "\u2581"

# A serialized normalizer_spec. Appending it to a model disables the character map, dummy prefix and trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceMismatchError(ValueError):
    """Raised when the encoded ids differ from the sentencepiece library's, for example with a non-BPE model."""


def encode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of each full text as the sentencepiece library encodes it, without BOS or EOS ids.

    In every batch, each merged segment and the first full text are validated against the library; a mismatch fails the
    job. Null or empty text yields no ids, duplicate rows get identical ids, and no shuffle is needed. Among pairs with
    equal scores, the leftmost merges first. Empty input gives empty output. Columns of the same name are overwritten.
    """
    get_codec = cache_per_worker(docs.sparkSession, PieceCodec, model_path)
    return with_text_fields(
        docs, text_col, lambda texts: [get_codec().encode(texts)], "ids array<int>"
    )


def decode(rows: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the ids decoded by sentencepiece. Null ids are skipped; a null array gives an empty string."""
    set_default_arrow_batch_size(rows.sparkSession)
    get_codec = cache_per_worker(rows.sparkSession, PieceCodec, model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return rows.withColumn(
        "decoded", decode_ids(coalesce(array_compact(quoted(ids_col)), F.array()))
    )


def round_trip(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Run ``encode`` and then ``decode`` in one pass, to show how much of each text the vocabulary preserves."""
    get_codec = cache_per_worker(docs.sparkSession, PieceCodec, model_path)

    def encode_and_decode(texts: pa.Array) -> Sequence[pa.Array]:
        ids = get_codec().encode(texts)
        return ids, get_codec().decode(ids)

    return with_text_fields(
        docs, text_col, encode_and_decode, "ids array<int>, decoded string"
    )


def merge_by_agenda(segment: str, ranks: Mapping[str, int]) -> Iterator[str]:
    """Apply BPE to a segment's characters: repeatedly merge the lowest-rank adjacent pair, leftmost first on ties."""
    size, get_rank = len(segment), ranks.get
    # Symbols are indexed by start position. An end of 0 marks a symbol that was merged into its left neighbour.
    ends = array("i", chain(range(1, size + 1), [0]))
    prev_starts = array("i", range(-1, size))
    # Pack rank, start and end into one integer, since a segment without spaces can produce millions of heap entries.
    bits = size.bit_length()
    position_mask = (1 << bits) - 1
    heap = [
        (rank << bits | i) << bits | i + 2
        for i in range(size - 1)
        if (rank := get_rank(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        start, end = entry >> bits & position_mask, entry & position_mask
        if not (middle := ends[start]) or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(segment[prev_starts[start] : end])) is not None:
            heappush(heap, (rank << bits | prev_starts[start]) << bits | end)
        if end < size and (rank := get_rank(segment[start : ends[end]])) is not None:
            heappush(heap, (rank << bits | start) << bits | ends[end])
    return (segment[start:end] for start, end in enumerate(ends) if end)


class PieceCodec:
    """Per-worker encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._library_merges = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        regular_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        self._ids = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in regular_ids
        }
        # The highest score has rank 0, and equal scores share a rank.
        _, ranks = np.unique(
            [-processor.get_score(i) for i in self._ids.values()], return_inverse=True
        )
        self._ranks = dict(zip(self._ids, ranks.tolist(), strict=True))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        # Merges can't span two bytes that are never adjacent in a piece. Never split before a UTF-8 continuation byte.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._separable[pair] = False
        self._segments = SegmentEncoder(self._cuts, self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in raw_texts
        ]
        ids = self._segments.encode(pa.array(normalized, pa.string()))
        _check_against_library(ids[:1].to_pylist(), self._library, raw_texts[:1])
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        rows = (
            values[start:end].tolist()
            for start, end in pairwise(ids.offsets.to_pylist())
        )
        return pa.array(
            [self._library.decode(row) if row else "" for row in rows], pa.string()
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separable.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = []
        for segment in segments:
            ids = []
            for symbol in merge_by_agenda(segment, self._ranks):
                if symbol in self._ids:
                    ids.append(self._ids[symbol])
                else:
                    ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            encoded.append(ids)
        _check_against_library(encoded, self._library_merges, segments)
        return encoded


def _check_against_library(
    ids: list[list[int]], processor: SentencePieceProcessor, texts: list[str]
) -> None:
    if texts and ids != processor.encode(texts, num_threads=1):
        raise PieceMismatchError(
            "The agenda differs from the library; it needs a plain BPE model with byte fallback"
        )
