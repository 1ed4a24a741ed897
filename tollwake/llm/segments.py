"""Cached tokenization that encodes each distinct word once.

A tokenizer never merges across certain boundaries, such as the start of a word. The segments between them recur
throughout a corpus, so their token ids are cached and each text's ids are assembled with vectorized operations.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollwake.llm.batches import pack_binary, unpack_binary

_CACHE_SCHEMA = pa.schema({"segment": pa.string(), "ids": pa.list_(pa.int32())})
_SEGMENTS_PER_BATCH = 1024


class SegmentEncoder:
    """An encoder that splits texts into segments and caches their token ids.

    ``mark_boundaries`` flags the UTF-8 bytes that start a segment, and ``encode_segments`` encodes cache misses.

    A cached segment takes about 40 bytes. When the cache exceeds ``max_bytes``, the newest half is evicted, since
    frequent segments tend to appear early.
    """

    def __init__(
        self,
        mark_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 40 << 20,
    ):
        self._cuts = mark_boundaries
        self._encode_segments = encode_segments
        self._memory = max_bytes
        self._known = pa.record_batch([[], []], schema=_CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary(data, boundaries).view(pa.string()).dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(text_offsets)), ids.values
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        while self._known.nbytes > self._memory and len(self._known):
            self._known = self._known.slice(0, len(self._known) // 2)
        # Look up cached segments in the batch, rather than the reverse, to keep the hash table small.
        positions = pc.index_in(self._known["segment"], distinct_segments)
        rows = np.full(len(distinct_segments), -1)
        rows[positions.drop_null().to_numpy()] = np.flatnonzero(positions.is_valid())
        uncached = distinct_segments.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(uncached))
        chunks = (
            uncached.slice(start, _SEGMENTS_PER_BATCH)
            for start in range(0, len(uncached), _SEGMENTS_PER_BATCH)
        )
        encoded = [
            pa.record_batch(
                [chunk, self._encode_segments(chunk.to_pylist())], schema=_CACHE_SCHEMA
            )
            for chunk in chunks
        ]
        self._known = pa.concat_batches([self._known, *encoded])
        return self._known["ids"].take(rows)
