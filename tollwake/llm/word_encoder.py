"""Reproduce the tokenizers library's ids with fewer calls by caching words and batching cache misses into one text."""

import string
from array import array
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tollwake.llm.batches import pack_binary, slice_by_size, unpack_binary
from tollwake.llm.segment_table import SegmentTable

_IDS_TYPE = pa.list_(pa.int32())

# Small enough for a chunk's intermediate data, here and in the tokenizer, to fit in the CPU cache.
_CHUNK_BYTES = 1 << 20
_SEGMENTS_PER_CALL = 32

# Encoding modes for an uncached segment: on its own, batched with a separator word after it, or batched with no
# separator if it is a single word and the vocabulary has end-of-word markers.
_ALONE, _DIVIDED, _ABUTTING = range(3)
_ONE_WORD = r"^ \pL*[A-Za-z]$"

# Synthetic text that covers every type of segment boundary.
_PROBE_TEXT = "It's  a Test, isn't it?!\n\n Naïve café: 12,345.6 x;y \t(end). "


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that start a word and punctuation that follows an ASCII letter."""

    def is_in(byte_values: bytes) -> np.ndarray:
        return reduce(or_, (data == byte for byte in byte_values))

    # Control characters and space, plus the UTF-8 lead bytes of all non-ASCII whitespace.
    maybe_whitespace = (data <= ord(" ")) | is_in(b"\xc2\xe1\xe2\xe3")
    lowercase = data | 0x20
    after_letter = np.roll((lowercase >= ord("a")) & (lowercase <= ord("z")), 1)
    return (is_in(b" ") & ~np.roll(maybe_whitespace, -1)) | (
        is_in(b".,;:!?") & after_letter
    )


class WordEncoder:
    """A per-worker encoder. ``by_words`` matches ``by_texts`` if the tokenizer encodes words independently."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._table = tokenizer, SegmentTable(self._encode_new)
        pairs = [
            f" {first}{second}"
            for first, second in product(string.ascii_lowercase, repeat=2)
        ]
        encoded = self.by_texts(pa.array(pairs)).to_pylist()
        # Use the single-token two-letter word with the highest id as the separator, since it is likely the rarest.
        separators = [
            (ids[0], pair)
            for ids, pair in zip(encoded, pairs, strict=True)
            if len(ids) == 1
        ]
        self._divider_id, self._divider = max(separators, default=(None, ""))

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._marks_ends = all(
            ids and self._ends_word[ids[-1]] for ids in encoded
        ) and not any(
            token.content[-1:].isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )

    def treats_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token.content} b" for token in added_tokens)]
        )
        expected = self.by_texts(probes)
        return all(
            _encode_with_cache(cache, probes).equals(expected)
            for cache in (SegmentTable(self.by_texts), self._table)
        )

    def by_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)

    def by_words(self, texts: pa.Array) -> pa.ListArray:
        return _encode_with_cache(self._table, texts)

    def _encode_new(self, segments: pa.Array) -> pa.ListArray:
        """Encode uncached segments, joining them only at word boundaries so that batching doesn't change their ids."""
        modes = np.full(len(segments), _ALONE, np.int8)
        if self._divider:
            data, offsets = unpack_binary(
                pc.binary_replace_slice(segments, 0, 0, self._divider), np.uint8
            )
            modes[_mark_word_boundaries(data)[offsets[:-1] + len(self._divider)]] = (
                _DIVIDED
            )
        if self._marks_ends:
            modes[
                (modes == _DIVIDED)
                & np.asarray(pc.match_substring_regex(segments, _ONE_WORD))
            ] = _ABUTTING
        standalone, separated, adjacent = (
            segments.filter(modes == mode) for mode in (_ALONE, _DIVIDED, _ABUTTING)
        )
        encoded = [
            self.by_texts(standalone),
            self._together(separated, self._divider),
            self._together(adjacent, ""),
        ]
        return _interleave(encoded, modes)

    def _together(self, segments: pa.Array, separator: str) -> pa.ListArray:
        """Encode segments in groups, splitting the ids after each separator or, without one, each end-of-word token.

        Each segment contributes one such marker. A group with extra markers is ambiguous, so its segments are encoded
        individually instead.
        """
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        encode = self._tokenizer.encode_batch_fast
        ids, group_ends = array("i"), []
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            text = separator.join(texts[start : start + _SEGMENTS_PER_CALL]) + separator
            ids.fromlist(encode([text], add_special_tokens=False)[0].ids)
            group_ends.append(len(ids))
        ids = np.array(ids, np.int32)
        is_marker = ids == self._divider_id if separator else self._ends_word[ids]
        offsets = np.append(0, np.flatnonzero(is_marker) + 1)
        marker_counts = np.diff(
            offsets[1:].searchsorted(group_ends, "right"), prepend=0
        )
        if separator:
            ids = ids[~is_marker]
            offsets = offsets - np.arange(len(offsets))

        groups = np.arange(len(texts)) // _SEGMENTS_PER_CALL
        unambiguous = marker_counts == np.bincount(groups)
        split_ids = pa.ListArray.from_arrays(offsets, ids).filter(
            unambiguous.repeat(marker_counts)
        )
        return _interleave(
            [self.by_texts(segments.filter(~unambiguous[groups])), split_ids],
            unambiguous[groups],
        )


def _encode_with_cache(cache: SegmentTable, texts: pa.Array) -> pa.ListArray:
    encoded = []
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        data, offsets = unpack_binary(texts[chunk], np.uint8)
        is_boundary = np.append(_mark_word_boundaries(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = cache.ids_of(pack_binary(data, boundaries).view(pa.string()))
        encoded.append(
            pa.ListArray.from_arrays(
                id_offsets[boundaries.searchsorted(offsets)], ids.astype(np.int32)
            )
        )
    return pa.chunked_array(encoded, _IDS_TYPE).combine_chunks()


def _interleave(arrays: list[pa.Array], source_indices: np.ndarray) -> pa.Array:
    """Interleave arrays so that output row ``i`` is the next unused element of ``arrays[source_indices[i]]``."""
    return pa.concat_arrays(arrays).take(
        source_indices.argsort(kind="stable").argsort(kind="stable")
    )
