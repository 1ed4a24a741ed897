"""An array-backed hash table that caches the token ids of segments across batches of texts.

Lookup cost is independent of cache size. Keys are exact, so a hash collision adds a probe but never changes an id.
"""

import sys
from collections.abc import Callable
from itertools import count, islice

import numpy as np
import pyarrow as pa

from tollwake.llm.batches import sizes_to_offsets, unpack_binary

# A key is two 64-bit integers holding the bytes of a segment up to this length, with the length in the last byte.
_MAX_SHORT_SEGMENT_BYTES = 15
_KEY_MASKS = (
    np.tri(_MAX_SHORT_SEGMENT_BYTES + 2, _MAX_SHORT_SEGMENT_BYTES + 1, -1, np.uint8)
    * 0xFF
).view("<u8")
_KEY_MASKS[-1] = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Estimated bytes per row (key, offset and two slots) and per dict entry (including its serial number).
_ROW_BYTES, _ENTRY_BYTES = 28, 64


class SegmentTable:
    """A cache of token ids per segment that calls ``encode_segments`` on cache misses.

    A cached segment takes about 40 bytes. When the cache exceeds ``max_bytes``, the newest half is evicted, since
    frequent segments tend to appear early.
    """

    def __init__(
        self,
        encode_segments: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 40 << 20,
    ):
        self._encode_segments = encode_segments
        self._memory = max_bytes
        # Row 0 is a sentinel that marks empty slots.
        self._n_rows = 1
        self._slots = np.zeros(2, np.int32)
        self._keys = np.zeros((1, 2), "<u8")
        self._bounds = np.zeros(2, np.int32)
        self._ids = np.empty(0, np.uint8)
        # Long segments are keyed by a serial number, which is never reused.
        self._serials = {}
        self._next_serials = count()
        self._serial_bytes = 0

    def ids_of(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each segment's offsets into them. Segments must be non-empty."""
        self._forget()
        keys = self._keys_of(segments)
        rows = self._rows_of(keys)
        if len(misses := np.flatnonzero(rows == 0)):
            uncached = segments.take(misses).dictionary_encode()
            dict_indices = uncached.indices.to_numpy()
            positions = np.empty(len(uncached.dictionary), np.int64)
            rows[misses], positions[dict_indices] = self._n_rows + dict_indices, misses
            self._add(keys[positions], self._encode_segments(uncached.dictionary))
        starts = self._bounds.take(rows)
        sizes = self._bounds[1:].take(rows) - starts
        offsets = sizes_to_offsets(sizes)
        return (
            self._ids.take(
                np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
            ),
            offsets,
        )

    def _keys_of(self, segments: pa.Array) -> np.ndarray:
        data, offsets = unpack_binary(segments, np.uint8)
        sizes = np.minimum(np.diff(offsets), _MAX_SHORT_SEGMENT_BYTES + 1)
        byte_windows = np.ndarray(
            len(data), "V16", np.pad(data, (0, _MAX_SHORT_SEGMENT_BYTES)), strides=1
        )
        keys = byte_windows[offsets[:-1]].view("<u8").reshape(-1, 2) & _KEY_MASKS.take(
            sizes, axis=0
        )
        keys.view(np.uint8)[:, _MAX_SHORT_SEGMENT_BYTES] = sizes

        long_indices = np.flatnonzero(sizes > _MAX_SHORT_SEGMENT_BYTES)
        n_before = len(self._serials)
        texts = segments.take(long_indices).to_numpy(zero_copy_only=False)
        keys[long_indices, 0] = list(
            map(self._serials.setdefault, texts, self._next_serials)
        )
        self._serial_bytes += sum(
            map(
                _entry_bytes,
                islice(reversed(self._serials), len(self._serials) - n_before),
            )
        )
        return keys

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to its home slot, where linear probing starts."""
        hashes = keys[:, 0] * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> np.uint64(32) ^ keys[:, 1]) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(65 - len(self._slots).bit_length())).view(np.int64)

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        def find_collisions(rows: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
            difference = self._keys.take(rows, axis=0) ^ lookup_keys
            return np.flatnonzero(
                (difference[:, 0] | difference[:, 1] > 0) & (rows > 0)
            )

        home_slots = self._homes(keys)
        rows = self._slots.take(home_slots).astype(np.int64)
        pending = find_collisions(rows, keys)
        probe_offsets = count(1)
        while len(pending):
            probed_rows = rows[pending] = self._slots.take(
                home_slots[pending] + next(probe_offsets), mode="wrap"
            )
            pending = pending[find_collisions(probed_rows, keys.take(pending, axis=0))]
        return rows

    def _add(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        start = self._n_rows
        n_ids = self._bounds[self._n_rows]
        values = ids.flatten().to_numpy()
        promoted_dtype = np.promote_types(
            self._ids.dtype, np.min_scalar_type(values.max(initial=0))
        )
        self._ids = _write_with_resize(
            self._ids.astype(promoted_dtype, copy=False), n_ids, values
        )
        self._bounds = _write_with_resize(
            self._bounds,
            start,
            n_ids + sizes_to_offsets(ids.value_lengths().to_numpy()),
        )
        self._keys = _write_with_resize(self._keys, start, keys)
        self._n_rows += len(keys)
        if 2 * self._n_rows > len(self._slots):
            self._place_all()
        else:
            self._place_from(start)

    def _place_all(self) -> None:
        self._slots = np.zeros(2 << self._n_rows.bit_length(), np.int32)
        self._place_from(1)

    def _place_from(self, start: int) -> None:
        rows = np.arange(start, self._n_rows)
        slots = self._homes(self._keys[start : self._n_rows])
        while len(rows):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = rows[is_free]
            collided = self._slots[slots] != rows
            rows = rows[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _forget(self) -> None:
        def estimate_bytes() -> int:
            return (
                self._n_rows * _ROW_BYTES
                + self._ids[: self._bounds[self._n_rows]].nbytes
                + self._serial_bytes
            )

        while self._n_rows > 1 and estimate_bytes() > self._memory:
            self._n_rows //= 2
            self._serials = dict(islice(self._serials.items(), len(self._serials) // 2))
            self._serial_bytes = sum(map(_entry_bytes, self._serials))
            self._place_all()


def _entry_bytes(segment: str) -> int:
    return sys.getsizeof(segment) + _ENTRY_BYTES


def _write_with_resize(
    array: np.ndarray, offset: int, values: np.ndarray
) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the array, or a larger copy with spare capacity if they don't fit."""
    end = int(offset) + len(values)
    if end > len(array):
        array, old_array = (
            np.empty((end + end // 2, *array.shape[1:]), array.dtype),
            array,
        )
        array[:offset] = old_array[:offset]
    array[offset:end] = values
    return array
