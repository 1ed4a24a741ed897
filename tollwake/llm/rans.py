"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

The id at index ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has a 63-bit state, and all lanes share
one stream of 32-bit words, so one vectorized operation codes an id in every lane. All values are stored little-endian.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Frequencies sum to 2 ** PRECISION.
PRECISION = 20

_TOTAL_FREQUENCY = 1 << PRECISION
_MIN_STATE = 1 << 31

# Ids encoded per lane between checkpoints, to amortize the 8 bytes per lane that each checkpoint stores.
_STEPS_PER_CHECKPOINT = 256
_MAX_LANES = 2048


class CorruptBlockError(ValueError):
    """Raised when a stored block doesn't decode to the ids that were written."""


class Checkpoint(NamedTuple):
    """A seek point: ``states`` and the words starting at ``offset`` decode to the next ``n_ids`` ids."""

    n_ids: int
    offset: int
    states: bytes
    crc32: int


def normalize_frequencies(counts: Sequence[int]) -> list[int]:
    """Scale counts to sum to ``2 ** PRECISION``, with a frequency of at least 1 for every id that occurs."""
    total = sum(counts)
    free_slots = _TOTAL_FREQUENCY - sum(count > 0 for count in counts)
    if free_slots < 0:
        raise ValueError(f"At most {_TOTAL_FREQUENCY} different ids can be coded")
    frequencies = [count and 1 + count * free_slots // total for count in counts]
    if total:
        frequencies[counts.index(max(counts))] += _TOTAL_FREQUENCY - sum(frequencies)
    return frequencies


class RansCoder:
    """Block encoder and decoder using a shared frequency table indexed by id. Blocks are otherwise independent."""

    def __init__(self, frequencies: Sequence[int]):
        self._frequency = np.array(frequencies, np.int64)
        self._first_slot = self._frequency.cumsum() - self._frequency
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_at_slot = ids.repeat(self._frequency)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block of ids, returning the word stream and its checkpoints in decoding order."""
        n_lanes = min(_MAX_LANES, max(1, -(-len(ids) // _STEPS_PER_CHECKPOINT)))
        state = np.full(n_lanes, _MIN_STATE, np.int64)
        words, checkpoints, n_words = [], [], 0
        # rANS is last-in, first-out, so encode the ids in reverse order.
        for chunk_start in reversed(
            range(0, len(ids), n_lanes * _STEPS_PER_CHECKPOINT)
        ):
            chunk = ids[
                chunk_start : chunk_start + n_lanes * _STEPS_PER_CHECKPOINT
            ].astype("<u4")
            for start in reversed(range(0, len(chunk), n_lanes)):
                symbols = chunk[start : start + n_lanes].astype(np.int64)
                frequency = self._frequency.take(symbols)
                if not frequency.all():
                    raise ValueError("An id has no frequency in the table")
                active = state[: len(frequency)]
                renorm_lanes = np.flatnonzero(active >> (63 - PRECISION) >= frequency)
                words.append(active[renorm_lanes].astype("<u4"))
                n_words += len(renorm_lanes)
                active[renorm_lanes] >>= 32
                active += active // frequency * (
                    _TOTAL_FREQUENCY - frequency
                ) + self._first_slot.take(symbols)
            checkpoints.append(
                Checkpoint(
                    len(chunk),
                    n_words,
                    state.astype("<i8").tobytes(),
                    zlib.crc32(chunk),
                )
            )
        return b"".join(reversed(words)), [
            ckpt._replace(offset=n_words - ckpt.offset)
            for ckpt in reversed(checkpoints)
        ]

    def decode(self, payload: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the ids from ``checkpoint`` up to the next checkpoint, and verify their checksum."""
        words = np.frombuffer(payload, "<u4", len(payload) // 4)[checkpoint.offset :]
        state = np.frombuffer(checkpoint.states, "<i8").copy()
        ids = np.empty(checkpoint.n_ids, "<u4")
        for start in range(0, len(ids), len(state)):
            active = state[: len(ids) - start]
            slot = active & (_TOTAL_FREQUENCY - 1)
            symbols = ids[start : start + len(active)] = self._id_at_slot.take(
                slot
            ).astype(np.int64)
            active[:] = (
                self._frequency.take(symbols) * (active >> PRECISION)
                + slot
                - self._first_slot.take(symbols)
            )
            renorm_lanes = np.flatnonzero(active < _MIN_STATE)
            if len(renorm_lanes) > len(words):
                raise CorruptBlockError("A block of token ids ends too early")
            active[renorm_lanes] = (
                active[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("A block of token ids fails its checksum")
        return ids
