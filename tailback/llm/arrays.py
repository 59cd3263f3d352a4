"""NumPy building blocks for work inside a task: ragged arrays, hashing and compact encodings.

A ragged array is one flat array plus ``offsets``; item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all the others."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of a ragged array whose items have these sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the number of the item that holds it."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of non-negative integers in ascending order of value, and the values in that order.

    NumPy sorts several times faster than it can argsort, so each position is packed beneath as many of its
    value's leading bits as fit. Only if those leave two values out of order does a second sort follow.
    """
    position_bits = len(values).bit_length()
    packed = values.astype(np.uint64)
    packed >>= max(int(packed.max(initial=0)).bit_length() + position_bits - 64, 0)
    packed <<= position_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << position_bits) - 1
    order = packed.view(np.int64)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        again = np.argsort(ordered, kind="stable")
        return order[again], ordered[again]
    return order, ordered


def rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values in ascending order: each value's number, and one position of each number."""
    order, ordered = sort_with_indices(values)
    first = is_run_start(ordered)
    numbers = np.empty(len(values), np.int32)
    numbers[order] = np.cumsum(first, dtype=np.int32) - 1
    return numbers, order[first]


def batches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive batches, each no larger than ``limit`` but for its last item."""
    starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow column that holds each item's bytes, without a copy."""
    bounds = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(flat)]
    )


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of strings or bytes as a ragged array of bytes. Nulls are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers as a ragged array of bytes, seven bits to a byte and the highest first."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    at, continues = offsets[1:] - 1, 0
    while len(values):
        encoded[at] = values & 0x7F | continues
        longer = np.flatnonzero(values > 0x7F)
        values = values[longer] >> 7
        at = at[longer] - 1
        continues = 0x80
    return encoded, offsets


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """The integers that :func:`to_varints` has encoded."""
    last = np.flatnonzero(encoded < 0x80)
    values = encoded[last].astype(np.int64)
    sizes = np.diff(last, prepend=-1)
    for back in range(1, sizes.max(initial=0)):
        longer = np.flatnonzero(sizes > back)
        values[longer] |= (encoded[last[longer] - back] & 0x7F).astype(
            np.int64
        ) << 7 * back
    return values


class HashIndex:
    """Finds well-mixed 64-bit hashes among stored ones. A bitmap turns most absent hashes away at once."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 5, 24)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """True for every stored hash, and for a few in a hundred of the others."""
        return self._occupied[(hashes >> self._shift).view(np.int64)]

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every equal pair, as its position in ``hashes`` (ascending) and its position among the stored ones."""
        asked = np.flatnonzero(self.may_hold(hashes))
        low = np.searchsorted(self._sorted, hashes[asked], "left")
        sizes = np.searchsorted(self._sorted, hashes[asked], "right") - low
        return np.repeat(asked, sizes), self._order[concat_ranges(low, sizes)]
