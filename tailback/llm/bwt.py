"""Find repeated substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

Each shard's suffixes are sorted once, with shards small enough to fit in the CPU cache. The BWTs are then
merged by refining their interleave (Holt and McMillan, "Merging of multi-string BWTs with applications",
2014). The pass in which two adjacent suffixes diverge gives their longest common prefix (LCP) length, and
rows in their final position are skipped in later passes (Egidi and Manzini, "Lightweight BWT and LCP merging
via the gap algorithm", 2017).

Each symbol is a word of ``stride`` bytes, so each pass advances by that many bytes. There is still one suffix per byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tailback.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    is_run_start,
    find_true_runs,
)

# End-of-string sentinel. Sentinels never compare equal: the earlier one sorts first.
END = 0
SHARD_BYTES = 1 << 14
MAX_STRIDE = 40

# The sort key and position are packed into one 64-bit integer because NumPy's sort is much faster than argsort.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 1 << _POSITION_BITS


def find_repeated_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    copy_counts: np.ndarray,
    length: int,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans ``(string_id, start, end)`` covered by ``length``-byte substrings that occur more than once.

    The input strings are the ragged array ``data, offsets``, and ``copy_counts`` gives the multiplicity of each.
    """
    stride = max(
        divisor for divisor in range(1, MAX_STRIDE + 1) if length % divisor == 0
    )
    n_shards = min(len(data) // shard_bytes + 2, len(copy_counts))
    # Similar strings are adjacent. Assign shards round-robin so that they are compared only during the merge.
    shard_ids = np.arange(len(copy_counts)) % n_shards
    shard_order = np.argsort(shard_ids, kind="stable")
    sizes = np.diff(offsets)[shard_order]
    string_ids = shard_order[sizes_to_parent_indices(sizes + 1)]
    byte_offsets = concat_ranges(0, sizes + 1)
    remaining_bytes = np.repeat(sizes, sizes + 1) - byte_offsets
    symbols = np.full(len(byte_offsets), END)
    full_word_positions = np.flatnonzero(remaining_bytes >= stride)
    symbols[full_word_positions] = 1 + _assign_word_ids(
        data, (offsets[string_ids] + byte_offsets)[full_word_positions], stride
    )

    shard_bounds = [
        *sizes_to_offsets(sizes + 1)[:-1][is_run_start(shard_ids[shard_order])],
        len(symbols),
    ]
    shards = [
        transform(symbols[start:end], stride)
        for start, end in zip(shard_bounds, shard_bounds[1:])
    ]
    interleave, lcp = merge([bwt for bwt, _ in shards], length // stride)
    positions = np.concatenate(
        [start + suffix_array for start, (_, suffix_array) in zip(shard_bounds, shards)]
    )[interleave]

    interval_starts = np.flatnonzero(lcp < length // stride)
    occurrences = np.add.reduceat(copy_counts[string_ids[positions]], interval_starts)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[positions] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(symbols))
    )
    run_starts, run_ends = find_true_runs(is_repeated & (remaining_bytes >= length))
    return (
        string_ids[run_starts],
        byte_offsets[run_starts],
        byte_offsets[run_ends - 1] + length,
    )


def transform(symbols: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute a shard's Burrows-Wheeler transform and suffix array by prefix doubling.

    The suffix at position ``p`` consists of the symbols at ``p``, ``p + stride`` and so on, up to an ``END``.
    """
    if len(symbols) > MAX_SHARD_BYTES:
        raise ValueError(
            f"A shard can hold {MAX_SHARD_BYTES} bytes, not {len(symbols)}."
        )
    suffix_array = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    slots = suffix_array.copy()
    tied_suffixes = suffix_array.copy()
    prefix_bytes = stride
    keys = np.where(symbols == END, suffix_array, symbols + len(symbols))
    while len(slots):
        packed = np.sort(keys << _POSITION_BITS | tied_suffixes)
        tied_suffixes = packed & MAX_SHARD_BYTES - 1
        is_block_start = is_run_start(packed >> _POSITION_BITS)
        suffix_array[slots] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(slots * is_block_start)
        unresolved = np.flatnonzero(~_is_singleton(is_block_start))
        slots = slots[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = (
            ranks[tied_suffixes] << _POSITION_BITS | ranks[tied_suffixes + prefix_bytes]
        )
        prefix_bytes = 2 * prefix_bytes
    return symbols.take(suffix_array - stride, mode="wrap"), suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows, ordered by the first ``depth`` symbols of their suffixes, using only the BWTs.

    Returns the global row index at each merged position, and the LCP array: the number of leading symbols
    that each suffix shares with the previous one, capped at ``depth``.
    """
    preceding_symbols = np.concatenate(bwts)
    shard_offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    lf_mapping = np.concatenate(
        [offset + _compute_lf_mapping(bwt) for offset, bwt in zip(shard_offsets, bwts)]
    )
    interleave = np.arange(len(preceding_symbols))
    lcp = np.full(len(preceding_symbols), depth)
    slots, rows = interleave.copy(), interleave.copy()
    block_ids = np.zeros(len(rows), np.int32)
    is_active = np.ones(len(rows), bool)
    for prefix_length in range(depth):
        # A stable sort by preceding symbol orders the LF-mapped suffixes by a prefix that is one symbol longer.
        active_indices = np.flatnonzero(is_active[lf_mapping[rows]])
        symbols, order = _stable_sort(preceding_symbols[rows[active_indices]])
        source_indices = active_indices[order]
        rows = interleave[slots] = lf_mapping[rows[source_indices]]
        is_block_start = is_run_start(symbols, block_ids[source_indices]) | (
            symbols == END
        )
        boundaries = slots[is_block_start]
        lcp[boundaries] = np.minimum(lcp[boundaries], prefix_length)
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        is_resolved = _is_singleton(is_block_start)
        is_active[rows[is_resolved]] = False
        if not len(slots := slots[~is_resolved]):
            break
    return interleave, lcp


def _assign_word_ids(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Dictionary-encode the ``size``-byte word at each start. Only equal words share an ID; ID order is arbitrary."""
    words = np.ndarray(max(len(data) - size + 1, 0), f"V{size}", data, strides=(1,))[
        starts
    ]
    column = pa.Array.from_buffers(
        pa.binary(size), len(words), [None, pa.py_buffer(words)]
    )
    return column.dictionary_encode().indices.to_numpy()


def _compute_lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix that starts one symbol earlier (the last-to-first mapping)."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[_stable_sort(bwt)[1]] = np.arange(len(bwt))
    return lf_mapping


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(symbols << 32 | np.arange(len(symbols)))
    return packed >> 32, packed & (1 << 32) - 1


def _is_singleton(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that are the only row in their block."""
    return is_block_start & np.append(is_block_start[1:], True)
