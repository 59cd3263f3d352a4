"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailback.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_true_runs,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)
# Unicode blocks for kana and Han characters. These scripts do not separate words with spaces.
_CJK_CODEPOINT_RANGES = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x40000),
)


def to_space_terminated_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 bytes as a ragged array, with a space after each text. Nulls are treated as empty."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each position of ``data`` as a uint64, followed by ``padding`` zeros."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold texts for case-insensitive matching. Invalid UTF-8 must be repaired first."""
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )


@dataclass
class Words:
    """The words in a batch of texts, stored as spans of ``data``. Text ``i`` starts at word index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts on ASCII whitespace and lowercase ASCII letters."""
        data, byte_offsets = to_space_terminated_bytes(texts)
        starts, ends = find_true_runs((data != 0x20) & (data - 0x09 > 0x0D - 0x09))
        lowercased = data | (data - ord("A") < 26).view(np.uint8) << 5
        return cls(lowercased, starts, ends, np.searchsorted(starts, byte_offsets))

    @classmethod
    def alphanumeric(cls, data: np.ndarray, byte_offsets: np.ndarray) -> Words:
        """Split the output of :func:`to_space_terminated_bytes` into runs of letters, marks and digits.

        Each kana or Han character is a separate word.
        """
        is_word_byte = (
            ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        characters, inverse = np.unique(
            sliding_uint64_view(data)[lead_positions] & LOW_BYTE_MASKS[widths],
            return_inverse=True,
        )
        char_classes = np.array(
            [_classify_character(character) for character in characters.tolist()],
            np.int8,
        )[inverse]
        is_word_byte[
            concat_ranges(
                lead_positions[char_classes != _LETTER], widths[char_classes != _LETTER]
            )
        ] = False
        starts, ends = find_true_runs(is_word_byte)
        if (is_ideograph := char_classes == _IDEOGRAPH).any():
            starts = np.sort(np.append(starts, lead_positions[is_ideograph]))
            ends = np.sort(
                np.append(ends, lead_positions[is_ideograph] + widths[is_ideograph])
            )
        return cls(data, starts, ends, np.searchsorted(starts, byte_offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        if len(long_words := np.flatnonzero(sizes > 8)):
            tail_block_counts = (sizes[long_words] - 1) // 8
            word_indices = np.repeat(long_words, tail_block_counts)
            block_offsets = 8 * concat_ranges(1, tail_block_counts)
            tail_blocks = (
                blocks[self.starts[word_indices] + block_offsets]
                & LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - block_offsets, 8)]
            )
            block_hashes = mix64(
                tail_blocks
                + hashes[word_indices]
                + block_offsets.view(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[long_words] = np.add.reduceat(
                block_hashes, sizes_to_offsets(tail_block_counts)[:-1]
            )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, returning integer ids that match only for identical words."""
        sizes = self.ends - self.starts
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(self.data[concat_ranges(self.starts, sizes)]),
        ]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )


@cache
def _classify_character(encoded: int) -> int:
    character = encoded.to_bytes(4, "little").decode(errors="replace")[0]
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return (
        _IDEOGRAPH
        if any(ord(character) in block for block in _CJK_CODEPOINT_RANGES)
        else _LETTER
    )
