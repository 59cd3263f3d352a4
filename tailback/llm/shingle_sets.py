"""Word shingle sets: Jaccard similarity matching and hash partitioning of shingles into segments."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tailback.llm import crowds
from tailback.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    rank,
    is_run_start,
)
from tailback.llm.words import Words

_FIRST_BAND_MAX_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    Texts are split on ASCII whitespace, and A to Z are lower-cased. A text with fewer than ``shingle_words``
    words has a single shingle containing all of them. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word or more, and the percentage must be from 1 to 100."
            )

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the pairwise match matrix of ``texts``, comparing the actual words rather than their hashes."""
        words = Words.between_spaces(texts)
        symbols, starts, counts = self._shingles(
            words, words.numbers().astype(np.int64) + 1
        )
        shingle_ids = symbols[starts]
        for word_offset in range(1, self.shingle_words):
            shingle_ids = rank(shingle_ids << 32 | symbols[starts + word_offset])[
                0
            ].astype(np.int64)
        pairs = np.sort(sizes_to_parent_indices(counts) << 32 | shingle_ids)
        pairs = pairs[is_run_start(pairs)]
        intersections = crowds.pairwise_intersection_sizes(
            pairs >> 32, pairs & 0xFFFFFFFF, len(texts)
        ).astype(np.int64)
        sizes = intersections.diagonal()
        return (intersections > 0) & (
            (100 + self.percent) * intersections
            >= self.percent * (sizes[:, None] + sizes)
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as a ragged array of 64-bit hashes."""
        words = Words.between_spaces(texts)
        symbols, starts, counts = self._shingles(words, words.hashes())
        rolling_hashes = symbols
        for word_offset in range(1, self.shingle_words):
            rolling_hashes = (
                rolling_hashes[:-1] * GOLDEN_RATIO_64 + symbols[word_offset:]
            )
        hashes = mix64(rolling_hashes[starts])
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = is_run_start(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )

    def distance_down(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and a matching set of equal or smaller size."""
        return 2 * sizes * (100 - self.percent) // (100 + self.percent)

    def placements(self, sizes: np.ndarray) -> BandAssignments:
        """Assign each set to its home size band, and also to the next band if that could contain a match."""
        home_bands = np.searchsorted(self._band_tops, sizes)
        non_empty_sets = np.flatnonzero(sizes > 0)
        replicated_sets = np.flatnonzero(
            sizes * 100 // self.percent > self._band_tops[home_bands]
        )
        set_indices = np.append(non_empty_sets, replicated_sets)
        bands = np.append(home_bands[non_empty_sets], home_bands[replicated_sets] + 1)
        band_distances = self.distance_down(self._band_tops[bands])
        distances = np.minimum(
            band_distances, sizes[set_indices] * (100 - self.percent) // self.percent
        )
        return BandAssignments(
            set_indices,
            bands,
            bands == home_bands[set_indices],
            band_distances + band_distances // 8 + 2,
            distances,
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        upper_bounds = [_FIRST_BAND_MAX_SIZE]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, upper_bounds[-1] * 100 // self.percent)
            )
        return np.array(upper_bounds)

    def _shingles(
        self, words: Words, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbols zero-padded after each text, the shingle start offsets, and the shingle count per text."""
        padding = self.shingle_words - 1
        text_offsets = sizes_to_offsets(words.counts + padding)
        padded = np.zeros(text_offsets[-1], symbols.dtype)
        padded[concat_ranges(text_offsets[:-1], words.counts)] = symbols
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return padded, concat_ranges(text_offsets[:-1], counts), counts


class BandAssignments(NamedTuple):
    """Assignments of sets to size bands, with each band's segment count and the maximum distance to a match in it."""

    sets: np.ndarray
    bands: np.ndarray
    at_home: np.ndarray
    n_segments: np.ndarray
    distances: np.ndarray


class SetSegments:
    """A chunk's shingle sets partitioned into segments. Keys are hash sums, so removing a shingle is a subtraction."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        hashes, offsets = similarity.hashed_sets(texts)
        self.placed = assignments = similarity.placements(np.diff(offsets))
        self.sizes = sizes = np.diff(offsets)[assignments.sets]
        self.placement = sizes_to_parent_indices(assignments.n_segments)
        self.number = concat_ranges(0, assignments.n_segments)
        self.shingles = hashes[concat_ranges(offsets[assignments.sets], sizes)]
        local_segment_indices = (self.shingles >> 33).view(np.int64) * np.repeat(
            assignments.n_segments, sizes
        ) >> 31
        self.of_shingle = (
            np.repeat(sizes_to_offsets(assignments.n_segments)[:-1], sizes)
            + local_segment_indices
        )
        self.keys = mix64(assignments.bands[self.placement] << 40 | self.number)
        np.add.at(self.keys, self.of_shingle, self.shingles)
