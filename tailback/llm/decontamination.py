"""Fuzzy matching of benchmark items in documents, using an embedding of edit distance into Hamming distance.

Texts are compared as sequences of case-folded words, ignoring punctuation and whitespace. The embedding
is a random walk whose output is sampled to produce hash keys (:mod:`.edit_distance`).

1. Long items are split into *pieces*, because walks diverge over many edits. If an item matches, at least
   one of its pieces has no more than its proportional share of the edits.
2. Pieces are grouped into length classes. Each document is scanned with one sliding window per class.
3. A window is embedded only if it contains the minimum number of benchmark unigrams, bigrams and trigrams that
   a match requires. This count filter has no false negatives and prunes nearly all of a clean corpus.
4. Each hash collision is verified by computing the exact edit distance between the full item and the closest
   passage around the window.

The benchmark index is broadcast, so documents are never shuffled. A benchmark too large for one index is
partitioned, with one pass over the documents per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from tailback.llm.edit_distance import (
    MAX_WALKS,
    TABLES_PER_WALK,
    find_closest_passages,
    sketch_windows,
    estimate_required_walks,
)
from tailback.llm.runtime import make_arrow_udf, materialise, flatten_structs
from tailback.llm.words import Words, fold_case, to_space_terminated_bytes

MAX_EDIT_PERCENT = 20
TARGET_RECALL = 0.99
MIN_WORDS = 5
MAX_INDEX_BYTES = 256 << 20

_PIECE_WORDS = 96
_NGRAM_SIZES = (1, 2, 3)
_LENGTH_CLASS_GROWTH = 1.3
_WINDOWS_PER_BATCH = 1 << 12
_ALIGNMENT_BATCH_WORDS = 1 << 19
# Upper bounds on index memory per piece (hash table entries) and per word (including its three n-grams).
_PIECE_BYTES = 12 * MAX_WALKS * TABLES_PER_WALK
_WORD_BYTES = 48
_MATCHES_TYPE = "ARRAY<STRUCT<item_id: BIGINT, distance: INT, end_word: INT>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = MAX_EDIT_PERCENT,
    recall: float = TARGET_RECALL,
    min_words: int = MIN_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Search the full ``text`` of each document for the items in ``benchmark(item_id, text)``.

    An item matches if inserting, deleting or replacing at most ``edit_percent`` of its words yields a passage of
    the document. Exact matches are always found; matches at the edit limit are found with probability ``recall``.
    Adds or overwrites the columns ``contaminated`` and ``matches``. Each match holds the ``item_id``, the minimum
    edit ``distance`` and ``end_word``, the exclusive end index of the passage.

    Null and empty documents are not contaminated. All rows are preserved, including duplicates. Null items and items
    shorter than ``min_words`` words are ignored, since short items also occur in ordinary prose. Benchmark items are
    deduplicated. Empty input produces empty output, and an empty benchmark produces no matches.
    """
    if not 0 <= edit_percent <= 30 or not 0 < recall < 1 or min_words < 1:
        raise ValueError(
            "Edits must be 0 to 30 percent, the recall between 0 and 1, and items at least a word long."
        )
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    for partition_id, items in enumerate(_partition_benchmark(benchmark, index_bytes)):
        rows = materialise(rows) if partition_id else rows
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(items, edit_percent, recall, min_words)
        )
        search_udf = make_arrow_udf(
            spark, lambda texts, index=index: index.value.search(texts), _MATCHES_TYPE
        )
        rows = rows.withColumn(
            "matches", F.concat("matches", search_udf(F.make_valid_utf8("row.text")))
        )
    result_struct = F.expr(
        "struct(size(matches) > 0 AS contaminated, sort_array(matches) AS matches)"
    )
    return flatten_structs(rows, F.col("row"), result_struct)


class _ItemPieces(NamedTuple):
    """Item pieces as parallel arrays: item index, offset into the benchmark symbols, length and edit budget."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray

    def take(self, selector: np.ndarray) -> _ItemPieces:
        """Select pieces by index array or boolean mask."""
        return _ItemPieces(*(column[selector] for column in self))


class BenchmarkIndex:
    """Search index over ``items(item_id, text)``, with one set of hash tables per length class."""

    def __init__(
        self, items: pa.Table, edit_percent: int, recall: float, min_words: int
    ):
        words = _tokenize(items["text"].combine_chunks())
        self._ids = items["item_id"].combine_chunks()
        self._symbols = words.hashes()
        self._starts = words.offsets[:-1]
        self._lengths = words.counts
        self._edits = self._lengths * edit_percent // 100
        self._grams = [
            HashIndex(np.unique(ngrams)) for ngrams in _hash_word_ngrams(self._symbols)
        ]
        pieces = self._cut(np.flatnonzero(self._lengths >= min_words))
        classes = _classes(pieces.lengths)
        self._classes = [
            _LengthClass(self._symbols, pieces.take(members), recall)
            for members in classes
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = _tokenize(texts)
        symbols = words.hashes()
        candidates = self._candidates(words, symbols)
        verified = [np.zeros((4, 0), np.int64)]
        lengths = self._lengths[candidates[1]]
        for members in _classes(lengths):
            for batch in batches(lengths[members], _ALIGNMENT_BATCH_WORDS):
                verified.append(
                    self._verify(words, symbols, *candidates[:, members[batch]])
                )
        text_idx, item_idx, distance, end = _deduplicate_by_keys(
            np.concatenate(verified, axis=1), 2
        )
        fields = [
            self._ids.take(item_idx),
            pa.array(distance, pa.int32()),
            pa.array(end, pa.int32()),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "distance", "end_word"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
        )

    def _cut(self, items: np.ndarray) -> _ItemPieces:
        counts = -(-self._lengths[items] // _PIECE_WORDS)
        parent_idx = sizes_to_parent_indices(counts)
        piece_idx = concat_ranges(0, counts)
        items, counts = items[parent_idx], counts[parent_idx]
        starts, ends = (
            self._starts[items] + self._lengths[items] * i // counts
            for i in (piece_idx, piece_idx + 1)
        )
        return _ItemPieces(items, starts, ends - starts, self._edits[items] // counts)

    def _candidates(self, words: Words, symbols: np.ndarray) -> np.ndarray:
        """Return one (text, item, start) column per candidate, rounding starts down to merge nearby collisions."""
        hit_masks = (
            index.may_hold(ngrams)
            for index, ngrams in zip(self._grams, _hash_word_ngrams(symbols))
        )
        prefix_sums = [sizes_to_offsets(mask).astype(np.int32) for mask in hit_masks]
        candidates = [np.zeros((3, 0), np.int64)]
        for length_class in self._classes:
            starts = length_class.promising_windows(prefix_sums)
            for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
                windows, pieces = length_class.collisions(
                    symbols, starts[offset : offset + _WINDOWS_PER_BATCH]
                )
                start = windows - (pieces.starts - self._starts[pieces.items])
                rounded_start = start - start % (self._edits[pieces.items] + 1)
                candidates.append(
                    _deduplicate_by_keys(
                        np.stack([words.owners[windows], pieces.items, rounded_start]),
                        3,
                    )
                )
        return _deduplicate_by_keys(np.concatenate(candidates, axis=1), 3)

    def _verify(
        self,
        words: Words,
        symbols: np.ndarray,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return one (text, item, distance, end) column per candidate with a matching passage near its start."""
        lengths = self._lengths[item_idx]
        edits = self._edits[item_idx]
        low = np.maximum(start - edits, words.offsets[text_idx])
        high = np.minimum(start + lengths + 3 * edits, words.offsets[text_idx + 1])
        patterns = _build_padded_matrix(self._symbols, self._starts[item_idx], lengths)
        distance, end = find_closest_passages(
            patterns, lengths, _build_padded_matrix(symbols, low, high - low)
        )
        return np.stack(
            [text_idx, item_idx, distance, low + end - words.offsets[text_idx]]
        )[:, distance <= edits]


class _LengthClass:
    """Index of pieces of similar length, each truncated to the length of the shortest for embedding."""

    def __init__(self, symbols: np.ndarray, pieces: _ItemPieces, recall: float):
        _, starts, lengths, edits = self._pieces = pieces
        self._width = int(lengths.min())
        self._edits = int(edits.max())
        self._reach = int((lengths + edits).max())
        # One edit changes at most n of a piece's n-grams.
        self._shared_grams = [
            int((lengths - size + 1 - size * edits).min()) for size in _NGRAM_SIZES
        ]
        self._walks = estimate_required_walks(self._width, self._edits, recall)
        self._tables = HashIndex(
            sketch_windows(symbols, starts, self._width, range(self._walks)).ravel()
        )

    def promising_windows(self, prefix_sums: list[np.ndarray]) -> np.ndarray:
        """Return the window starts that pass the count filter, given prefix sums of benchmark n-gram hits."""
        padded = [
            np.pad(counts, (0, self._reach + len(prefix_sums)), "edge")
            for counts in prefix_sums
        ]
        n_words = len(prefix_sums[0]) - 1
        bigram_sums = padded[1]
        starts = np.flatnonzero(
            bigram_sums[self._reach :][:n_words] - bigram_sums[:n_words]
            >= self._shared_grams[1]
        )
        for counts, min_shared in zip(padded, self._shared_grams):
            starts = starts[counts[starts + self._reach] - counts[starts] >= min_shared]
        # At least one of the first ``edits + 1`` words of a match is unedited.
        return starts[padded[0][starts + self._edits + 1] > padded[0][starts]]

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, _ItemPieces]:
        """Return the distinct (window start, piece) pairs that share a hash key."""
        keys = sketch_windows(symbols, starts, self._width, range(self._walks))
        windows, pieces = (
            position // keys.shape[1] for position in self._tables.matches(keys.ravel())
        )
        pairs = np.unique(windows << 32 | pieces)
        return starts[pairs >> 32], self._pieces.take(pairs & 0xFFFFFFFF)


def _partition_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items so that each partition's index fits in ``index_bytes``, excluding its largest item."""
    items = (
        benchmark.selectExpr("bigint(item_id)", "make_valid_utf8(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    count_words = make_arrow_udf(
        benchmark.sparkSession, lambda texts: _tokenize(texts).counts, "BIGINT"
    )
    cost_expr = f"ceil(words / {_PIECE_WORDS}) * {_PIECE_BYTES} + words * {_WORD_BYTES} + octet_length(text) AS cost"
    items = items.withColumn("words", count_words("text")).selectExpr(
        "*", cost_expr, "xxhash64(item_id, text) AS draw"
    )
    items = materialise(items)
    is_oversized = F.sum("cost") - F.max("cost") > index_bytes
    n_partitions = 1
    while (
        not items.groupBy(F.pmod("draw", n_partitions))
        .agg(is_oversized.alias("excess"))
        .where("excess")
        .isEmpty()
    ):
        n_partitions *= 2
    for partition_id in range(n_partitions):
        yield items.where(F.pmod("draw", n_partitions) == partition_id).select(
            "item_id", "text"
        ).toArrow()


def _tokenize(texts: pa.Array) -> Words:
    return Words.alphanumeric(*to_space_terminated_bytes(fold_case(texts)))


def _hash_word_ngrams(symbols: np.ndarray) -> Iterator[np.ndarray]:
    ngrams = symbols
    for size in _NGRAM_SIZES:
        yield ngrams
        ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + symbols[size:]


def _build_padded_matrix(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(starts), lengths.max()), np.uint64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = symbols[
        concat_ranges(starts, lengths)
    ]
    return matrix


def _classes(lengths: np.ndarray) -> list[np.ndarray]:
    """Group the indices of ``lengths`` into log-scale length classes."""
    class_ids = np.floor(np.log(lengths) / math.log(_LENGTH_CLASS_GROWTH))
    return [np.flatnonzero(class_ids == class_id) for class_id in np.unique(class_ids)]


def _deduplicate_by_keys(columns: np.ndarray, n_keys: int) -> np.ndarray:
    """Sort columns lexicographically and deduplicate on their first ``n_keys`` values, keeping the smallest."""
    columns = columns[:, np.lexsort(columns[::-1])]
    return columns[:, is_run_start(*columns[:n_keys])]
