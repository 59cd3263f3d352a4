"""Lexicons of words and stems that indicate a document class, learned from labelled examples.

A term's *weight* is the log ratio of its rate in positive (``marked``) documents to its rate in negative ones.
Its *evidence* is the log-likelihood ratio statistic for that difference (Dunning, 1993).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.arrays import HashIndex, mix64, rank
from tailback.llm.runtime import Columns, map_chunks, materialise
from tailback.llm.words import LOW_BYTE_MASKS, Words, sliding_uint64_view

N_FOLDS = 5
MAX_TERMS = 50_000

_STEM_BYTES = (4, 5, 6, 8)
# Minimum evidence to include a term, and minimum evidence and weight for a high-confidence (``sure``) term.
_MIN_EVIDENCE = 10.0
_SURE_EVIDENCE = 20.0
_SURE_WEIGHT = 3.0
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("plain", "marked") for fold in range(N_FOLDS)
]
_COUNT_CHUNK_BYTES = 1 << 22


class HashedTerms(NamedTuple):
    """Hashes of ``words`` and their stems (byte prefixes). ``stemmed`` holds the index of each stem's source word."""

    words: Words
    whole: np.ndarray
    stems: np.ndarray
    stemmed: np.ndarray

    @classmethod
    def of(cls, words: Words) -> HashedTerms:
        """Hash each word, and its prefix at every stem length shorter than the word."""
        prefixes = sliding_uint64_view(words.data)[words.starts]
        word_indices = [
            np.flatnonzero(words.ends - words.starts > size) for size in _STEM_BYTES
        ]
        stems = np.concatenate(
            [
                prefixes[idx] & LOW_BYTE_MASKS[size]
                for idx, size in zip(word_indices, _STEM_BYTES)
            ]
        )
        return cls(words, words.hashes(), mix64(stems), np.concatenate(word_indices))

    def folds(self) -> np.ndarray:
        """Assign each text a fold by the MinHash of its long words, so that near-duplicates tend to share a fold."""
        min_hashes = np.full(len(self.words.counts), np.iinfo(np.uint64).max)
        is_long = self.words.ends - self.words.starts > max(_STEM_BYTES)
        np.minimum.at(min_hashes, self.words.owners[is_long], self.whole[is_long])
        return (min_hashes % N_FOLDS).astype(np.int64)


class LexiconMatches(NamedTuple):
    """Positions of the queried terms found in a lexicon, with their weights and high-confidence flags."""

    positions: np.ndarray
    weights: np.ndarray
    sure: np.ndarray


class Lexicon:
    """Lookup table of the hashed ``terms`` that meet the ``evidence`` threshold, with their ``weights``."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, evidence: np.ndarray):
        is_significant = evidence >= _MIN_EVIDENCE
        self._index = HashIndex(terms[is_significant])
        self._weights = weights[is_significant]
        self._is_sure = (evidence[is_significant] >= _SURE_EVIDENCE) & (
            self._weights >= _SURE_WEIGHT
        )

    def hits(self, terms: np.ndarray) -> LexiconMatches:
        """Look up ``terms`` and return the matches."""
        positions, entries = self._index.matches(terms)
        return LexiconMatches(positions, self._weights[entries], self._is_sure[entries])


def fit_lexicons(
    examples: DataFrame, extract_terms: Callable[[pa.Array], HashedTerms]
) -> list[Lexicon]:
    """Fit one out-of-fold lexicon per fold on ``examples(text, marked)``, followed by one fitted on all folds.

    Together they hold at most ``MAX_TERMS`` distinct terms, selected by highest evidence.
    """

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        return _count_document_frequencies(
            extract_terms(chunk["text"]), chunk["marked"].to_numpy(zero_copy_only=False)
        )

    schema = ", ".join(["term BIGINT", *(f"{name} INT" for name in _COUNT_COLUMNS)])
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    counts = materialise(
        map_chunks(examples, count_terms, schema, chunk_bytes=_COUNT_CHUNK_BYTES)
        .groupBy("term")
        .agg(*sums)
    )
    totals = np.array(counts.agg(*sums).first(), float)

    schema = "term BIGINT, weights ARRAY<DOUBLE>, evidence ARRAY<DOUBLE>"
    candidate_terms = counts.where(f"{' + '.join(_COUNT_COLUMNS[N_FOLDS:])} > 1")
    scored_terms = map_chunks(
        candidate_terms,
        lambda batch: _compute_term_weights(batch, totals),
        schema,
        sized_by=None,
    )
    return _build_lexicons(
        scored_terms.orderBy(F.array_max("evidence").desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _count_document_frequencies(terms: HashedTerms, is_positive: np.ndarray) -> Columns:
    """Compute each term's ``_COUNT_COLUMNS`` by label and fold. A word and its stems count once per text containing the word."""
    text_idx = terms.words.owners
    is_first = np.zeros(len(terms.whole), bool)
    is_first[rank(terms.whole + mix64(text_idx))[1]] = True
    word_idx = np.append(np.arange(len(text_idx)), terms.stemmed)
    hashes = np.append(terms.whole, terms.stems)[is_first[word_idx]]
    word_idx = word_idx[is_first[word_idx]]
    term_ids, unique_idx = rank(hashes)
    bins = (terms.folds() + N_FOLDS * is_positive)[text_idx[word_idx]] * len(
        unique_idx
    ) + term_ids
    counts = np.bincount(bins, minlength=len(_COUNT_COLUMNS) * len(unique_idx)).reshape(
        len(_COUNT_COLUMNS), -1
    )
    return {
        "term": hashes[unique_idx].view(np.int64),
        **dict(zip(_COUNT_COLUMNS, counts)),
    }


def _compute_term_weights(counts: pa.RecordBatch, totals: np.ndarray) -> Columns:
    """Compute out-of-fold and overall weights and evidence, keeping the terms that qualify for at least one lexicon."""
    class_totals = _compute_out_of_fold_counts(totals[:, None]) + 1
    class_priors = class_totals / class_totals.sum(axis=0)
    observed = _compute_out_of_fold_counts(
        np.stack([counts[name].to_numpy() for name in _COUNT_COLUMNS])
    )
    expected = class_priors * observed.sum(axis=0)
    negative_rate, positive_rate = observed / class_priors + 2
    weights = np.log(positive_rate / negative_rate)
    evidence = (
        2
        * (observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))).sum(
            axis=0
        )
        * (weights > 1)
    )
    significant_idx = np.flatnonzero(evidence.max(axis=0) >= _MIN_EVIDENCE)
    return {
        "term": counts["term"].take(significant_idx),
        "weights": list(weights.T[significant_idx]),
        "evidence": list(evidence.T[significant_idx]),
    }


def _compute_out_of_fold_counts(counts: np.ndarray) -> np.ndarray:
    """Convert (label and fold, term) counts to (label, held-out fold, term) counts, appending the all-fold totals."""
    by_fold = counts.reshape(2, N_FOLDS, -1)
    totals = by_fold.sum(axis=1, keepdims=True)
    return np.concatenate([totals - by_fold, totals], axis=1)


def _build_lexicons(scored_terms: pa.Table) -> list[Lexicon]:
    terms = scored_terms["term"].to_numpy().view(np.uint64)
    scores = (
        pc.list_flatten(scored_terms[name]).to_numpy().reshape(-1, N_FOLDS + 1).T
        for name in ("weights", "evidence")
    )
    return [Lexicon(terms, weights, evidence) for weights, evidence in zip(*scores)]
