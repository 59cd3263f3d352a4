"""Score documents with a smoothed n-gram model of the corpus, compiled to a weighted backoff automaton.

Text is split on ASCII whitespace, A to Z are lower-cased, and one end token is appended to each document.
Let ``c`` be a count in the training documents, ``N`` their token count and ``V`` their vocabulary size::

    P(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | h) = (c(h w) + a P(w | h without its first token)) / (c(h) + a),    a = prior * c(h) ** growth

This is Witten-Bell smoothing, with the number of distinct words after ``h`` estimated by Heaps' law. Each
history is a state, each observed n-gram is an arc, and a failure arc with weight ``a / (c(h) + a)`` backs off
to the shorter history.

The model is not pruned, so it can be too large for a single machine. The corpus is therefore split into blocks,
and each block builds only the part of the automaton reachable from its own text, using corpus-wide counts of
its n-grams (:mod:`.corpus_counts`). N-grams are keyed by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm import corpus_counts
from tailback.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    decode_varints,
    sizes_to_offsets,
    rank,
    is_run_start,
    sort_with_indices,
    encode_varints,
)
from tailback.llm.runtime import (
    Columns,
    map_chunks,
    map_groups,
    map_partitions,
    materialise,
)
from tailback.llm.words import Words

BLOCK_BYTES = 1 << 23

_SHARD_TOKENS = 1 << 19
_LANE_TOKENS = 32
_END, _ROOT = 0, 0
# All keys are even, so the low bit can distinguish training from held-out text during sorting.
_CLEAR_LOW_BIT_MASK = ~np.uint64(1)
_BLOCK_SCHEMA = "doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, words BINARY, tokens BINARY, size BIGINT, train_size BIGINT"
_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Maximum n-gram order and the parameters that control the backoff weight."""

    order: int = 3
    prior: float = 4.0
    growth: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("The order and the prior must be positive.")

    def escape(self, counts: np.ndarray) -> np.ndarray:
        """Return the pseudo-count ``a`` for each history count."""
        return self.prior * np.maximum(counts, 1) ** self.growth


TRIGRAM_SMOOTHING = SmoothingConfig()


def score_documents(
    docs: DataFrame,
    smoothing: SmoothingConfig = TRIGRAM_SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
    pool_blocks: int = corpus_counts.BLOCKS_PER_POOL,
) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text, held_out)`` that are not held out, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (``N``), ``base_score`` (the log10 probability under ``P(w)`` alone) and ``score`` (under the full model).
    To score one corpus with a model trained on another, pass their union with the first held out.
    ``block_bytes`` and ``pool_blocks`` control task size and do not affect results.

    Texts are never truncated. A null or empty text produces only the end token, and a null ``held_out`` is treated
    as false. Duplicate rows are counted and scored separately, regardless of ID. Other columns are ignored, and
    empty input produces empty output. If there are no training rows, every score is 0.
    """
    docs = docs.selectExpr("bigint(doc_id)", "text", "held_out IS TRUE AS held_out")
    blocks_df = map_chunks(docs, _pack_block, _BLOCK_SCHEMA, chunk_bytes=block_bytes)
    blocks_df = materialise(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    stats_df = blocks_df.selectExpr(
        "count(*)", "nvl(sum(size), 0)", "nvl(sum(train_size), 0)"
    )
    n_blocks, n_tokens, train_tokens = stats_df.first()
    n_shards = max(
        math.ceil(n_tokens / _SHARD_TOKENS),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    orders, totals = range(1, smoothing.order + 1), []
    for order in orders:
        counts_df = corpus_counts.aggregate_count_requests(
            _requests(blocks_df, order, n_shards), n_blocks, pool_blocks
        )
        totals.append(materialise(counts_df.withColumn("order", F.lit(order))))
    vocab_size = totals[0].agg(F.sum("n_seen")).first()[0] or 0

    def score_block(rows: pa.Table) -> Columns:
        block = _TokenBlock(rows.filter(pc.field("order").is_null()))
        counts = [
            corpus_counts.decode_totals(rows.filter(pc.field("order") == order))
            for order in orders
        ]
        unigram_probs = (counts[0] + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        automaton = BackoffAutomaton(block.grams(), counts, unigram_probs, smoothing)
        return {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": block.sums((counts[0] > 0).astype(np.int64)[block.tokens]),
            "train_tokens": np.full(len(block.lengths), train_tokens),
            "base_score": block.sums(np.log10(unigram_probs)[block.tokens]),
            "score": block.sums(automaton.traverse(block.tokens)),
        }

    combined_df = blocks_df.unionByName(
        reduce(DataFrame.union, totals).drop("n_seen"), allowMissingColumns=True
    )
    return map_groups(combined_df, ["block"], score_block, _SCORES_SCHEMA)


class _NGramTable(NamedTuple):
    """A block's distinct n-grams of one order, sorted by key. ``history`` and ``suffix`` index the next lower order."""

    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """The states and arcs reachable from one block. The root is the empty history and has an arc for every word."""

    def __init__(
        self,
        ngram_tables: Iterator[_NGramTable],
        totals: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: SmoothingConfig,
    ):
        self._memory = len(totals) - 1
        self._n_words = len(unigram_probs)
        state_offsets = 1 + sizes_to_offsets([len(counts) for counts in totals])
        labels, targets, weights = [], [], []
        failure_targets = [np.zeros(1, np.int32)]
        failure_weights = [np.zeros(1)]
        probs = unigram_probs
        for depth, (counts, ngrams) in enumerate(zip(totals, ngram_tables)):
            prev_offset = state_offsets[depth - 1] if depth else _ROOT
            if depth:
                history_counts = totals[depth - 1]
                pseudo_counts = smoothing.escape(history_counts)
                probs = (
                    counts + pseudo_counts[ngrams.history] * probs[ngrams.suffix]
                ) / (history_counts + pseudo_counts)[ngrams.history]
            arcs = np.flatnonzero(counts >= min(depth, 1))
            labels.append(
                (prev_offset + ngrams.history[arcs].astype(np.int64)) * self._n_words
                + ngrams.word[arcs]
            )
            weights.append(np.log10(probs[arcs]))
            if depth == self._memory:
                targets.append((prev_offset + ngrams.suffix[arcs]).astype(np.int32))
            else:
                targets.append((state_offsets[depth] + arcs).astype(np.int32))
                failure_targets.append((prev_offset + ngrams.suffix).astype(np.int32))
                failure_weights.append(-np.log10(1 + counts / smoothing.escape(counts)))
        self._start = state_offsets[0] + _END if self._memory else _ROOT
        sort_order, self._labels = sort_with_indices(np.concatenate(labels))
        self._targets = np.concatenate(targets)[sort_order]
        self._weights = np.concatenate(weights)[sort_order]
        self._targets[self._labels % self._n_words == _END] = self._start
        self._failures = np.concatenate(failure_targets)
        self._failure_weights = np.concatenate(failure_weights)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right pass.

        Tokens are split into fixed-size lanes that advance in lockstep, which keeps the loop short even for a very
        large document. A state depends only on the last few tokens, so each lane warms up on the end of the previous one.
        """
        n_lanes = math.ceil(len(tokens) / _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (self._memory, n_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=_END,
        )
        states = np.full(n_lanes, self._start, np.int64)
        scores = np.zeros((self._memory + _LANE_TOKENS, n_lanes))
        for step, step_scores in enumerate(scores):
            self._advance(states, padded[step::_LANE_TOKENS][:n_lanes], step_scores)
        return scores[self._memory :].T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, words: np.ndarray, scores: np.ndarray
    ) -> None:
        """Consume one word per lane, following failure arcs until an arc matches. Update states and scores in place."""
        pending = np.arange(len(states))
        while len(pending):
            # Sort the lookup keys for better CPU cache locality.
            sort_order, lookup_keys = sort_with_indices(
                states[pending] * self._n_words + words[pending]
            )
            pending = pending[sort_order]
            arcs = np.minimum(
                np.searchsorted(self._labels, lookup_keys), len(self._labels) - 1
            )
            is_match = self._labels[arcs] == lookup_keys
            matched = pending[is_match]
            arcs = arcs[is_match]
            pending = pending[~is_match]
            scores[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            scores[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]


class _TokenBlock:
    """A deserialized block. Token IDs are assigned in word hash order, with the end token first."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        word_hashes = flatten_bytes(row["words"])[0].view(np.uint64)
        word_ids, sort_order = rank(word_hashes)
        self._keys = word_hashes[sort_order]
        self.tokens = word_ids[decode_varints(flatten_bytes(row["tokens"])[0])]
        self.doc_ids = row["doc_ids"][0].values
        self.held_out = row["held_out"][0].values
        self.lengths = np.diff(np.flatnonzero(self.tokens == _END), prepend=-1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, sizes_to_offsets(self.lengths)[:-1])

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys of the given order and their counts in the training documents."""
        keys, end_positions = self._occurrences(order)
        is_training = np.repeat(
            ~self.held_out.to_numpy(zero_copy_only=False), self.lengths
        )
        flagged_keys = np.sort(keys | is_training[end_positions])
        run_starts = np.flatnonzero(is_run_start(flagged_keys & _CLEAR_LOW_BIT_MASK))
        return flagged_keys[run_starts] & _CLEAR_LOW_BIT_MASK, np.add.reduceat(
            flagged_keys.view(np.int64) & 1, run_starts
        )

    def grams(self) -> Iterator[_NGramTable]:
        """Yield n-gram tables of increasing order, starting with unigrams."""
        ids_by_end = self.tokens
        root = np.zeros(len(self._keys), np.int32)
        yield _NGramTable(np.arange(len(self._keys)), root, root)
        for order in count(2):
            keys, end_positions = self._occurrences(order)
            ngram_ids, unique_indices = rank(keys)
            unique_ends = end_positions[unique_indices]
            # The first token's history wraps around to the block's last token, which is also an end token.
            yield _NGramTable(
                self.tokens[unique_ends],
                ids_by_end[unique_ends - 1],
                ids_by_end[unique_ends],
            )
            ids_by_end = np.zeros(len(self.tokens), np.int32)
            ids_by_end[end_positions] = ngram_ids

    def _occurrences(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and last token position of each n-gram. An end token also starts the next document."""
        padded = np.pad(self.tokens, (order - 1, 0), constant_values=_END)
        word_hashes = self._keys[padded]
        n_tokens = len(self.tokens)
        keys = word_hashes[:n_tokens]
        is_within_doc = np.ones(n_tokens, bool)
        for offset in range(1, order):
            keys = keys * GOLDEN_RATIO_64 + word_hashes[offset:][:n_tokens]
        for offset in range(1, order - 1):
            is_within_doc &= padded[offset:][:n_tokens] != _END
        return keys[is_within_doc], np.flatnonzero(is_within_doc)


def _pack_block(chunk: pa.RecordBatch) -> Columns:
    """Serialize a chunk of documents into one row. Frequent words get small IDs, which encode to one or two bytes."""
    words = Words.between_spaces(chunk["text"])
    hashes = np.insert(
        np.maximum(words.hashes() & _CLEAR_LOW_BIT_MASK, _END + 2),
        words.offsets[1:],
        _END,
    )
    word_ids, unique_indices = rank(hashes)
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
    is_training = ~chunk["held_out"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": [chunk["doc_id"].to_pylist()],
        "held_out": [chunk["held_out"].to_pylist()],
        "words": [hashes[unique_indices[frequency_order]].tobytes()],
        "tokens": [encode_varints(np.argsort(frequency_order)[word_ids])[0].tobytes()],
        "size": [len(hashes)],
        "train_size": [(words.counts[is_training] + 1).sum()],
    }


def _requests(blocks_df: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Build each block's requests for the corpus-wide counts of its n-grams of the given order."""

    def build_requests(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (
            batch.slice(index, 1) for batch in partition for index in range(len(batch))
        ):
            yield corpus_counts.build_count_requests(
                row["block"][0].as_py(), *_TokenBlock(row).counts(order), n_shards
            )

    return map_partitions(blocks_df, build_requests, corpus_counts.REQUEST_SCHEMA)
