"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def words_of(text):
    return (text or "").encode().lower().split()


def remove_repeated_spans(texts, span_length):
    """Return the removed byte count, the maximal removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    span_counts = Counter(
        text[start : start + span_length]
        for text in texts
        for start in range(len(text) - span_length + 1)
    )
    results = []
    for text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - span_length + 1):
            if span_counts[text[start : start + span_length]] > 1:
                removed_mask[start : start + span_length] = b"\1" * span_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append(
            (
                sum(removed_mask),
                [(run[0], run[-1] + 1) for run in runs],
                remaining_bytes,
            )
        )
    return results


def shingles(text, width):
    words = words_of(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def find_jaccard_pairs(texts, width, threshold_percent):
    shingle_sets = [shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    return {
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    }


def find_cosine_pairs(vectors, labels, threshold):
    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    rows_by_label_and_dim = defaultdict(list)
    for row, (vector, label) in enumerate(zip(vectors, labels)):
        if is_valid(vector, label):
            rows_by_label_and_dim[label, len(vector)].append(row)
    pairs = set()
    for rows in rows_by_label_and_dim.values():
        matrix = np.array([vectors[row] for row in rows], np.float32).astype(float)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        pairs |= {
            (rows[a], rows[b])
            for a, b in np.argwhere(matrix @ matrix.T >= threshold)
            if a < b
        }
    return pairs


def find_connected_components(ids, edges):
    """Return, for each row, the minimum id in its connected component and the row's degree."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    degrees = Counter(row for edge in edges for row in edge)
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return [(min_ids[row], degrees[row]) for row in range(len(ids))]


def min_substring_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (pattern_word != text_word),
                )
            )
    return min(costs)


class ReferenceNgramModel:
    """A recursive, dictionary-based implementation of the n-gram model."""

    END = None

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        ]
        self.counts = Counter(ngrams)
        self.histories = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = [self.END, *words_of(text), self.END]
        return [
            tuple(tokens[max(end - self.smoothing.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.histories[()] + 0.5 * (len(self.vocabulary) + 1)
            )
        history_count = self.histories[ngram[:-1]]
        backoff_mass = (
            self.smoothing.prior * max(history_count, 1) ** self.smoothing.growth
        )
        return (self.counts[ngram] + backoff_mass * self.chance(ngram[1:])) / (
            history_count + backoff_mass
        )

    def scores(self, text):
        ngrams = self.grams(text)
        in_vocab_count = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_log_prob = sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            in_vocab_count,
            self.histories[()],
            unigram_log_prob,
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )
