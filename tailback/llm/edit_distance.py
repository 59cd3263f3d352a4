"""Word-level edit distance: exact computation and an embedding into Hamming distance.

The embedding is the random walk of Chakraborty, Goldenberg and Koucký (STOC 2016): each step emits the
current word, then advances if a random bit derived from that word and step is set. Walks over similar texts
resynchronise after an edit, so their outputs differ in few positions. As in Zhang and Zhang's EmbedJoin (KDD 2017),
each hash table is keyed by a few sampled output positions, and multiple walks and samples are used to boost recall.

Each word is represented by its 64-bit hash, called a *symbol*.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from tailback.llm.arrays import GOLDEN_RATIO_64, mix64

MAX_WALKS = 96
TABLES_PER_WALK = 4

_SAMPLED_STEPS = 3
_SIMULATED_ITEMS = 400


def embed_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int, walks: range
) -> Iterator[np.ndarray]:
    """Yield, for each step, the symbol that each walk emits for each window of ``width`` words.

    A walk averages two steps per word. If it reaches the window's last word early, it stays there.
    """
    positions = np.repeat(starts[:, None], len(walks), axis=1)
    last_positions = np.minimum(starts + width, len(symbols))[:, None] - 1
    for multipliers in mix64(np.arange(2 * width)[:, None] << 32 | np.array(walks)) | 1:
        emitted = symbols[positions]
        yield emitted
        positions = np.minimum(
            positions + (emitted * multipliers >> 63).view(np.int64), last_positions
        )


def sketch_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int, walks: range
) -> np.ndarray:
    """Return each window's hash keys, one per walk and table, computed from the symbols emitted at sampled steps."""
    table_seeds = mix64(
        np.array(walks)[:, None] * TABLES_PER_WALK + np.arange(TABLES_PER_WALK)
    )
    sampled_steps = mix64(
        table_seeds[..., None] + np.arange(_SAMPLED_STEPS, dtype=np.uint64)
    ) % (2 * width)
    keys = np.repeat(table_seeds[..., None], len(starts), axis=2)
    for step, emitted in enumerate(embed_windows(symbols, starts, width, walks)):
        walk, table = np.nonzero((sampled_steps == step).any(axis=2))
        keys[walk, table] = keys[walk, table] * GOLDEN_RATIO_64 + emitted.T[walk]
    return keys.reshape(table_seeds.size, -1).T


def estimate_required_walks(width: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` by simulating randomly edited items."""
    rng = np.random.default_rng([width, edits])
    items = rng.integers(1 << 64, size=(_SIMULATED_ITEMS, width), dtype=np.uint64)
    texts = rng.integers(
        1 << 64, size=(_SIMULATED_ITEMS, width + 2 * edits), dtype=np.uint64
    )
    for text, item in zip(texts, items.tolist()):
        # Each edit is a single-word deletion, insertion or substitution.
        for n_removed, n_added in rng.choice([(1, 0), (0, 1), (1, 1)], edits).tolist():
            position = rng.integers(len(item))
            item[position : position + n_removed] = rng.integers(
                1 << 63, size=n_added
            ).tolist()
        text[: len(item)] = item
    # Only the first few windows around a passage are considered, so the estimate is conservative.
    shifts = np.arange(min(edits, 3) + 1)
    for n_walks in count(2, 2):
        new_walks = range(n_walks - 2, n_walks)
        rows = np.arange(len(items))
        index_keys = sketch_windows(items.ravel(), rows * width, width, new_walks)
        query_keys = sketch_windows(
            texts.ravel(),
            (rows[:, None] * texts.shape[1] + shifts).ravel(),
            width,
            new_walks,
        )
        missed = ~(
            query_keys.reshape(len(rows), len(shifts), -1) == index_keys[:, None]
        ).any(axis=(1, 2))
        items, texts = items[missed], texts[missed]
        if len(items) <= (1 - recall) * _SIMULATED_ITEMS:
            return n_walks
        if n_walks >= MAX_WALKS:
            raise ValueError(
                f"{MAX_WALKS} walks miss a recall of {recall} with {edits} edits in {width} words."
            )


def find_closest_passages(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the minimum edit distance from the pattern to any passage of the text, and that passage's end.

    Ties resolve to the earliest end. Patterns and texts are zero-padded, and the padding matches no word.
    """
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    final_costs = costs.copy()
    for prefix_length, word in enumerate(patterns.T, 1):
        costs[:, 1:] = np.minimum(
            costs[:, 1:] + 1, costs[:, :-1] + (texts != word[:, None])
        )
        costs[:, 0] = prefix_length
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        final_costs[lengths == prefix_length] = costs[lengths == prefix_length]
    return final_costs.min(axis=1), final_costs.argmin(axis=1)
