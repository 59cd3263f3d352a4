"""Property-based tests that compare the array utilities with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm.arrays import HashIndex, decode_varints, rank, encode_varints
from tailback.llm.words import Words
from tests.llm.brute_force import words_of

# Includes large values that differ only in their low bits, which are lost when packed together with an index.
HASHES = st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1), max_size=40)


@given(HASHES)
@settings(deadline=None)
def test_rank_assigns_dense_ranks_in_sorted_order(values):
    ranks, representative_indices = rank(np.array(values, np.uint64))
    distinct = sorted(set(values))
    assert (
        ranks.tolist() == list(map(distinct.index, values))
        and [values[i] for i in representative_indices] == distinct
    )


@given(HASHES, HASHES)
@settings(deadline=None)
def test_hash_index_finds_all_matching_pairs(indexed_hashes, query_hashes):
    matches = HashIndex(np.array(indexed_hashes, np.uint64)).matches(
        np.array(query_hashes, np.uint64)
    )
    expected = [
        (i, j)
        for i, query_hash in enumerate(query_hashes)
        for j, indexed_hash in enumerate(indexed_hashes)
        if query_hash == indexed_hash
    ]
    assert sorted(zip(*matches)) == expected


@given(st.lists(st.integers(0, 2**63 - 1)))
@settings(deadline=None)
def test_varints_round_trip(values):
    assert (
        decode_varints(encode_varints(np.array(values, np.int64))[0]).tolist() == values
    )


@given(st.lists(st.none() | st.text("aA\0é \n\x1c", max_size=40), min_size=1))
@settings(deadline=None)
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    all_words = [word for text_words in expected for word in text_words]
    assert len(set(zip(hashes, all_words))) == len(set(hashes)) == len(set(all_words))
