"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import pytest

from tailback.llm import queries
from tailback.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tailback.llm.shingle_sets import SimilarityConfig
from tests.llm.brute_force import (
    find_connected_components,
    find_jaccard_pairs,
    shingles,
)
from tests.llm.texts import (
    apply_random_edits,
    make_documents_df,
    make_random_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


def expected_rows(rows, similarity):
    ids, texts = zip(*rows)
    components = find_connected_components(
        ids, find_jaccard_pairs(texts, similarity.shingle_words, similarity.percent)
    )
    return [
        (row[0], len(shingles(row[1], similarity.shingle_words)), *component)
        for row, component in zip(rows, components)
    ]


def make_edge_case_rows():
    texts = [
        apply_random_edits(make_random_text(n_words, n_words), n_edits, n_edits)
        for n_words in (9, 30, 61, 95, 140, 400)
        for n_edits in range(7)
    ]
    texts += [
        apply_random_edits(make_random_text("crowd", 150), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    chain_words = make_random_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        f"{make_random_text('boilerplate', 60)} {make_random_text(seed, 20)}"
        for seed in range(100, 120)
    ]
    texts += ["Two Words", "two\twords ", "words two", "É", "é"]
    texts += [
        make_random_text("long", 40_000),
        apply_random_edits(make_random_text("long", 40_000), 90, 1),
    ]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("similarity", "count_links", "block_shingles"),
    [
        (SimilarityConfig(3, 90), False, 1000),
        (SimilarityConfig(5, 80), True, 1500),
        (SimilarityConfig(1, 50), True, 1 << 18),
    ],
)
def test_components_and_link_counts_are_exact_for_any_block_size(
    spark, similarity, count_links, block_shingles
):
    rows = make_edge_case_rows()
    components_df = find_jaccard_components(
        make_documents_df(spark, rows, "node", "component_id"),
        similarity,
        count_links,
        block_shingles,
    )
    assert_rows_equal(
        components_df,
        [row[: len(components_df.columns)] for row in expected_rows(rows, similarity)],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_text("threshold", 22).split()
    rows = [(n_words, " ".join(words[:n_words])) for n_words in (22, 20, 18)]
    assert_rows_equal(
        find_jaccard_components(
            make_documents_df(spark, rows), SimilarityConfig(3, 90)
        ),
        [(22, 20, 20), (20, 18, 20), (18, 16, 18)],
    )


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = make_random_text("kept", 200)
    other_text = make_random_text("other", 200)
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (5, apply_random_edits(text, 1, 1)),
        (None, text),
    ]
    rows += [(5, other_text), (6, None), (7, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, "row", "id", "keep")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, "junk", "junk", "junk") for row in [(3, text), *rows[5:]]],
    )


def test_shingle_components_query_matches_brute_force(spark, sample, documents):
    expected = expected_rows(
        [(doc["doc_id"], doc["text"]) for doc in documents], SimilarityConfig(3, 90)
    )
    assert_rows_equal(
        queries.shingle_components(spark, sample), [row[:3] for row in expected]
    )
    assert any(row[3] for row in expected)
