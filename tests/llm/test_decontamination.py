"""Tests for benchmark decontamination, checked against brute-force edit distances between items and documents."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import queries
from tailback.llm.decontamination import find_contamination
from tailback.llm.edit_distance import find_closest_passages
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.texts import (
    apply_random_edits,
    make_documents_df,
    make_random_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal

WORDS = st.lists(st.integers(1, 4), min_size=1, max_size=12)


def benchmark(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@given(WORDS, WORDS)
@settings(deadline=None)
def test_closest_passage_distance_matches_brute_force(pattern, text):
    distances, _ = find_closest_passages(
        np.array([[*pattern, 0]]), np.array([len(pattern)]), np.array([[*text, 0]])
    )
    assert distances[0] == min_substring_edit_distance(pattern, text)


def test_meets_recall_target_at_edit_limit_without_false_positives(spark):
    items = [
        (item_id, make_random_text(f"item {item_id}", 10 + item_id % 70))
        for item_id in range(300)
    ]
    lengths = [len(text.split()) for _, text in items]
    edit_counts = [
        length * (20 if item_id < 250 else 45) // 100
        for item_id, length in enumerate(lengths)
    ]
    rows = [
        (
            item_id,
            f"{make_random_text(item_id, 30)} {apply_random_edits(text, edit_counts[item_id], item_id)} end",
        )
        for item_id, text in items
    ]
    distances = [
        min_substring_edit_distance(item[1].split(), row[1].split())
        for item, row in zip(items, rows)
    ]
    expected = {
        (item_id, item_id, distance)
        for item_id, distance in enumerate(distances)
        if 5 * distance <= lengths[item_id]
    }
    matches_df = find_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    ).selectExpr("doc_id", "inline(matches)")
    actual = {row[:3] for row in matches_df.collect()}
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize("index_bytes", [1 << 26, 11_000])
def test_handles_edge_case_documents_and_items(spark, index_bytes):
    first_item = make_random_text("first", 30)
    second_item = make_random_text("second", 12)
    midpoint = len(first_item) // 2
    reformatted = second_item.upper().replace(" ", ",\n")
    texts = [
        first_item,
        f"{make_random_text('long', 80_000)} {second_item}",
        f"{reformatted} {first_item}",
        first_item[:midpoint],
        first_item[midpoint:],
    ]
    rows = with_edge_case_rows(texts)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (5, "x"),
        (6, make_random_text("absent", 20)),
    ]
    docs_df = make_documents_df(spark, rows, "matches", "row")
    result_df = find_contamination(
        docs_df, benchmark(spark, items), index_bytes=index_bytes
    )
    assert result_df.columns == ["doc_id", "text", "row", "contaminated", "matches"]
    expected_matches = dict(
        zip(texts, [[(1, 0, 30)], [(2, 0, 80_012)], [(1, 0, 42), (2, 0, 12)]])
    )
    assert_rows_equal(
        result_df.drop("text", "row"),
        [
            (doc_id, text in expected_matches, expected_matches.get(text, []))
            for doc_id, text in rows
        ],
    )


def test_long_item_matches_verbatim_or_edited_but_not_truncated(spark):
    item = make_random_text("long item", 3000)
    words = item.split()
    edited_item = " ".join(word if i % 7 else "other" for i, word in enumerate(words))
    rows = [
        (1, f"before {item} after"),
        (2, f"{make_random_text(2, 500)} {edited_item}"),
        (3, " ".join(words[:2300])),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        benchmark(spark, [(1, item), (2, make_random_text("short item", 90))]),
    )
    assert_rows_equal(
        result_df.select("doc_id", "matches"),
        [(1, [(1, 0, 3001)]), (2, [(1, 429, 3500)]), (3, [])],
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b c d e")]), benchmark(spark, [])
    )
    assert_rows_equal(result_df, [(1, "a b c d e", False, [])])


def test_contamination_query_flags_all_verbatim_matches_and_requires_ngram_overlap(
    spark, sample, sample_rows, documents
):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    def extract_ngrams(text):
        return set(zip(*(tokenize(text)[start:] for start in range(5))))

    items = [item["text"] for item in sample_rows("benchmark")]
    item_ngrams = set().union(*map(extract_ngrams, items))
    verbatim_ids = {
        doc["doc_id"]
        for doc in documents
        if any(item in (doc["text"] or "") for item in items)
    }
    overlapping_ids = {
        doc["doc_id"] for doc in documents if extract_ngrams(doc["text"]) & item_ngrams
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample)
        .where("contaminated")
        .collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids <= overlapping_ids
