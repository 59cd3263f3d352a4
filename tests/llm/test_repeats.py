"""Tests for repeated substring removal and the underlying Burrows-Wheeler transform (BWT) merge."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import bwt, queries
from tailback.llm.arrays import flatten_bytes
from tailback.llm.inputs import read_corpus_table
from tailback.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.texts import make_documents_df, make_random_text, with_edge_case_rows
from tests.support import assert_rows_equal

SHARDS = st.lists(
    st.lists(st.lists(st.integers(1, 3), max_size=8), min_size=1, max_size=3),
    min_size=1,
    max_size=4,
)


@given(SHARDS)
@settings(deadline=None)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards):
    symbols = [
        np.array([symbol for string in shard for symbol in [*string, bwt.END]])
        for shard in shards
    ]
    transforms = [bwt.transform(shard, 1) for shard in symbols]
    suffixes = [
        tuple(tail[: tail.index(bwt.END)])
        for shard, (_, starts) in zip(symbols, transforms)
        for tail in (shard[start:].tolist() for start in starts)
    ]
    interleave, lcp = bwt.merge([transform for transform, _ in transforms], depth=9)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    expected_lcp = [
        sum(a[: i + 1] == b[: i + 1] for i in range(len(a)))
        for a, b in zip(merged, merged[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=6), st.integers(1, 16)
)
@settings(deadline=None)
def test_repeated_span_coverage_matches_brute_force(texts, min_length):
    repeated_spans = bwt.find_repeated_spans(
        *flatten_bytes(pa.array(texts)),
        np.ones(len(texts), int),
        min_length,
        shard_bytes=16,
    )
    covered = {
        (text_index, offset)
        for text_index, start, end in zip(*repeated_spans)
        for offset in range(start, end)
    }
    expected = [spans for _, spans, _ in remove_repeated_spans(texts, min_length)]
    assert covered == {
        (text_index, offset)
        for text_index, spans in enumerate(expected)
        for span in spans
        for offset in range(*span)
    }


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(200, 1 << 19), (200, 600), (13, 40)]
)
def test_repeat_removal_is_exact_for_any_partitioning_of_skewed_anchors(
    spark, length, anchor_bytes
):
    passage = make_random_text("passage", 70)
    boundary_text = make_random_text("border", 60)
    texts = [
        f"{make_random_text(seed, seed)} {passage} {make_random_text(-seed - 1, 9)}"
        for seed in range(40)
    ]
    texts += [
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"({boundary_text[-199:]})",
        f"#{boundary_text[-199:]}#",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xy" * 3000,
        "é" * 150 + "è",
        passage[:150],
        passage[150:300],
    ]
    texts += [
        f"{make_random_text('long', 60_000)} {make_random_text('twice', 50)} and {make_random_text('twice', 50)}"
    ]
    rows = with_edge_case_rows(texts)
    docs_df = make_documents_df(spark, rows, "spans", "KEPT", "row", "source", "anchor")
    result_df = remove_repeats(docs_df, length, anchor_bytes=anchor_bytes)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "source",
        "anchor",
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    ]
    expected = [
        (row[0], *result)
        for row, result in zip(
            rows, remove_repeated_spans([text for _, text in rows], length)
        )
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "spans", "kept"), expected
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = make_random_text("passage", 50)
    result_df = remove_repeats(
        make_documents_df(spark, [(1, f"a{passage}é!"), (2, f"b{passage}è?")]),
        whole_characters=True,
    )
    assert_rows_equal(result_df.select("doc_id", "kept"), [(1, b"a!"), (2, b"b?")])


def test_repeated_substrings_query_matches_brute_force(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    docs = read_corpus_table(spark, source_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            len((doc.text or "").encode()),
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (n_removed, spans, retained_bytes) in zip(
            docs, remove_repeated_spans([doc.text for doc in docs], 200)
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, source_dir), expected)
    assert any(row[2] for row in expected)
