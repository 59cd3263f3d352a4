"""Tests that compare the compiled backoff automaton with the recursive reference model."""

import random

import pytest
from pyspark.sql import functions as F

from tailback.llm import queries
from tailback.llm.backoff_lm import TRIGRAM_SMOOTHING, SmoothingConfig, score_documents
from tests.llm.brute_force import ReferenceNgramModel
from tests.llm.texts import make_documents_df, is_in_fold, with_edge_case_rows
from tests.support import assert_rows_equal


def make_small_vocab_text(seed, num_words):
    vocabulary = ["a", "B", "b", "cé", "CÉ", f"rare{seed}"]
    return " ".join(
        random.Random(seed).choices(vocabulary, [9, 4, 4, 3, 1, 1], k=num_words)
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "pool_blocks"),
    [(1, 1 << 20, 100), (2, 1 << 20, 100), (3, 300, 3), (4, 2000, 100)],
)
def test_scores_match_reference_for_any_block_and_pool_size(
    spark, order, block_bytes, pool_blocks
):
    rows = with_edge_case_rows(
        [
            make_small_vocab_text(seed, seed if seed != 8 else 30_000)
            for seed in range(40)
        ]
    )
    docs_df = make_documents_df(spark, rows, "score", "block").withColumn(
        "held_out", F.expr("doc_id % 4 = 0")
    )
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 4],
        SmoothingConfig(order),
    )
    scored_df = (
        score_documents(docs_df, SmoothingConfig(order), block_bytes, pool_blocks)
        .drop("held_out")
        .fillna(-1, "doc_id")
    )
    expected = [
        (-1 if doc_id is None else doc_id, *model.scores(text)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, scored_df.collect())) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_probabilities_sum_to_one_for_any_history():
    model = ReferenceNgramModel(
        [make_small_vocab_text(seed, 30) for seed in range(9)], TRIGRAM_SMOOTHING
    )
    for history in [
        (model.END,),
        (model.END, b"a"),
        (b"a", b"b"),
        (b"unseen", b"a"),
        (b"a", b"unseen"),
    ]:
        assert sum(
            model.chance((*history, word)) for word in [*model.vocabulary, b"unseen"]
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]).withColumn(
            "held_out", F.lit(True)
        )
    )
    assert_rows_equal(
        scored_df, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample, documents
):
    model = ReferenceNgramModel(
        [doc["text"] for doc in documents if not is_in_fold(doc["doc_id"], 5, 1)],
        TRIGRAM_SMOOTHING,
    )
    scored_rows = (
        queries.language_model_scores(spark, sample).orderBy("doc_id").collect()
    )
    expected = [
        (doc["doc_id"], is_in_fold(doc["doc_id"], 5, 1), *model.scores(doc["text"]))
        for doc in documents
    ]
    assert [tuple(row) for row in scored_rows] == [
        pytest.approx(row) for row in expected
    ]
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
