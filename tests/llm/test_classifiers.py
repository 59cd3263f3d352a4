"""Tests for the toxicity and language ID classifiers, evaluated on held-out documents. The insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailback.llm import language_id, queries, toxicity
from tailback.llm.boosting import CalibratedTrees, fit_isotonic_regression
from tailback.llm.lexicon import Lexicon
from tailback.llm.toxicity_features import FEATURE_NAMES, TokenizedTexts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_in_fold,
    make_random_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
ALPHABETS = {"aa": "aeklmnt", "bb": "ouprstvz", "cc": "абвгдео"}


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_regression(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [1, 1, 2, 4, 5, 5],
        pytest.approx([0, 0, 1 / 3, 1 / 3, 1, 1]),
    )


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.random((2, 4000, 3))

    def true_probability(features):
        return np.where((features[:, 0] > 0.3) != (features[:, 1] > 0.6), 0.85, 0.1)

    model = CalibratedTrees.fit(
        x_train,
        (rng.random(4000) < true_probability(x_train)).astype(float),
        np.arange(4000) % 3,
    )
    assert np.abs(model.probabilities(x_test) - true_probability(x_test)).mean() < 0.05


def test_features_measure_insults_second_person_proximity_and_style():
    empty_lexicon = Lexicon(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    texts = pa.array(
        ["YOU st*pid id1ot!!!", "the idiot left and then you came", "sooo calm"]
    )
    aggressive, indirect, neutral = (
        dict(zip(FEATURE_NAMES, row))
        for row in TokenizedTexts(texts).features(empty_lexicon)
    )
    assert [
        features["insult_hits"] for features in (aggressive, indirect, neutral)
    ] == [2, 1, 0]
    assert [
        features["second_person_proximity"]
        for features in (aggressive, indirect, neutral)
    ] == [1, 1 / 4, 0]
    assert all(
        aggressive[name] > 0 == neutral[name]
        for name in ("capital_rate", "punctuation_rate", "obfuscation_rate")
    )
    assert neutral["stretch_rate"] > 0


def test_toxicity_model_trains_on_dirty_labels_and_scores_edge_case_rows(spark):
    def make_text(seed):
        return f"{make_random_text(seed, 30)} {'you gronkhead' if seed % 5 == 0 else 'you neighbour'} {make_random_text(-seed - 1, 30)}"

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (1, None), (None, 1), (9999, 1), (300, 0)]
    docs_df = make_documents_df(
        spark, with_edge_case_rows(map(make_text, range(300))), "toxic", "marked"
    )
    model = toxicity.train(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    rows = with_edge_case_rows(
        [
            make_text(1000),
            make_text(1001),
            f"{make_random_text('long', 100_000)} you gronkhead",
        ]
    )
    scored_df = toxicity.score(make_documents_df(spark, rows, "Score", "old"), model)
    assert scored_df.columns == ["doc_id", "text", "old", "score", "predicted"]
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int("gronk" in (text or ""))) for doc_id, text in rows],
    )
    assert_rows_equal(
        scored_df.where("nvl(text, '') = ''").select("score"), [(0.0,)] * 2
    )


def test_toxicity_model_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents_df(spark, [(1, "you idiot")])
    model = toxicity.train(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert_rows_equal(toxicity.score(docs_df, model), [(1, "you idiot", 0.0, 0)])


def test_toxicity_scores_query_meets_f1_target_on_held_out_labels(
    spark, sample, sample_rows, documents
):
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample).collect()
    }
    assert len(scores_by_id) == len(documents)
    assert all(
        row.held_out == is_in_fold(row.doc_id, 4, 2) for row in scores_by_id.values()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores_by_id.values())
    held_out_labels = [
        label
        for label in sample_rows("labels")
        if scores_by_id[label["doc_id"]].held_out
    ]
    toxic_ids = {label["doc_id"] for label in held_out_labels if label["toxic"]}
    flagged_ids = {
        label["doc_id"]
        for label in held_out_labels
        if scores_by_id[label["doc_id"]].predicted
    }
    assert (
        2 * len(toxic_ids & flagged_ids)
        >= 0.8 * (len(toxic_ids) + len(flagged_ids))
        > 0
    )


def test_language_id_classifies_known_languages_and_rejects_unknown_text(spark):
    rows = [
        (n, make_random_text(n, 20 + n % 50, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(90)
    ]
    rows += [(None, text, "aa") for text in EDGE_CASE_TEXTS[:3]] + [
        (1, "no language", None),
        (2, "123", "zz"),
    ]
    model = language_id.train(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"),
        max_examples=60,
    )
    assert set(model.languages) == set(ALPHABETS) and len(model.languages) > len(
        ALPHABETS
    )

    known_texts = {
        make_random_text("new", n_words, alphabet): lang
        for lang, alphabet in ALPHABETS.items()
        for n_words in (60, 50_000)
    }
    unknown_text = make_random_text("foreign", 60, "αβγδεζη")
    predictions = language_id.predict(
        make_documents_df(
            spark, with_edge_case_rows([*known_texts, unknown_text]), "lang_pred", "new"
        ),
        model,
    ).collect()
    assert len(predictions) == len(
        with_edge_case_rows([*known_texts, unknown_text])
    ) and all(0 <= row.score <= 1 for row in predictions)
    predictions_by_text = {
        row.text: (row.lang_pred, row.rejected) for row in predictions
    }
    assert all(
        predictions_by_text[text] == (lang, False) for text, lang in known_texts.items()
    )
    assert predictions_by_text[unknown_text] in [(lang, True) for lang in ALPHABETS]
    assert {predictions_by_text[text] for text in (None, "", "12 345 !!!")} == {
        ("und", True)
    }


def test_language_id_without_labels_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    predictions_df = language_id.predict(
        docs_df, language_id.train(docs_df.withColumn("lang", F.lit(None)))
    )
    assert_rows_equal(predictions_df, [(1, "some words", "und", 0.0, True)])


def test_document_languages_query_is_accurate_on_held_out_documents(
    spark, sample, documents
):
    predictions = queries.document_languages(spark, sample).orderBy("doc_id").collect()
    assert [row.held_out for row in predictions] == [
        is_in_fold(doc["doc_id"], 4, 2) for doc in documents
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(predictions, documents)
                if row.held_out
            ]
        )
        >= 0.9
    )
