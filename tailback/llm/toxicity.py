"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

The trees use a few dense features (:mod:`.toxicity_features`), some of which come from lexicons fitted on
the same labels. Training features are computed out-of-fold, from lexicons fitted without the document,
because target leakage would otherwise make the trees overfit to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.boosting import CalibratedTrees
from tailback.llm.lexicon import Lexicon, fit_lexicons
from tailback.llm.runtime import (
    Columns,
    make_arrow_udf,
    map_chunks,
    materialise,
    with_struct_fields,
)
from tailback.llm.toxicity_features import FEATURE_NAMES, TokenizedTexts

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Holds at most ``lexicon.MAX_TERMS`` terms and a fixed number of small trees, so it is safe to broadcast."""

    lexicon: Lexicon
    classifier: CalibratedTrees


def train(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the full texts of up to ``max_examples`` rows of ``labels_df(doc_id, toxic)``, sampled by id hash.

    Labels with a null field or no matching document are ignored. Texts are deduplicated and count as toxic if
    any of their labels is toxic. A model trained with no toxic examples scores every document 0.
    """
    examples_df = materialise(
        _sample_training_examples(docs_df, labels_df, max_examples)
    )
    *out_of_fold_lexicons, full_lexicon = fit_lexicons(
        examples_df, lambda texts: TokenizedTexts(texts).terms
    )
    broadcast_lexicons = docs_df.sparkSession.sparkContext.broadcast(
        out_of_fold_lexicons
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        texts = TokenizedTexts(chunk["text"])
        folds = texts.terms.folds()
        features = np.stack(
            [texts.features(lexicon) for lexicon in broadcast_lexicons.value]
        )[folds, np.arange(len(folds))]
        return {"features": list(features), "marked": chunk["marked"], "fold": folds}

    features_df = map_chunks(
        examples_df,
        extract_features,
        "features ARRAY<DOUBLE>, marked BOOLEAN, fold INT",
    )
    # The limit bounds the sample even if many texts share an id, and sorting makes the fit deterministic.
    sample = (
        features_df.orderBy(F.xxhash64(*features_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    classifier = CalibratedTrees.fit(
        feature_matrix,
        sample["marked"].to_numpy().astype(float),
        sample["fold"].to_numpy(),
    )
    return ToxicityModel(full_lexicon, classifier)


def score(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the calibrated toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full ``text``, and null or empty text scores 0. All rows, including duplicates,
    are kept with their other columns; existing ``score`` and ``predicted`` columns are replaced. Empty input
    produces empty output. No shuffle is needed.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        probabilities = broadcast_model.value.classifier.probabilities(
            TokenizedTexts(texts).features(broadcast_model.value.lexicon)
        )
        probabilities *= pc.binary_length(texts).fill_null(0).to_numpy() > 0
        return {
            "score": probabilities,
            "predicted": (probabilities >= threshold).astype(np.int32),
        }

    predict_udf = make_arrow_udf(
        docs_df.sparkSession, predict_batch, "score DOUBLE, predicted INT"
    )
    return with_struct_fields(docs_df, predict_udf(F.make_valid_utf8("text")))


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labels and return their distinct texts, with ``marked`` indicating whether each is toxic."""
    labels_by_doc = labels_df.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels_df = (
        labels_by_doc.agg(F.expr("max(int(toxic)) > 0 AS marked"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy(F.make_valid_utf8("text").alias("text")).agg(
        F.max("marked").alias("marked")
    )
