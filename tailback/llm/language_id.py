"""Language identification using a nearest-centroid classifier over TF-IDF vectors.

Each text is represented by hashed byte n-gram counts, weighted by inverse document frequency and L2-normalised.
Counts use square-root scaling, which unlike log scaling is invariant to text length after normalisation.
Spherical k-means fits several centroids per language, so short texts, lists and prose can form separate
clusters. A text that is unusually far from its nearest centroid is flagged as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.llm.arrays import flatten_bytes
from tailback.llm.runtime import (
    Columns,
    make_arrow_udf,
    map_groups,
    map_partitions,
    with_struct_fields,
)

UNDETERMINED_LANGUAGE = "und"
CENTROIDS_PER_LANGUAGE = 6
MAX_EXAMPLES = 1000
MAX_LANGUAGES = 256
REJECTION_RATE = 0.01

_BUCKET_BITS = 13
_N_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZES = (1, 2, 3, 4)
_BLOCK_TEXTS = 64
_KMEANS_ITERATIONS = 12
# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Maps every non-letter ASCII byte to a space.
_LETTERS_ONLY_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and unit-norm centroids, each with a language and a minimum cosine similarity (``floors``)."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def train(
    docs: DataFrame,
    n_centroids: int = CENTROIDS_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModel:
    """Train a model on ``docs(text, lang)``, ignoring rows with a null language or no letters.

    Document frequencies use all remaining rows. Centroids are fitted on at most ``max_examples`` distinct,
    untruncated texts per language, sampled by hash. The rejection threshold is the ``rejection_rate`` quantile of
    their scores. The model is broadcast, so more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    labelled = docs.selectExpr("string(lang)", "make_valid_utf8(text) AS text")
    labelled = labelled.where(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    languages = labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("size")
    )
    language_sizes = languages.limit(MAX_LANGUAGES + 1).toArrow()
    if len(language_sizes) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    idf = _compute_idf(labelled.select("text"))

    # Pre-sample by hash to avoid shuffling most texts, then enforce the exact limit with a window.
    sampled = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(language_sizes)), "lang"
    )
    sampled = sampled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5).where(
        f"draw * size <= {1.5 * max_examples}"
    )
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    examples = (
        sampled.distinct()
        .withColumn("place", sample_rank)
        .where(F.col("place") <= max_examples)
    )

    def fit_centroids(group: pa.Table) -> Columns:
        vectors = np.concatenate(
            list(
                _compute_tfidf_vectors(
                    group.sort_by("place")["text"].combine_chunks(), idf
                )
            )
        )
        centroids = _spherical_k_means(vectors, n_centroids)
        threshold = np.quantile((vectors @ centroids.T).max(axis=1), rejection_rate)
        return {
            "lang": group["lang"][: len(centroids)],
            "centre": list(centroids),
            "floor": [threshold] * len(centroids),
        }

    schema = "lang STRING, centre ARRAY<FLOAT>, floor FLOAT"
    fitted = (
        map_groups(examples, ["lang"], fit_centroids, schema).toArrow().sort_by("lang")
    )
    centroids = pc.list_flatten(fitted["centre"]).to_numpy().reshape(-1, _N_BUCKETS)
    return LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), fitted["floor"].to_numpy()
    )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity of the full ``text`` to its nearest centroid) and ``rejected``.

    Rejected texts are still assigned their nearest language, and ties are broken alphabetically. A text that is
    null or has no letters is rejected as ``und`` with score 0, as is every text if the model has no languages.
    All rows, including duplicates, and all other columns are preserved; existing columns with the three output
    names are overwritten. Empty input produces empty output. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array, has_letter: pa.Array) -> Columns:
        local_model = broadcast_model.value
        cosines = np.concatenate(
            [
                vectors @ local_model.centroids.T
                for vectors in _compute_tfidf_vectors(texts, local_model.idf)
            ]
        )
        # Append a sentinel column for ``und``, selected only if the text has no letters or there are no centroids.
        cosines = np.column_stack(
            [cosines, np.where(has_letter.fill_null(False), -1, 2)]
        )
        nearest = cosines.argmax(axis=1)
        is_known = cosines.argmax(axis=1) < len(local_model.languages)
        scores = np.where(is_known, np.minimum(cosines.max(axis=1), 1), 0)
        return {
            "lang_pred": pa.array([*local_model.languages, UNDETERMINED_LANGUAGE]).take(
                nearest
            ),
            "score": scores,
            "rejected": scores < np.append(local_model.floors, 1)[nearest] - 1e-6,
        }

    classify_udf = make_arrow_udf(
        docs.sparkSession, classify, "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    )
    return with_struct_fields(
        docs, classify_udf(F.make_valid_utf8("text"), F.col("text").rlike(r"\p{L}"))
    )


def _count_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a (text, bucket) n-gram count matrix per block of texts, skipping positions that end in two spaces."""
    for start in range(0, len(texts), _BLOCK_TEXTS):
        lowercased = pc.utf8_lower(texts[start : start + _BLOCK_TEXTS].fill_null(""))
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                " " * (max(_NGRAM_SIZES) - 1), lowercased, " ", ""
            )
        )
        data = _LETTERS_ONLY_TABLE[data]
        # Each value is a little-endian 4-byte sliding window. The padding stops n-grams from crossing text boundaries.
        windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
        row_offsets = np.repeat(
            np.arange(len(lowercased), dtype=np.uint32) << _BUCKET_BITS,
            np.diff(offsets),
        )[3:]
        row_offsets[windows >> 16 == 0x2020] = len(lowercased) << _BUCKET_BITS
        counts = np.zeros(len(lowercased) + 1 << _BUCKET_BITS, np.float32)
        for size in _NGRAM_SIZES:
            ngrams = windows >> 8 * (4 - size)
            np.add.at(
                counts,
                row_offsets
                | (ngrams ^ ngrams >> 15) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS,
                np.float32(1),
            )
        yield counts.reshape(-1, _N_BUCKETS)[:-1]


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[np.ndarray]:
    return (_l2_normalize(np.sqrt(counts) * idf) for counts in _count_ngrams(texts))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_documents(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra last bucket holds the total document count.
        doc_freqs = np.zeros(_N_BUCKETS + 1, np.int64)
        for counts in (
            counts for batch in partition for counts in _count_ngrams(batch["text"])
        ):
            doc_freqs += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield {
            "bucket": np.flatnonzero(doc_freqs),
            "documents": doc_freqs[doc_freqs > 0],
        }

    totals = (
        map_partitions(texts, count_documents, "bucket INT, documents BIGINT")
        .groupBy("bucket")
        .sum("documents")
        .toArrow()
    )
    doc_freqs = np.zeros(_N_BUCKETS + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1)) + 0.25).astype(
        np.float32
    )


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids. Very small clusters are dropped, as their texts are often mislabelled."""
    k = max(min(k, len(vectors) // 20), 1)
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        membership = assignments == np.arange(k)[:, None]
        centroids = _l2_normalize(
            membership[membership.sum(axis=1) >= len(vectors) / (4 * k)].astype(
                np.float32
            )
            @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids
