"""Tests for embedding near-duplicate detection, checked against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailback.llm import queries
from tailback.llm.cap_filters import (
    MIN_COSINE,
    ProductCode,
    find_embedding_components,
    l2_normalize,
)
from tests.llm.brute_force import find_connected_components, find_cosine_pairs
from tests.support import assert_rows_equal

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def expected_rows(rows):
    ids, vectors, labels = zip(*rows)
    components = find_connected_components(
        ids, find_cosine_pairs(vectors, labels, MIN_COSINE)
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in zip(ids, components)
    ]


def make_pairs_with_cosine(cosine, n_pairs, rng):
    base, other = l2_normalize(rng.standard_normal((2, n_pairs, 64)))
    orthogonal = l2_normalize(other - (other * base).sum(axis=1, keepdims=True) * base)
    return (
        np.stack([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal], axis=1)
        .reshape(-1, 64)
        .tolist()
    )


def test_list_decoding_finds_all_codewords_above_threshold():
    code = ProductCode(64, 32, seed=0)
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((50, 64)))
    first, second, third = code.factors
    dot_products = (
        vectors
        @ (first[:, None, None] + second[None, :, None] + third[None, None, :])
        .reshape(-1, 64)
        .T
    )
    decoded = set(zip(*code.decode(vectors)))
    required, allowed = (
        set(zip(*np.nonzero(dot_products >= code.threshold + margin)))
        for margin in (1e-5, -1e-5)
    )
    assert required and required <= decoded <= allowed


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    vectors = make_pairs_with_cosine(
        MIN_COSINE + 1e-4, 500, rng
    ) + make_pairs_with_cosine(MIN_COSINE - 1e-4, 500, rng)
    components_df = find_embedding_components(
        spark.createDataFrame([(*row, 0) for row in enumerate(vectors)], SCHEMA)
    )
    linked_ids = [row.vec_id for row in components_df.where("n_links > 0").collect()]
    assert len(linked_ids) >= 980 and max(linked_ids) < 1000


@pytest.mark.parametrize("block_vectors", [16, 512])
def test_link_counts_are_exact_for_dense_clusters_duplicates_and_invalid_vectors(
    spark, block_vectors
):
    rng = np.random.default_rng(2)
    centroid, base = rng.standard_normal((2, 64))
    cluster = (
        centroid + rng.uniform(0.05, 0.2, (90, 1)) * rng.standard_normal((90, 64))
    ).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        *([bad_value, *base[1:].tolist()] for bad_value in (None, math.nan, math.inf)),
    ]
    vectors = [
        *cluster,
        *make_pairs_with_cosine(0.99, 20, rng),
        *[cluster[0]] * 30,
        *invalid_vectors,
        *invalid_vectors,
    ]
    vectors += [[1.0, 2.0], [2.0, 4.1], [3e38] * 3, [1e-40] * 3]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    rows += [
        rows[1],
        (None, cluster[2], 0),
        (900, cluster[0], 1),
        (901, cluster[0], None),
        (902, cluster[0], None),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("junk") for name in ("node", "kept")}
    )
    assert_rows_equal(
        find_embedding_components(embeddings_df, block_vectors=block_vectors),
        expected_rows(rows),
    )


def test_embedding_duplicates_query_matches_brute_force(spark, sample, sample_rows):
    expected = expected_rows(
        [
            (row["vec_id"], row["embedding"], row["label"])
            for row in sample_rows("embeddings")
        ]
    )
    assert_rows_equal(queries.embedding_duplicates(spark, sample), expected)
