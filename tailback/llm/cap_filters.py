"""Near-duplicate embedding detection with spherical-cap filters.

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. The directions
are codewords of random product codes, so list decoding finds all matching filters among millions without
an exhaustive scan (Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving", SODA 2016). Vectors that share a filter are candidates for exact verification.

Code size scales with the largest label group, which keeps random collisions per vector roughly constant. Each
code is randomly rotated, so the collision probability of two vectors depends only on their angle. A Monte Carlo
simulation determines how many codes are needed to reach the target recall.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm import crowds
from tailback.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from tailback.llm.runtime import Columns, map_chunks, materialise
from tailback.operators.joins import skew_join_aggregate

MIN_COSINE = 0.93
TARGET_RECALL = 0.995
BLOCK_VECTORS = 512

_N_FACTORS = 3
_FILTERS_PER_CODE = 4
_CODEWORDS_PER_VECTOR = 256
_MIN_FACTOR_CODEWORDS = 32
_MIN_FACTOR_DIMENSIONS = 16
_SIMULATED_PAIRS = 2000
_DECODED_CELLS = 1 << 19
# Buckets up to this size are expanded into candidate pairs. Larger buckets are verified in tiles.
_MAX_SMALL_BUCKET_SIZE = 8
_VECTOR_KEY = ["vector_hash", "vector_check"]


class ProductCode:
    """The Cartesian product of a few small random codes, expressed in a random basis.

    Each codeword is a filter direction. The threshold is set so that a vector passes a few filters on average.
    """

    def __init__(self, dimensions: int, factor_words: int, seed: int):
        rng = np.random.default_rng([dimensions, factor_words, seed])
        factor_dims = max(math.ceil(dimensions / _N_FACTORS), _MIN_FACTOR_DIMENSIONS)
        basis = np.linalg.qr(
            rng.standard_normal((_N_FACTORS * factor_dims, dimensions))
        )[0]
        codewords = l2_normalize(
            rng.standard_normal((_N_FACTORS, factor_words, factor_dims))
        ) / math.sqrt(_N_FACTORS)
        # Project the codewords into the input space. A filter direction is the sum of one codeword per factor.
        self.factors = (
            codewords @ basis.reshape(_N_FACTORS, factor_dims, dimensions)
        ).astype(np.float32)
        self.threshold = _compute_cap_threshold(
            _FILTERS_PER_CODE / factor_words**_N_FACTORS, _N_FACTORS * factor_dims
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, codeword id) pairs whose inner product meets the threshold, for unit ``vectors``.

        A codeword prefix is pruned if it cannot reach the threshold even with the remaining factors' best scores.
        """
        scores = vectors.astype(np.float32) @ self.factors.transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.threshold
        rows = np.arange(len(vectors))
        codeword_ids = np.zeros(len(vectors), np.int64)
        remaining_slack = slack
        for factor_scores, factor_max in zip(scores, max_scores):
            candidate_rows, candidate_ids = np.nonzero(
                factor_scores >= (factor_max - slack)[:, None]
            )
            score_gap = (
                factor_max[candidate_rows]
                - factor_scores[candidate_rows, candidate_ids]
            )
            n_candidates = np.bincount(candidate_rows, minlength=len(vectors))
            prefix_idx = sizes_to_parent_indices(n_candidates[rows])
            candidate_idx = concat_ranges(
                sizes_to_offsets(n_candidates)[rows], n_candidates[rows]
            )
            is_feasible = remaining_slack[prefix_idx] >= score_gap[candidate_idx]
            prefix_idx = prefix_idx[is_feasible]
            candidate_idx = candidate_idx[is_feasible]
            rows = rows[prefix_idx]
            remaining_slack = remaining_slack[prefix_idx] - score_gap[candidate_idx]
            codeword_ids = (
                codeword_ids[prefix_idx] * scores.shape[2]
                + candidate_ids[candidate_idx]
            )
        return rows, codeword_ids


@lru_cache(maxsize=4)
def codes_for(
    dimensions: int, factor_words: int, min_cosine: float, recall: float
) -> list[ProductCode]:
    """Build enough codes that a fraction ``recall`` of simulated pairs at exactly ``min_cosine`` share a filter."""
    rng = np.random.default_rng(dimensions)
    anchors, noise = l2_normalize(
        rng.standard_normal((2, _SIMULATED_PAIRS, dimensions))
    )
    neighbours = anchors
    if dimensions > 1:
        orthogonal = l2_normalize(
            noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    codes = []
    for seed in count():
        codes.append(ProductCode(dimensions, factor_words, seed))
        match_keys = (
            codeword_ids * len(anchors) + rows
            for rows, codeword_ids in map(codes[-1].decode, (anchors, neighbours))
        )
        collided_rows = np.intersect1d(*match_keys) % len(anchors)
        anchors, neighbours = np.delete(anchors, collided_rows, axis=0), np.delete(
            neighbours, collided_rows, axis=0
        )
        if len(anchors) <= (1 - recall) * _SIMULATED_PAIRS:
            return codes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find connected components of near-duplicate rows in ``embeddings(vec_id, embedding, label)``.

    Two rows are linked if they have the same label and a cosine similarity of at least ``min_cosine``. Each
    input row yields ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest
    id in its component) and ``kept`` (whether that is its own id). Pairs below the threshold are never linked.
    A pair exactly at the threshold is found with probability ``recall``, and closer pairs with higher probability.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows link to each other, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < min_cosine < 1 or not 0 < recall < 1:
        raise ValueError("The cosine and the recall must lie between 0 and 1.")
    is_valid_expr = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    keyed_df = embeddings.selectExpr(
        "bigint(vec_id)",
        "embedding",
        "xxhash64(label, size(embedding)) AS space",
        "xxhash64(label, embedding) AS vector_hash",
        "xxhash64(size(embedding), embedding, label) AS vector_check",
        f"({is_valid_expr}) IS TRUE AS usable",
    )
    nodes = keyed_df.where("usable").groupBy(
        *_VECTOR_KEY, "space", F.col("embedding").alias("payload")
    )
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = crowds.assign_node_ids(
        nodes.withColumn(
            "load", F.lit(math.ceil(crowds.MAX_BLOCK_LOAD / block_vectors))
        )
    )

    postings = materialise(_build_filter_postings(nodes, min_cosine, recall))
    postings = materialise(
        skew_join_aggregate(
            postings, postings.groupBy("bucket").count().where("count > 1"), "bucket"
        )
    )
    large_bucket_postings = postings.where(
        f"count > {_MAX_SMALL_BUCKET_SIZE}"
    ).selectExpr("bucket", "node", "true AS probes")
    members = crowds.build_candidate_groups(large_bucket_postings, nodes)

    def compute_adjacency(payloads: pa.Array) -> np.ndarray:
        vectors = _to_normalized_matrix(payloads)
        return vectors @ vectors.T >= min_cosine

    small_bucket_edges = _verify_candidate_pairs(
        postings.where(f"count <= {_MAX_SMALL_BUCKET_SIZE}"), nodes, members, min_cosine
    )
    edges = materialise(
        crowds.count_links(members, nodes, compute_adjacency).union(small_bucket_edges)
    )
    link_counts = edges.groupBy("name.node").agg(F.sum("n_links").alias("n_links"))
    labelled_nodes = crowds.label_components(nodes.drop("payload"), edges).join(
        link_counts.hint("merge"), "node", "left"
    )
    joined_df = keyed_df.select("vec_id", "usable", *_VECTOR_KEY).join(
        labelled_nodes.hint("merge"), _VECTOR_KEY, "left"
    )
    return joined_df.selectExpr(
        "vec_id",
        "IF(usable, nvl(n_links, 0) + copies - 1, 0) AS n_links",
        "IF(usable, component_id, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def _build_filter_postings(
    nodes: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    """Build ``(bucket, node)`` postings, with one bucket per combination of filter, label and vector dimension."""
    max_group_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    factor_words = max(
        _MIN_FACTOR_CODEWORDS,
        math.ceil((_CODEWORDS_PER_VECTOR * max_group_size) ** (1 / _N_FACTORS)),
    )

    def assign_buckets(batch: pa.RecordBatch) -> Columns:
        buckets, node_ids = [], []
        for chunk in _split_by_dimension(
            batch, "payload", max(_DECODED_CELLS // factor_words, 1)
        ):
            vectors = _to_normalized_matrix(chunk["payload"])
            space_hashes = chunk["space"].to_numpy()
            for code_idx, code in enumerate(
                codes_for(vectors.shape[1], factor_words, min_cosine, recall)
            ):
                matched_rows, codeword_ids = code.decode(vectors)
                buckets.append(
                    mix64(codeword_ids + code_idx * factor_words**_N_FACTORS).view(
                        np.int64
                    )
                    ^ space_hashes[matched_rows]
                )
                node_ids.append(chunk["node"].to_numpy()[matched_rows])
        return {"bucket": np.concatenate(buckets), "node": np.concatenate(node_ids)}

    return map_chunks(
        nodes.select("node", "space", "payload"),
        assign_buckets,
        "bucket BIGINT, node BIGINT",
        sized_by=None,
    )


def _verify_candidate_pairs(
    postings: DataFrame, nodes: DataFrame, members: DataFrame, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs from small buckets and return edges in both directions, with their ``n_links``.

    Pairs that share a candidate group are skipped because they are already counted there.
    """
    left_df, right_df = (
        postings.selectExpr("bucket", f"node AS {side}") for side in "ab"
    )
    pairs = (
        left_df.join(right_df.hint("merge"), "bucket")
        .where("a < b")
        .select("a", "b")
        .repartition("a")
        .distinct()
    )
    memberships = members.where("crowd = array_min(crowds)").select("node", "crowds")
    nodes = nodes.join(memberships.hint("merge"), "node", "left")
    for side in "ab":
        columns = (
            f"{name} AS {name}_{side}"
            for name in ("name", "payload", "copies", "crowds")
        )
        pairs = pairs.join(
            nodes.selectExpr(f"node AS {side}", *columns).hint("merge"), side
        )

    def filter_similar_pairs(batch: pa.RecordBatch) -> Columns:
        matches = [
            chunk.filter(
                (
                    _to_normalized_matrix(chunk["payload_a"])
                    * _to_normalized_matrix(chunk["payload_b"])
                ).sum(axis=1)
                >= min_cosine
            )
            for chunk in _split_by_dimension(batch, "payload_a", len(batch))
        ]
        return pa.concat_batches(matches)

    pairs = pairs.where("arrays_overlap(crowds_a, crowds_b) IS NOT TRUE").drop(
        "crowds_a", "crowds_b"
    )
    schema = f"name_a {crowds.SORT_KEY_TYPE}, name_b {crowds.SORT_KEY_TYPE}, copies_a BIGINT, copies_b BIGINT"
    links = map_chunks(pairs, filter_similar_pairs, schema, sized_by=None)
    return links.selectExpr(
        "stack(2, name_a, name_b, copies_b, name_b, name_a, copies_a) AS (name, root, n_links)"
    )


def _split_by_dimension(
    batch: pa.RecordBatch, column: str, max_rows: int
) -> list[pa.RecordBatch]:
    """Split a batch into chunks of at most ``max_rows`` rows, each with a single vector dimension."""
    lengths = batch[column].value_lengths().to_numpy()
    groups = (batch.filter(lengths == length) for length in np.unique(lengths))
    return [
        group[start : start + max_rows]
        for group in groups
        for start in range(0, len(group), max_rows)
    ]


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    return l2_normalize(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _compute_cap_threshold(area_fraction: float, dimensions: int) -> float:
    """Return the inner product threshold whose spherical cap covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, 0, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[
            np.searchsorted(cumulative_area, 2 * area_fraction * cumulative_area[-1])
        ]
    )
