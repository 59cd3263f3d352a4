"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

Implements Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (VLDB 2015). Sets in the same size band hash their shingles into the same number of segments. Two similar
sets differ in at most ``d`` shingles. If a set allocates ``d + 1`` probe steps to its segments, at most two each,
then by the pigeonhole principle any similar set has an identical subset in a one-step segment, or a subset
within one shingle in a two-step segment.

1. Identical texts are deduplicated into one node, so a group of exact duplicates costs the same as one document.
2. A set with more than ``d`` unique subsets can allocate all its steps to probes that return no candidates.
   This prunes most of a corpus using the subsets alone.
3. The remaining sets build an inverted index of their subsets and one-deletion neighbourhoods. Each set probes
   the shortest posting lists, which avoids segments that are empty or contain only boilerplate.
4. Candidates are verified against their actual words (:mod:`.crowds`), and the resulting links are grouped into
   connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.llm import crowds
from tailback.llm.arrays import is_run_start
from tailback.llm.runtime import Columns, map_chunks, materialise
from tailback.llm.shingle_sets import SetSegments, SimilarityConfig
from tailback.operators.joins import skew_join_aggregate

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)
BLOCK_SHINGLES = 1 << 18

_BLOCK_TEXTS = 768
# Identical texts are identified by a 128-bit key made of two 64-bit hashes.
_TEXT_KEY = ["text_hash", "text_check"]
_TEXT_HASH_EXPRS = [
    "xxhash64(text) AS text_hash",
    "xxhash64(octet_length(text), text) AS text_check",
]
_SIZE_BOUND_COLUMNS = ["n_shingles", "home_distance", "away_distance"]


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. Without it, near-duplicates already
    known to be connected are not compared. ``block_shingles`` controls task size and does not affect the result.

    Texts are not truncated, and a text that is null or has no words forms its own component. Duplicate rows link to
    each other, while rows that share only an id are treated as different documents. ``component_id`` is null only if
    all ids in the component are null. Other columns are ignored, and empty input produces empty output.
    """
    rows, texts = _run_similarity_join(docs, similarity, count_links, block_shingles)
    columns = ["doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id"]
    if count_links:
        columns.append("nvl(n_links, 0) AS n_links")
    return rows.join(texts.hint("merge"), _TEXT_KEY, "left").selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each connected component, preserving all columns.

    Texts without words have no links and are retained, but rows with the same id and text are deduplicated.
    """
    _, texts = _run_similarity_join(docs, similarity, False, BLOCK_SHINGLES)
    representatives = texts.where("is_first").selectExpr(
        *_TEXT_KEY, "nvl(string(first_id), '') AS id", "true AS keep"
    )
    rows = docs.selectExpr(
        "struct(*) AS row", *_TEXT_HASH_EXPRS, "nvl(string(bigint(doc_id)), '') AS id"
    )
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    join_keys = ["id", *_TEXT_KEY]
    flagged = rows.join(representatives.hint("merge"), join_keys, "left")
    keep_condition = r"keep OR nvl(row.text, '') NOT RLIKE r'[^\x20\x09-\x0D]'"
    return flagged.where(keep_condition).dropDuplicates(join_keys).select("row.*")


def _run_similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the text key and set size of each row, and the component of each distinct text that has words."""
    docs = docs.selectExpr("bigint(doc_id)", *_TEXT_HASH_EXPRS, "text")
    rows = materialise(_compute_size_bounds(docs, similarity))
    texts = crowds.assign_node_ids(
        _deduplicate_texts(rows, _count_unique_subsets(docs, similarity))
    )
    nodes = materialise(
        _build_text_nodes(texts.where("NOT settled"), docs, block_shingles)
    )

    candidates = crowds.build_candidate_groups(
        _build_probe_postings(nodes, similarity), nodes
    )
    if count_links:
        edges = materialise(crowds.count_links(candidates, nodes, similarity.links))
        link_counts = (
            edges.groupBy("name.node")
            .agg(F.sum("n_links").alias("n_links"))
            .hint("merge")
        )
        texts = texts.join(link_counts, "node", "left").withColumn(
            "n_links", F.expr("nvl(n_links, 0) + copies - 1")
        )
    else:
        edges = crowds.build_spanning_edges(candidates, nodes, similarity.links)
    return rows, crowds.label_components(texts.drop("n_shingles"), edges)


def _compute_size_bounds(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set size and maximum distance to a match in its own and the next size band (-1 if none)."""

    def compute_bounds(chunk: pa.RecordBatch) -> Columns:
        sizes = np.diff(similarity.hashed_sets(chunk["text"])[1])
        placements = similarity.placements(sizes)
        distances = np.full((2, len(sizes)), -1)
        distances[np.where(placements.at_home, 0, 1), placements.sets] = (
            placements.distances
        )
        return {name: chunk[name] for name in ("doc_id", *_TEXT_KEY)} | dict(
            zip(_SIZE_BOUND_COLUMNS, [sizes, *distances])
        )

    return map_chunks(
        docs,
        compute_bounds,
        ", ".join(
            f"{name} BIGINT" for name in ("doc_id", *_TEXT_KEY, *_SIZE_BOUND_COLUMNS)
        ),
    )


def _count_unique_subsets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the subsets unique to each ``text_hash``, in its own size band and in the next."""

    def extract_subset_keys(chunk: pa.RecordBatch) -> Columns:
        segments = SetSegments(chunk["text"], similarity)
        non_empty = segments.of_shingle[is_run_start(segments.of_shingle)]
        placement_idx = segments.placement[non_empty]
        return {
            "key": segments.keys[non_empty].view(np.int64),
            "text_hash": chunk["text_hash"].to_numpy()[segments.placed.sets][
                placement_idx
            ],
            "at_home": segments.placed.at_home[placement_idx],
        }

    keys = map_chunks(
        docs.select("text_hash", "text"),
        extract_subset_keys,
        "key BIGINT, text_hash BIGINT, at_home BOOLEAN",
    )
    key_stats = keys.groupBy("key").agg(
        F.min("text_hash").alias("text_hash"),
        F.max("text_hash").alias("other"),
        F.bool_or("at_home").alias("at_home"),
    )
    unique_by_text = key_stats.where("text_hash = other").groupBy("text_hash")
    return unique_by_text.agg(
        F.expr("count_if(at_home) AS own_at_home"),
        F.expr("count_if(NOT at_home) AS own_away"),
    )


def _deduplicate_texts(rows: DataFrame, unique_subset_counts: DataFrame) -> DataFrame:
    """Return each distinct text that has words, flagged as ``settled`` if its unique subsets rule out any match."""
    texts = rows.where("n_shingles > 0").groupBy(*_TEXT_KEY, *_SIZE_BOUND_COLUMNS)
    texts = texts.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    # If two texts collide on ``text_hash``, their subset counts are merged, so neither can be pruned.
    settled_expr = """
        (own_at_home > home_distance AND own_away > away_distance) IS TRUE
        AND count(*) OVER (PARTITION BY text_hash) = 1 AS settled"""
    with_counts = texts.join(unique_subset_counts.hint("merge"), "text_hash", "left")
    return with_counts.selectExpr(
        *_TEXT_KEY, "n_shingles", "first_id", "copies", settled_expr
    )


def _build_text_nodes(
    texts: DataFrame, docs: DataFrame, block_shingles: int
) -> DataFrame:
    """Convert ``texts`` to nodes for :mod:`.crowds`, using the text of each one's first row as the payload."""
    join_condition = [
        docs.doc_id.eqNullSafe(texts.first_id),
        *(docs[name] == texts[name] for name in _TEXT_KEY),
    ]
    load_expr = f"bigint(ceil({crowds.MAX_BLOCK_LOAD} * greatest(n_shingles / {block_shingles}, 1 / {_BLOCK_TEXTS}))) AS load"
    nodes = docs.join(texts.hint("merge"), join_condition).selectExpr(
        "node", "name", load_expr, "copies", "text AS payload"
    )
    return nodes.dropDuplicates(["node"])


def _build_probe_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build ``(bucket, node, probes)`` postings for the members of each posting list and the sets that probe it."""
    entries = _build_index_entries(nodes, similarity)
    list_sizes = entries.groupBy("key").agg(
        F.expr("count_if(NOT deleted) AS n_whole"), F.expr("count_if(deleted) AS n_cut")
    )
    hits = materialise(
        skew_join_aggregate(
            entries, list_sizes.where("n_whole > 0 AND n_whole + n_cut > 1"), "key"
        )
    )

    # Step 1 matches identical subsets. Step 2 also matches subsets with one shingle added or removed.
    # Its cost includes that of step 1, so it is always dropped first, even if its own posting list is empty.
    n_equal = "IF(deleted, 0, n_whole - 1)"
    n_near = "IF(deleted, n_whole, n_cut)"
    steps = hits.where("spare_steps >= 0").selectExpr(
        "node",
        "segment",
        "spare_steps",
        f"""stack(2, 1, xxhash64(key, false), {n_equal}, {n_equal},
                     2, xxhash64(key, NOT deleted), {n_near}, {n_equal} + {n_near}) AS (step, bucket, listed, cost)""",
    )
    selected_steps = _select_cheapest_steps(steps.where("cost > 0")).where("listed > 0")
    probes = materialise(selected_steps.selectExpr("bucket", "node", "true AS probes"))
    return probes.union(hits.selectExpr("xxhash64(key, deleted)", "node", "false"))


def _build_index_entries(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Emit an index ``key`` for each subset of a node and for each one-deletion variant, flagged as ``deleted``."""

    def build_entries(chunk: pa.RecordBatch) -> Columns:
        segments = SetSegments(chunk["payload"], similarity)
        placements = segments.placed
        full_segments = np.arange(len(segments.keys))
        segment_idx = np.append(full_segments, segments.of_shingle)
        placement_idx = segments.placement[segment_idx]
        # Each pair is found by its larger set, in that set's own band. Sets from another band are indexed but never probe.
        spare_steps = np.where(
            placements.at_home,
            2 * placements.n_segments - similarity.distance_down(segments.sizes) - 1,
            -1,
        )
        return {
            "key": np.append(
                segments.keys, segments.keys[segments.of_shingle] - segments.shingles
            ).view(np.int64),
            "node": chunk["node"].to_numpy()[placements.sets][placement_idx],
            "segment": segments.number[segment_idx],
            "deleted": np.arange(len(segment_idx)) >= len(full_segments),
            "spare_steps": spare_steps[placement_idx],
        }

    schema = "key BIGINT, node BIGINT, segment INT, deleted BOOLEAN, spare_steps INT"
    return map_chunks(
        nodes.select("node", "payload"), build_entries, schema, sized_by="payload"
    )


def _select_cheapest_steps(steps: DataFrame) -> DataFrame:
    """Drop the ``spare_steps`` most expensive steps of each set. A step has one row per posting list."""
    node_steps = steps.repartition("node")
    node_steps = node_steps.withColumn(
        "cost", F.sum("cost").over(Window.partitionBy("node", "segment", "step"))
    )
    by_cost_desc = Window.partitionBy("node").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    return node_steps.withColumn("place", F.dense_rank().over(by_cost_desc)).where(
        "place > spare_steps"
    )
