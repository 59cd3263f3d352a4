"""Verify similarity join candidates without materialising the candidate pairs.

A candidate filter assigns similar items to shared *buckets*, usually many at once. Overlapping buckets are merged
into *candidate groups* (the ``crowd`` column), so each item is shuffled about once rather than once per bucket or
pair. A group too large for one task is split into blocks, and each task compares one *tile* of at most two blocks.
The task returns a spanning forest of the links it finds, so its output is linear in the tile size.

Items are passed as ``nodes(node, name, load, copies, payload)``, and a block's total load is about
``MAX_BLOCK_LOAD``. ``compare_fn`` takes a tile's payloads and returns their boolean adjacency matrix. An *edge*
points from a node's sort key (``name``) to the sort key of another node in its component (``root``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.llm.arrays import sizes_to_parent_indices, rank
from tailback.llm.runtime import Columns, map_groups, materialise
from tailback.operators.components import connected_components
from tailback.operators.joins import skew_join_aggregate

CompareFn = Callable[[pa.Array], np.ndarray]

# Loads are integers so that their sums, and therefore block assignments, are deterministic across task retries.
MAX_BLOCK_LOAD = 1 << 24
SORT_KEY_TYPE = "STRUCT<lacks_id: BOOLEAN, first_id: BIGINT, node: BIGINT>"

_MATRIX_CELLS = 1 << 22
_FOREST_SCHEMA = f"crowd BIGINT, blocks BIGINT, node BIGINT, load BIGINT, name {SORT_KEY_TYPE}, root {SORT_KEY_TYPE}, stray BOOLEAN"


def assign_node_ids(items: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and a sort key ``name`` (by ``first_id``, nulls last), then checkpoint the result."""
    nodes = items.withColumn("node", F.monotonically_increasing_id())
    return materialise(
        nodes.withColumn(
            "name",
            F.expr("struct(first_id IS NULL, first_id, node)").cast(SORT_KEY_TYPE),
        )
    )


def build_candidate_groups(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge ``postings(bucket, node, probes)`` into ``members(crowd, node, load, n_buckets, crowds)``.

    Nodes share a group if they share a bucket with at least one probing node. Each bucket is assigned to the
    smallest node id across its members' buckets. Labels propagate only one step, so random collisions cannot
    chain the whole corpus into one group. ``crowds`` lists all of a node's groups, at most one per bucket.
    """
    node_window = Window.partitionBy("node")
    has_candidates = F.expr("bool_or(probes) AND min(node) < max(node) AS is_meeting")
    bucket_hubs = (
        postings.groupBy("bucket")
        .agg(F.min("node").alias("hub"), has_candidates)
        .where("is_meeting")
    )
    hub_edges = (
        skew_join_aggregate(postings, bucket_hubs, "bucket")
        .repartition("node")
        .groupBy("hub", "node")
        .count()
    )
    hub_edges = materialise(
        hub_edges.withColumn("nearest", F.min("hub").over(node_window))
    )

    hub_groups = hub_edges.groupBy("hub").agg(F.min("nearest").alias("crowd"))
    members = _merge_join_nodes(
        skew_join_aggregate(hub_edges, hub_groups, "hub"), nodes, "load"
    ).groupBy("crowd", "node", "load")
    members = members.agg(F.sum("count").alias("n_buckets"))
    return materialise(
        members.withColumn("crowds", F.collect_list("crowd").over(node_window))
    )


def build_spanning_edges(
    members: DataFrame, nodes: DataFrame, compare_fn: CompareFn
) -> DataFrame:
    """Return edges with the same connected components as the full set of links within candidate groups.

    Each block is first compared together with its group's centre, the node in the most buckets. Two nodes
    already connected to the centre need no comparison, so only unconnected nodes (``stray``) are compared
    with other blocks. The cost for a group of near-duplicates is therefore linear in its size.
    """

    def build_tile_forest(tile: pa.Table) -> Columns:
        tile = tile.sort_by([("stray", "ascending"), ("name", "ascending")])
        roots = _find_component_roots(compare_fn(tile["payload"].combine_chunks()))
        return dict(zip(tile.column_names, tile.columns)) | {
            name: tile[name].take(roots) for name in ("root", "stray")
        }

    def build_forests(tiles: DataFrame) -> DataFrame:
        return materialise(
            map_groups(tiles, ["crowd", "tile"], build_tile_forest, _FOREST_SCHEMA)
        )

    group_stats = members.groupBy("crowd").agg(
        F.expr(f"least(ceil(sum(load) / {MAX_BLOCK_LOAD}), count(*) - 1) AS blocks"),
        F.expr("max(struct(n_buckets, node)).node AS centre"),
    )
    tile_expr = "explode(IF(node = centre, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))) AS tile"
    tiles = skew_join_aggregate(members, group_stats, "crowd")
    tiles = tiles.selectExpr(
        "crowd", "blocks", "node", "load", "node != centre AS stray", tile_expr
    )
    edges = build_forests(
        _merge_join_nodes(tiles, nodes, "name", "payload").withColumn(
            "root", F.col("name")
        )
    )

    multi_block_edges = edges.where("blocks > 1")
    if not multi_block_edges.where("stray").isEmpty():
        edges = edges.union(
            build_forests(
                _merge_join_nodes(_assign_tiles(multi_block_edges), nodes, "payload")
            )
        )
    return edges.select("name", "root")


def count_links(
    members: DataFrame, nodes: DataFrame, compare_fn: CompareFn
) -> DataFrame:
    """Return edges like :func:`build_spanning_edges`, with partial counts ``n_links`` that sum to each node's degree.

    Each link is weighted by the other node's ``copies`` and counted only in the first group the two nodes share.
    All pairs in a group must be compared, but this uses matrix products and does not emit a row per pair.
    """

    def count_tile_links(tile: pa.Table) -> Columns:
        tile = tile.sort_by("name")
        adjacency = compare_fn(tile["payload"].combine_chunks())
        roots, block_ids, (low_block, high_block) = (
            _find_component_roots(adjacency),
            tile["block"].to_numpy(),
            tile["tile"][0].as_py(),
        )
        earlier_groups = tile["earlier"].combine_chunks()
        adjacency &= (
            pairwise_intersection_sizes(
                sizes_to_parent_indices(earlier_groups.value_lengths()),
                earlier_groups.flatten().to_numpy(),
                len(tile),
            )
            == 0
        )
        adjacency &= (
            block_ids[:, None] != block_ids
            if low_block < high_block
            else ~np.eye(len(tile), dtype=bool)
        )
        n_links = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
        return {
            "name": tile["name"],
            "root": tile["name"].take(roots),
            "n_links": n_links,
        }

    earlier_groups_expr = "filter(crowds, other -> other < crowd) AS earlier"
    tiles = _assign_tiles(
        members.selectExpr(
            "crowd", "node", "load", earlier_groups_expr, "true AS stray"
        )
    )
    tiles_with_payloads = _merge_join_nodes(tiles, nodes, "name", "copies", "payload")
    return map_groups(
        tiles_with_payloads,
        ["crowd", "tile"],
        count_tile_links,
        f"name {SORT_KEY_TYPE}, root {SORT_KEY_TYPE}, n_links BIGINT",
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` (the component's smallest ``first_id``) and ``is_first`` (whether the node is its root)."""
    roots = connected_components(edges.selectExpr("name AS a", "root AS b")).select(
        "node.node", "root"
    )
    nodes_with_roots = nodes.join(roots.hint("merge"), "node", "left")
    return nodes_with_roots.selectExpr(
        *nodes.columns,
        "nvl(root, name).first_id AS component_id",
        "root IS NULL AS is_first",
    )


def pairwise_intersection_sizes(
    set_ids: np.ndarray, items: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for sets given as distinct (set id, item) pairs."""
    item_ids, _ = rank(items)
    is_shared_item = np.bincount(item_ids) > 1
    shared_mask = is_shared_item[item_ids]
    sizes = np.diag(
        np.bincount(set_ids[~shared_mask], minlength=n_sets).astype(np.int32)
    )
    rows = set_ids[shared_mask]
    columns = (np.cumsum(is_shared_item) - 1)[item_ids[shared_mask]]
    n_columns = int(is_shared_item.sum())
    chunk_width = max(_MATRIX_CELLS // n_sets, 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((n_sets, min(chunk_width, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes


def _merge_join_nodes(df: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Sort-merge join with ``nodes``, since Spark cannot estimate the size of Python output and might broadcast it."""
    return df.join(nodes.select("node", *columns).hint("merge"), "node")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to a ``block`` and to one ``tile`` per block pair that contains ``stray`` nodes.

    Blocks of ``stray`` nodes are numbered first.
    """
    block_counts = members.groupBy("crowd").agg(
        F.expr(
            f"least(ceil(sum(IF(stray, load, 0)) / {MAX_BLOCK_LOAD}), count_if(stray)) AS n_stray"
        ),
        F.expr(
            f"least(ceil(sum(IF(stray, 0, load)) / {MAX_BLOCK_LOAD}), count_if(NOT stray)) AS n_other"
        ),
    )
    block_expr = "IF(stray, pmod(xxhash64(node), n_stray), n_stray + pmod(xxhash64(node), n_other)) AS block"
    paired_block_expr = (
        "explode(sequence(0, n_stray + IF(stray, n_other, 0) - 1)) AS partner"
    )
    paired_df = skew_join_aggregate(
        members, block_counts.where("n_stray > 0"), "crowd"
    ).selectExpr("*", block_expr, paired_block_expr)
    return paired_df.selectExpr(
        *members.columns, "block", "array_sort(array(block, partner)) AS tile"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for source in range(len(adjacency)):
        frontier = [source] if roots[source] < 0 else []
        while len(frontier):
            roots[frontier] = source
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
