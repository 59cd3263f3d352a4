"""Cluster reports of the same incident from different commuters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.operators.components import connected_components
from tailback.session import checkpoint

LINK_SEGMENTS = 2
LINK_SECONDS = 60


def cluster_reports(
    incidents_df: DataFrame,
    max_segments: int = LINK_SEGMENTS,
    max_seconds: int = LINK_SECONDS,
) -> DataFrame:
    """Cluster each route's reports by transitively linking those within ``max_segments`` and ``max_seconds``.

    Reports are never compared pairwise. Those in the same segment and ``max_seconds`` time bucket are
    all linked, so they are aggregated into one grid cell. Links between cells are derived from their
    first and last timestamps, and each cell has only a few neighbours regardless of its report count.
    """
    cell_keys = ["route", "loc", "period"]
    reports_df = incidents_df.select("seq", "route", "loc", "ts").distinct()
    reports_df = checkpoint(
        reports_df.withColumn(
            "period", F.expr(f"floor(unix_seconds(ts) / {max_seconds:d})")
        )
    )
    cells_df = checkpoint(
        reports_df.groupBy(*cell_keys).agg(
            F.min("seq").alias("node"),
            F.count("*").alias("reports"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )

    offsets = [(loc_offset, 0) for loc_offset in range(1, max_segments + 1)]
    offsets += [
        (loc_offset, 1) for loc_offset in range(-max_segments, max_segments + 1)
    ]
    neighbours_sql = ", ".join(
        f"loc + {loc_offset}, period + {period_offset}"
        for loc_offset, period_offset in offsets
    )
    neighbours_df = cells_df.selectExpr(
        "route",
        f"stack({len(offsets)}, {neighbours_sql}) AS (loc, period)",
        "node AS a",
        "last_ts",
    )
    candidate_edges_df = neighbours_df.join(
        cells_df.selectExpr(*cell_keys, "node AS b", "first_ts"), cell_keys
    )
    components_df = connected_components(
        candidate_edges_df.where(
            f"unix_seconds(first_ts) - unix_seconds(last_ts) <= {max_seconds:d}"
        )
    )

    labelled_df = cells_df.join(components_df, "node", "left").withColumn(
        "cluster_id", F.coalesce("root", "node")
    )
    clusters_df = labelled_df.groupBy("cluster_id").agg(
        F.sum("reports").alias("cluster_size"), F.min("first_ts").alias("first_ts")
    )
    cell_clusters_df = labelled_df.select(*cell_keys, "cluster_id").join(
        clusters_df, "cluster_id"
    )
    return reports_df.join(cell_clusters_df, cell_keys).select(
        "seq", "route", "cluster_id", "cluster_size", "first_ts"
    )
