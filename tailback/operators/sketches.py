"""Approximate commuter counts using fixed-size sketches, which avoids shuffling user ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKETCH_MERGE_PARTITIONS = 256


def estimate_distinct_commuters(pings_df: DataFrame, precision: int = 13) -> DataFrame:
    """Count pings and estimate distinct commuters per route and day, per route, per day and overall.

    A single pass builds a HyperLogLog sketch per route and day; coarser groups union those sketches.
    The standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    # Hash the ids first: the sketch ignores empty strings, which are valid user ids.
    daily_df = pings_df.groupBy("route", F.to_date("ts").alias("idate")).agg(
        F.count("*").alias("pings"),
        F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("users"),
    )
    cube_df = daily_df.cube("route", "idate").agg(
        F.expr(
            "array('route_day', 'route', 'day', 'all')[int(grouping_id())] AS scope"
        ),
        F.sum("pings").alias("ping_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("estimate"),
    )
    return cube_df.selectExpr(
        "scope",
        "route",
        "idate",
        "ping_count",
        "least(estimate, ping_count) AS commuters",
    )


def find_heavy_hitters(pings_df: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every user id with at least ``share`` of all pings, and none with less than half of that.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of all pings. It is
    sized to keep the error under a quarter of ``share``, and the threshold is three quarters of
    ``share``. Per-task sketches are first merged in a few hundred buckets to keep the final merge small.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {share}.")
    num_counters = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    buckets = (
        pings_df.where("user_id IS NOT NULL")
        .select("user_id", merge_bucket.alias("merger"))
        .groupBy("merger")
    )
    buckets = buckets.agg(
        F.count("*").alias("pings"),
        F.expr(f"approx_top_k_accumulate(user_id, {num_counters}) AS sketch"),
    )
    # Group by a constant so that empty input produces no rows rather than an empty sketch.
    merged_df = buckets.groupBy(F.lit("all")).agg(
        F.sum("pings").alias("total_pings"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    estimates_sql = f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (user_id, ping_estimate)"
    candidates_df = merged_df.selectExpr(estimates_sql, "total_pings")
    return candidates_df.where(
        F.col("ping_estimate") >= 0.75 * share * F.col("total_pings")
    )
