"""Join helpers that scale when either side is too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from tailback.functions.barrier import evaluate_once

BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = (NumericType, TimestampType, BooleanType)
_FIELD_BYTES = 8


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a checkpointed DataFrame is small enough to broadcast, based on its row count.

    The row count bounds the size only if every column is fixed-width. Returns False for any other
    schema, or if the session has disabled automatic broadcast joins.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    if not all(isinstance(field.dataType, _FIXED_WIDTH) for field in df.schema):
        return False
    return df.count() * _FIELD_BYTES * (len(df.columns) + 1) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small enough, to avoid shuffling the other side; otherwise let Spark plan the join."""
    return F.broadcast(df) if can_broadcast(df) else df


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on ``key`` so that Spark can split a skewed key across tasks.

    Skew join optimization applies only if both sides come directly from a shuffle. The aggregate is already
    partitioned by its key, so its partitioning is hidden from the planner to force a reshuffle of its one row per key.
    """
    return df.join(agg_df.select(evaluate_once("*")).hint("merge"), key, how)


def range_join(
    points: DataFrame, ranges: DataFrame, point: str, start: str, end: str
) -> DataFrame:
    """Join integer points to the half-open ranges that contain them, using a binned equi-join.

    Each range's bin size is the smallest power of two greater than its length, so it overlaps at most
    two bins. Each point probes one bin per bin size in use: at most 64, and usually one or two.
    """
    ranges = ranges.where(f"{start} < {end}").selectExpr(
        "*", f"least(63, length(bin(try_subtract({end}, {start})))) AS _grid"
    )
    bin_exponents = [row[0] for row in ranges.select("_grid").distinct().collect()] or [
        0
    ]
    bins_expr = f"sequence(shiftright({start}, _grid), shiftright({end} - 1, _grid))"
    binned_ranges = ranges.selectExpr("*", f"explode({bins_expr}) AS _cell")
    binned_points = points.withColumn(
        "_grid", F.explode(F.lit(bin_exponents))
    ).selectExpr("*", f"shiftright({point}, _grid) AS _cell")
    matches = binned_points.join(binned_ranges, ["_grid", "_cell"]).where(
        f"{point} >= {start} AND {point} < {end}"
    )
    return matches.drop("_grid", "_cell")
