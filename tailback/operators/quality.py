"""Data quality checks of the archived feeds against the road network and broker arrival times."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import (
    BATCH_SECONDS,
    HOUR,
    LATENESS_SECONDS,
    floor_timestamp,
)
from tailback.operators.events import is_complete
from tailback.operators.joins import range_join
from tailback.session import checkpoint

_MICROS_PER_SECOND = 1_000_000


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the archive tables on their common columns, adding ``source_table`` and a ``complete`` flag."""
    common_cols = ("seq", "route", "loc", "ts", "arrived_at")
    feed_dfs = [
        df.select(
            F.lit(name).alias("source_table"),
            *common_cols,
            is_complete(df).alias("complete"),
        )
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


def off_road(df: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Return distinct rows whose route is unknown or does not cover their ``loc``, with the route that does."""
    joined_df = df.where("route IS NOT NULL AND loc IS NOT NULL").join(
        roads_df, "route", "left"
    )
    invalid_df = joined_df.where(
        "loc_start IS NULL OR loc < loc_start OR loc >= loc_end"
    ).selectExpr(
        "source_table",
        "seq",
        "route",
        "loc",
        "IF(loc_start IS NULL, 'unknown_route', 'off_road') AS reason",
    )
    invalid_df = checkpoint(invalid_df.distinct())
    matching_roads_df = range_join(
        invalid_df.select("loc").distinct(), roads_df, "loc", "loc_start", "loc_end"
    )
    owner_routes_df = matching_roads_df.groupBy("loc").agg(
        F.min("route").alias("owner_route")
    )
    return invalid_df.join(owner_routes_df, "loc", "left").select(
        *invalid_df.columns, "owner_route"
    )


def compute_hourly_quality_metrics(
    df: DataFrame, interval: int = BATCH_SECONDS, lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Count total, incomplete, replayed, late and future-dated rows per feed and arrival hour."""
    lag_df = df.select(
        "source_table",
        "seq",
        "complete",
        floor_timestamp("arrived_at", HOUR).alias("hour_start"),
        F.expr("unix_micros(arrived_at) - unix_micros(ts) AS lag"),
        (
            floor_timestamp("ts", interval) != floor_timestamp("arrived_at", interval)
        ).alias("in_other_batch"),
    )
    metric_conditions = {
        "row_count": "true",
        "incomplete": "NOT complete",
        "late": f"lag > {lateness * _MICROS_PER_SECOND:d}",
        "future_dated": "lag < 0",
        "other_batch": "in_other_batch",
    }
    # Count distinct seq values with 64-bit bitmaps, which shuffles one row per bitmap instead of per seq.
    bitmaps_df = lag_df.groupBy(
        "source_table", "hour_start", F.expr("shiftright(seq, 6) AS word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(seq & 63))) AS seen"),
        F.max("lag").alias("lag"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in metric_conditions.items()
        ],
    )
    sum_exprs = [F.sum(name).alias(name) for name in metric_conditions]
    return bitmaps_df.groupBy("source_table", "hour_start").agg(
        *sum_exprs[:2],
        F.expr("sum(row_count - bit_count(seen)) AS replayed"),
        *sum_exprs[2:],
        F.expr(
            f"max(lag - pmod(lag, {_MICROS_PER_SECOND})) DIV {_MICROS_PER_SECOND} AS max_lag_seconds"
        ),
    )
