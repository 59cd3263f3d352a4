"""Derive commuter movement from pings: consecutive positions, moves along a route, and trips.

A single shared device can heavily skew the data, so no window here spans a user's full ping history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    seconds_between,
    add_seconds,
    time_slice,
)
from tailback.session import checkpoint

MOVE_SECONDS = 60
MOVE_SEGMENTS = 5
TRIP_GAP_SECONDS = 5 * MINUTE


def get_positions_with_next(pings_df: DataFrame, lookahead_seconds: int) -> DataFrame:
    """Return each user's last position per second, with ``next_ts``, ``next_route`` and ``next_loc``.

    The next ping is always found if it is within ``lookahead_seconds``; beyond that it may be null.
    Each of a user's time slices overlaps the next by ``lookahead_seconds`` and has at most one row
    per second.
    """
    per_second_df = pings_df.groupBy("user_id", "ts").agg(
        *[F.max_by(name, "seq").alias(name) for name in ("route", "loc")],
        *[F.min_by(name, "seq").alias(f"first_{name}") for name in ("route", "loc")],
    )
    slice_seconds = max(HOUR, lookahead_seconds)
    per_second_df = per_second_df.withColumns(
        {
            "own_slice": floor_timestamp("ts", slice_seconds),
            "reach": add_seconds("ts", -lookahead_seconds),
        }
    )
    slices = F.array_distinct(
        F.array("own_slice", floor_timestamp("reach", slice_seconds))
    )
    slice_window = Window.partitionBy("slice", "user_id").orderBy("ts")
    lead_cols = {"next_ts": "ts", "next_route": "first_route", "next_loc": "first_loc"}
    with_next_df = per_second_df.withColumn("slice", F.explode(slices)).withColumns(
        {
            name: F.lead(source_col).over(slice_window)
            for name, source_col in lead_cols.items()
        }
    )
    return with_next_df.where("slice = own_slice").select(
        "user_id", "ts", "route", "loc", *lead_cols
    )


def moves(pings_df: DataFrame) -> DataFrame:
    """Return pairs of a user's consecutive pings on one route that are within the time and distance limits.

    Each move has the location and time of its first ping, and the ``seconds`` and ``segments`` to its second.
    """
    pairs_df = get_positions_with_next(pings_df, MOVE_SECONDS).where(
        "next_route = route"
    )
    pairs_df = pairs_df.withColumns(
        {
            "seconds": seconds_between("ts", "next_ts"),
            "segments": F.expr("next_loc - loc"),
        }
    )
    moves_df = pairs_df.where(
        f"seconds BETWEEN 1 AND {MOVE_SECONDS} AND segments BETWEEN 0 AND {MOVE_SEGMENTS}"
    )
    return moves_df.select("user_id", "ts", "route", "loc", "seconds", "segments")


def sessionize_trips(
    pings_df: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's pings into trips, splitting on a route change or a gap over ``gap_seconds``.

    Pings are first grouped into legs within short time slices. One summary row per slice then
    determines which legs continue the previous trip, and the offset for trip numbering.
    """
    legs_df = checkpoint(_build_trip_legs(pings_df, gap_seconds))
    slices_df = legs_df.groupBy("user_id", "slice").agg(
        F.max("leg").alias("legs"),
        F.min_by("route", "leg").alias("first_route"),
        F.max_by("route", "leg").alias("last_route"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    slices_df = slices_df.withColumns(
        {
            "route_before": F.lag("last_route").over(user_window),
            "ts_before": F.lag("ended_at").over(user_window),
        }
    )
    slices_df = slices_df.selectExpr(
        "*",
        f"legs - int({_same_trip_sql('first_route', 'started_at', gap_seconds)}) AS new_trips",
    )
    offset = F.sum("new_trips").over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("legs")
    numbered_df = legs_df.join(
        slices_df.select("user_id", "slice", offset.alias("offset")),
        ["user_id", "slice"],
    )
    return numbered_df.groupBy(
        "user_id", F.expr("offset + leg AS trip_num"), "route"
    ).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min_by("first_loc", "slice").alias("first_loc"),
        F.max_by("last_loc", "slice").alias("last_loc"),
        F.sum("ping_count").alias("ping_count"),
    )


def _build_trip_legs(pings_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Group pings into legs, the parts of a trip within one time slice. ``leg`` starts at 1 in each slice."""
    deduplicated_df = pings_df.groupBy("user_id", "ts", "seq", "route", "loc").agg(
        F.count("*").alias("copies")
    )
    slice_window = Window.partitionBy("slice", "user_id").orderBy("ts", "seq")
    sliced_df = deduplicated_df.withColumn("slice", time_slice("ts")).withColumns(
        {
            "position": F.row_number().over(slice_window),
            "route_before": F.lag("route").over(slice_window),
            "ts_before": F.lag("ts").over(slice_window),
        }
    )
    is_leg_start = F.expr(f"NOT {_same_trip_sql('route', 'ts', gap_seconds)}")
    sliced_df = sliced_df.withColumn(
        "leg",
        F.count_if(is_leg_start).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return sliced_df.groupBy("user_id", "slice", "leg", "route").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.min_by("loc", "position").alias("first_loc"),
        F.max_by("loc", "position").alias("last_loc"),
        F.sum("copies").alias("ping_count"),
    )


def _same_trip_sql(route_col: str, ts_col: str, gap_seconds: int) -> str:
    """Return a SQL predicate for whether a ping continues the trip at ``route_before`` and ``ts_before``."""
    return f"coalesce({route_col} = route_before AND unix_seconds({ts_col}) - unix_seconds(ts_before) <= {gap_seconds:d}, false)"
