"""Aggregate episodes by route, by segment, by time and across the whole network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import DAY, MINUTE, floor_timestamp, seconds_between
from tailback.operators.episodes import USER_COUNT_COLUMNS
from tailback.operators.ordered import add_window_columns, top_n_per_group
from tailback.session import checkpoint

TOTAL_COLUMNS = (
    "incidents_reported",
    "incidents_cleared",
    "users_total",
    "users_affected",
)


def compute_route_totals(episodes_df: DataFrame) -> DataFrame:
    """Return reported and cleared incident counts and user totals for each route that has had an incident."""
    return episodes_df.groupBy("route").agg(
        F.count("*").alias("incidents_reported"),
        F.count("clear_seq").alias("incidents_cleared"),
        *_sums(*USER_COUNT_COLUMNS),
    )


def compute_network_totals(route_totals_df: DataFrame) -> DataFrame:
    """Sum the per-route totals into a single row. The sums are 0 if there are no routes."""
    return route_totals_df.agg(*_sums(*TOTAL_COLUMNS))


def add_network_total_row(route_totals_df: DataFrame, *detail_cols: str) -> DataFrame:
    """Return per-route totals (``scope`` is ``route``) plus a grand total row (``all``) with null ``detail_cols``."""
    # A rollup of empty input returns no rows, so add a placeholder to guarantee the grand total row.
    placeholder_df = route_totals_df.sparkSession.range(1, numPartitions=1).select()
    route_rollup = route_totals_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).rollup("route")
    totals_df = route_rollup.agg(
        F.expr("IF(grouping(route) = 1, 'all', 'route') AS scope"),
        *_sums(*TOTAL_COLUMNS),
        *[
            F.expr(f"IF(grouping(route) = 1, NULL, max({name})) AS {name}")
            for name in detail_cols
        ],
    )
    return totals_df.where("scope = 'all' OR incidents_reported > 0").select(
        "scope", "route", *TOTAL_COLUMNS, *detail_cols
    )


def build_network_status(route_totals_df: DataFrame) -> DataFrame:
    """Aggregate per-route totals into one status row, including a JSON summary of the key metrics.

    ``routes_affected`` counts every transition from clear to incident, ``routes_distinct`` the routes
    that have ever had an incident, and ``routes_open`` those that currently have one open.
    """
    totals_df = route_totals_df.agg(
        *_sums(*TOTAL_COLUMNS), F.count("*").alias("routes_distinct")
    )
    return totals_df.withColumn(
        "routes_affected", F.col("incidents_reported")
    ).selectExpr(
        "routes_affected",
        "routes_distinct",
        "incidents_reported - incidents_cleared AS routes_open",
        "users_affected",
        "incidents_reported",
        "incidents_cleared",
        "to_json(struct(routes_affected, users_affected, incidents_reported, incidents_cleared)) AS summary_json",
    )


def build_counter_series(counters_df: DataFrame) -> DataFrame:
    """Unpivot a row of counters into one chart series each, with a ``name`` and a one-element ``data`` array."""
    return counters_df.unpivot([], counters_df.columns, "name", "value").selectExpr(
        "name", "array(value) AS data"
    )


def summarise_routes(episodes_df: DataFrame) -> DataFrame:
    """Return the incident count, distinct incident segments and user totals for each route."""
    return episodes_df.groupBy("route").agg(
        F.count("*").alias("incidents"),
        F.sort_array(F.collect_set("incident_loc")).alias("incident_locs"),
        *_sums("users_total", "users_affected"),
    )


def find_hotspots(episodes_df: DataFrame, top_n: int) -> DataFrame:
    """Return each route's ``top_n`` segments by incident count, with their share of the route's incidents."""
    segments = episodes_df.groupBy("route", F.col("incident_loc").alias("loc"))
    segments = checkpoint(
        segments.agg(F.count("*").alias("incidents"), *_sums("users_affected"))
    )
    order = [F.desc("incidents"), F.desc("users_affected"), F.asc("loc")]
    route_totals_df = segments.groupBy("route").agg(
        F.sum("incidents").alias("on_route")
    )
    return (
        top_n_per_group(segments, ["route"], order, top_n)
        .join(route_totals_df, "route")
        .selectExpr(
            "route",
            "place",
            "loc",
            "incidents",
            "users_affected",
            "incidents / on_route AS incident_share",
        )
    )


def compute_blocked_time(episodes_df: DataFrame) -> DataFrame:
    """Sum the seconds with an open incident per route and day. Uncleared incidents end at the latest accepted report."""
    intervals_df = checkpoint(
        episodes_df.selectExpr(
            "route",
            "unix_seconds(opened_at) AS start",
            "unix_seconds(cleared_at) AS stop",
        )
    )
    latest_report_time = intervals_df.selectExpr("max(coalesce(stop, start))").scalar()
    intervals_df = intervals_df.withColumn(
        "stop", F.coalesce("stop", latest_report_time)
    ).where("start < stop")
    daily_df = intervals_df.selectExpr(
        "*",
        f"explode(sequence(start - pmod(start, {DAY}), stop - 1, {DAY})) AS midnight",
    )
    return daily_df.groupBy(
        "route", F.expr("date(timestamp_seconds(midnight)) AS idate")
    ).agg(
        F.expr(
            f"sum(least(stop, midnight + {DAY}) - greatest(start, midnight)) AS blocked_seconds"
        ),
        F.count("*").alias("incidents"),
    )


def build_open_incident_timeline(accepted_df: DataFrame) -> DataFrame:
    """Count incidents opened and cleared, and routes still blocked, for each minute with an accepted report."""
    reports_df = accepted_df.where("kind != 'positions'")
    per_minute_df = reports_df.groupBy(
        floor_timestamp("ts", MINUTE).alias("minute_start")
    ).agg(
        F.expr("count_if(kind = 'incident') AS opened"),
        F.expr("count_if(kind = 'clear') AS cleared"),
    )
    running_totals_df = add_window_columns(
        per_minute_df.withColumn("network", F.lit(0)),
        ["network"],
        ["minute_start"],
        floor_timestamp("minute_start", DAY),
        totals={"routes_open": F.expr("opened - cleared")},
    )
    return running_totals_df.drop("network")


def estimate_clearance_percentiles(
    episodes_df: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of seconds to clear, per route and overall, with rank error at most ``1 / accuracy``."""
    cleared_df = episodes_df.where("stage = 3").withColumn(
        "seconds", seconds_between("opened_at", "cleared_at")
    )
    percentiles_df = cleared_df.rollup("route").agg(
        F.expr("IF(grouping(route) = 1, 'all', 'route') AS scope"),
        F.count("*").alias("cleared"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("times"),
    )
    return percentiles_df.selectExpr(
        "scope",
        "route",
        "cleared",
        "times[0] AS p50",
        "times[1] AS p90",
        "times[2] AS p99",
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]
