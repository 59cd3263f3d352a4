"""Jobs that join archived incidents with pings to find affected commuters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.clock import BATCH_SECONDS
from tailback.functions.rules import ALERT_DISTANCE, is_behind, is_past
from tailback.operators import exposure
from tailback.operators.episodes import find_episodes
from tailback.operators.events import (
    event_log,
    assign_batches,
    filter_pings,
    filter_reports,
)
from tailback.operators.lifecycle import (
    get_accepted_incidents,
    get_accepted_records,
    run_lifecycle,
)
from tailback.operators.movement import moves
from tailback.plans.inputs import read_archive_events


def batch_join(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Join reported incidents to pings on route and batch, flagging affected commuters."""
    events_df = read_archive_events(spark, source, interval)
    return exposure.join_same_batch_pings(
        filter_reports(events_df), filter_pings(events_df), distance
    )


def incident_positions(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Join each accepted incident to the first batch of pings after it, flagging pings behind or past it."""
    events_df = read_archive_events(spark, source, interval)
    incident_cols = ("route", "episode", "incident_seq", "incident_loc")
    ping_cols = ("batch AS batch_start", "seq AS ping_seq", "user_id", "loc", "ts")
    joined_df = exposure.get_first_batch_pings(
        filter_pings(events_df), find_episodes(events_df)
    ).selectExpr(*incident_cols, *ping_cols)
    return joined_df.withColumns(
        {"is_behind": is_behind(distance), "is_past": is_past()}
    )


def positions_asof_incident(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return each ping sent while an incident was open on its route, with that incident and the distance to it."""
    pings_df, lifecycle_df = _load_pings_and_lifecycle(spark, source, interval)
    return exposure.with_open_incident(pings_df, lifecycle_df).selectExpr(
        "route",
        "episode",
        "incident_seq",
        "incident_loc",
        "seq AS ping_seq",
        "user_id",
        "loc",
        "ts",
        "incident_loc - loc AS distance",
    )


def user_alerts(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Return one alert per incident for each commuter who came within ``distance`` behind it while it was open."""
    pings_df, lifecycle_df = _load_pings_and_lifecycle(spark, source, interval)
    return exposure.get_first_alerts(
        exposure.with_open_incident(pings_df, lifecycle_df), distance
    ).drop("batch")


def alerts_from_last_position(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    lifetime: int = exposure.POSITION_TTL_SECONDS,
) -> DataFrame:
    """Alert commuters as soon as an incident occurs ahead of their last known position."""
    events_df = read_archive_events(spark, source, interval)
    incidents_df = get_accepted_incidents(get_accepted_records(event_log(events_df)))
    return exposure.get_last_position_alerts(
        filter_pings(events_df), incidents_df, distance, lifetime
    )


def join_design_coverage(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Count the affected commuters per route matched by each of the same-batch, first-batch and while-open joins."""
    pings_df, lifecycle_df = _load_pings_and_lifecycle(spark, source, interval)
    exposed_df = exposure.with_open_incident(pings_df, lifecycle_df)
    return exposure.compute_join_coverage(
        exposed_df, get_accepted_incidents(lifecycle_df), distance
    )


def commuter_exposure(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Summarise each commuter's usual route, the incidents they shared a route with, and those that affected them."""
    pings_df, lifecycle_df = _load_pings_and_lifecycle(spark, source, interval)
    return exposure.compute_commuter_exposure(
        exposure.with_open_incident(pings_df, lifecycle_df, how="left"), distance
    )


def incident_slowdown(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Compute each route's average speed, in segments per second, just behind an open incident and elsewhere."""
    pings_df, lifecycle_df = _load_pings_and_lifecycle(spark, source, interval)
    exposed_df = exposure.with_open_incident(
        assign_batches(moves(pings_df), "ts", interval), lifecycle_df, how="left"
    )
    return exposed_df.groupBy(
        "route", F.coalesce(is_behind(distance), F.lit(False)).alias("affected")
    ).agg(F.count("*").alias("moves"), F.expr("sum(segments) / sum(seconds) AS speed"))


def _load_pings_and_lifecycle(
    spark: SparkSession, source: str, interval: int
) -> tuple[DataFrame, DataFrame]:
    events_df = read_archive_events(spark, source, interval)
    return filter_pings(events_df), run_lifecycle(event_log(events_df))
