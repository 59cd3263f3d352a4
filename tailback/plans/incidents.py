"""Jobs that run the incident lifecycle over the archive and report on its incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.clock import BATCH_SECONDS, seconds_between
from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators import totals
from tailback.operators.episodes import (
    find_episodes,
    measure_episodes,
    with_lifetime_counts,
)
from tailback.operators.events import complete_reports, event_log
from tailback.operators.history import (
    aggregate_daily,
    build_history_with_legacy_counts,
    split_day_time,
)
from tailback.operators.lifecycle import (
    get_accepted_records,
    get_dropped_records,
    find_masked_reports,
    add_step_numbers,
    run_lifecycle,
)
from tailback.operators.report_clusters import (
    LINK_SECONDS,
    LINK_SEGMENTS,
    cluster_reports,
)
from tailback.plans.inputs import read_archive_events
from tailback.session import resolve_target_dir
from tailback.sources.store import save_table
from tailback.sources.tables import read_table


def incident_lifecycle(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return each route's log records, numbered in order, with the lifecycle state before and after each one."""
    return add_step_numbers(
        run_lifecycle(event_log(read_archive_events(spark, source, interval)))
    )


def discarded_events(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return the records dropped as invalid state transitions, each with its reason."""
    return get_dropped_records(
        run_lifecycle(event_log(read_archive_events(spark, source, interval)))
    )


def masked_incidents(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    segments: int = LINK_SEGMENTS,
) -> DataFrame:
    """Return incidents that raised no alert because their route already had an open incident at another location."""
    return find_masked_reports(
        run_lifecycle(event_log(read_archive_events(spark, source, interval))), segments
    )


def incident_episodes(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return each accepted incident paired with its clear record, if any."""
    return find_episodes(read_archive_events(spark, source, interval)).select(
        "route",
        "episode",
        "incident_seq",
        F.col("incident_loc").alias("loc"),
        "opened_at",
        "cleared_at",
        "duration",
        seconds_between("opened_at", "cleared_at").alias("elapsed_seconds"),
    )


def open_incidents(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return the incident still open on each route at the end of the archive, with the next expected record kind."""
    open_episodes = find_episodes(read_archive_events(spark, source, interval)).where(
        "stage < 3"
    )
    return open_episodes.selectExpr(
        "route",
        "incident_seq",
        "incident_loc AS loc",
        "opened_at",
        "IF(stage = 1, 'positions', 'clear') AS awaiting",
    )


def incident_impact(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Return total and affected users per incident. ``users_affected_as_coded`` follows the legacy rule."""
    measured_episodes = measure_episodes(
        read_archive_events(spark, source, interval), distance
    ).where("stage > 1")
    return measured_episodes.selectExpr(
        "route",
        "episode",
        "incident_loc",
        "users_total",
        "users_affected",
        "users_past AS users_affected_as_coded",
        "first_ts",
    )


def incident_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Rebuild the ``history`` table from the archive, with both per-incident and legacy counts."""
    return save_table(
        _history(spark, source, interval, distance),
        f"{resolve_target_dir(spark, target)}/history",
    )


def daily_history(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Aggregate cleared incidents and total and affected users by day, with both per-incident and legacy counts."""
    return aggregate_daily(split_day_time(_history(spark, source, interval, distance)))


def route_totals_rollup(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Return incident and user totals for each route and for the whole network."""
    episodes = measure_episodes(read_archive_events(spark, source, interval), distance)
    return totals.add_network_total_row(totals.compute_route_totals(episodes))


def global_summary(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Return a single network status row, with its key metrics also serialised as JSON."""
    episodes = measure_episodes(read_archive_events(spark, source, interval), distance)
    return totals.build_network_status(totals.compute_route_totals(episodes))


def route_summary(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Return the incident count, incident locations, and total and affected users for each route."""
    return totals.summarise_routes(
        measure_episodes(read_archive_events(spark, source, interval), distance)
    )


def incident_hotspots(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    places: int = 3,
) -> DataFrame:
    """Return the top ``places`` segments per route by incident count, with their affected user counts."""
    return totals.find_hotspots(
        measure_episodes(read_archive_events(spark, source, interval), distance), places
    )


def route_blocked_time(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return the time each route had an open incident, per day."""
    return totals.compute_blocked_time(
        find_episodes(read_archive_events(spark, source, interval))
    )


def open_incident_timeline(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return the network-wide number of routes with an open incident, by minute."""
    return totals.build_open_incident_timeline(
        get_accepted_records(event_log(read_archive_events(spark, source, interval)))
    )


def approx_clearance_percentiles(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Return approximate percentiles of incident clearance time, per route and for the whole network."""
    return totals.estimate_clearance_percentiles(
        find_episodes(read_archive_events(spark, source, interval))
    )


def incident_report_clusters(
    spark: SparkSession,
    source: str,
    *,
    segments: int = LINK_SEGMENTS,
    seconds: int = LINK_SECONDS,
) -> DataFrame:
    """Cluster reports from different commuters that refer to the same incident."""
    reports = complete_reports(read_table(spark, source, "incident_reports"))
    return cluster_reports(reports.where("kind = 'incident'"), segments, seconds)


def _history(
    spark: SparkSession, source: str, interval: int, distance: int
) -> DataFrame:
    return build_history_with_legacy_counts(
        with_lifetime_counts(
            measure_episodes(read_archive_events(spark, source, interval), distance)
        )
    )
