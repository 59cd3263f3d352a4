"""Jobs that analyse archived traffic: position batches, commuter activity and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.clock import BATCH_SECONDS, LATENESS_SECONDS
from tailback.operators.events import group_pings_by_batch, assign_batches
from tailback.operators.movement import TRIP_GAP_SECONDS, sessionize_trips
from tailback.operators.quality import (
    compute_hourly_quality_metrics,
    off_road,
    union_feeds,
)
from tailback.operators.sketches import estimate_distinct_commuters, find_heavy_hitters
from tailback.plans.inputs import read_archive_pings
from tailback.sources.tables import read_table


def position_batches(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Group pings into one sorted array per route and event-time batch."""
    return group_pings_by_batch(
        assign_batches(read_archive_pings(spark, source), "ts", interval)
    )


def commuter_trips(
    spark: SparkSession, source: str, *, gap: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Sessionize each commuter's pings into single-route trips."""
    return sessionize_trips(read_archive_pings(spark, source), gap)


def approx_distinct_commuters(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct commuters per route, per day and across the whole network."""
    return estimate_distinct_commuters(read_archive_pings(spark, source))


def approx_heavy_senders(
    spark: SparkSession, source: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: user IDs whose ping volume inflates the user counts."""
    return find_heavy_hitters(read_table(spark, source, "pings"), share)


def off_road_events(spark: SparkSession, source: str) -> DataFrame:
    """Return pings and reports located outside their route, along with the route that contains their ``loc``."""
    return off_road(_read_feeds(spark, source), read_table(spark, source, "roads"))


def feed_quality_report(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute hourly data quality metrics for both feeds, to help tune how long streams wait for late data."""
    return compute_hourly_quality_metrics(
        _read_feeds(spark, source), interval, lateness
    )


def _read_feeds(spark: SparkSession, source: str) -> DataFrame:
    return union_feeds(
        {
            name: read_table(spark, source, name)
            for name in ("pings", "incident_reports")
        }
    )
