"""Streaming jobs on the two raw topics.

Messages are batched by broker timestamp, so a message's own ``ts`` never makes it late. A batch is
finalized once all active topics are ``grace`` seconds past it, so an idle topic does not block progress.
If that topic was only lagging, the results are corrected when its messages arrive. Invalid messages are
written to the ``quarantine`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.clock import BATCH_SECONDS
from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators.events import filter_pings, tally, tally_by_commuter
from tailback.operators.exposure import (
    get_first_alerts,
    get_open_incident_batches,
    collect_same_batch_pings,
)
from tailback.operators.history import history_rows
from tailback.operators.log_records import to_grouped_log, merge_split_batches
from tailback.operators.totals import add_network_total_row
from tailback.sources.event_log import open_event_log
from tailback.sources.history import HistoryTable
from tailback.sources.store import LogTable, RevisionLogTable, StateTable
from tailback.streaming.feeds import build_log_feed, build_topic_feed
from tailback.streaming.journal import BatchTiming
from tailback.streaming.run import REPLAY, Schedule, StreamRun
from tailback.streaming.tracker import RouteTracker, Step

GRACE_SECONDS = 8

_ALERT_KEY = "incident_seq BIGINT, user_id STRING"


def stream_topics_to_event_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log: str | None = None,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Append each report and each route's batch of pings to the ``event_log`` table, and return its records.

    The log is append-only so that an analyser can stream from it. Pings that arrive after their batch has been
    written are appended as an additional row for that batch; such rows are merged in the returned DataFrame.
    """
    log_table = _write_log(
        StreamRun(spark, target, schedule), source, log, interval, grace
    )
    records_df = merge_split_batches(log_table.read())
    return records_df.select(
        "kind", "seq", "route", "batch_start", "ts", "loc", "duration", "pings"
    )


def stream_log_handover(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log: str | None = None,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Run the ingestion job concurrently with an analyser that reads its event log, and return a per-route summary.

    The jobs share only the log. The ingestion job is ``stream_topics_to_event_log`` in the ``ingest`` subdirectory,
    and can also run standalone. The analyser maintains ``route_state`` and appends to ``history``. Every record
    logged for a route is either accepted or dropped.
    """
    run = StreamRun(spark, target, schedule)
    ingest_run, log = StreamRun(spark, run.path("ingest"), schedule), log or run.path(
        "ingest/event_log"
    )
    tracker = run.keep(
        RouteTracker(spark, run.path("route_state"), distance, tallied=True)
    )
    history_table = run.keep(HistoryTable(spark, run.path("history")))

    def process_step(step: Step) -> None:
        step.publish(
            history_table, history_rows(tracker.advance(step).cleared(), "batch")
        )

    run.analyse(
        build_log_feed(run, log),
        process_step,
        BatchTiming(),
        lambda: _write_log(ingest_run, source, log, interval, grace),
    )
    return tracker.table.read().selectExpr(
        "route",
        "records AS records_logged",
        "pings AS pings_logged",
        "dropped",
        "incidents_cleared AS history_rows",
        "expects",
        "open_loc",
        "users_total",
        "users_affected",
    )


def stream_topic_join(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Join each reported incident with all pings in the same route and batch, and append to the ``joined`` table."""

    def join_incidents_with_pings(events_df: DataFrame) -> DataFrame:
        return collect_same_batch_pings(events_df).withColumn(
            "batch", F.col("batch_start")
        )

    run = StreamRun(spark, target, schedule)
    return run.maintain(
        build_topic_feed(run, source, interval),
        "joined",
        join_incidents_with_pings,
        BatchTiming(interval + grace),
    )


def stream_route_counters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Ingest and analyse the topics in one job, upserting counters and open incidents into ``route_state``.

    Returns the per-route counters and the network-wide totals.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(
        RouteTracker(spark, run.path("route_state"), distance, tallied=True)
    )
    run.analyse(
        build_topic_feed(run, source, interval).reduced(tally),
        tracker.advance,
        BatchTiming(interval + grace),
    )
    return add_network_total_row(tracker.table.read(), "open_loc")


def stream_incident_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Append a row with per-incident user counts to the ``history`` table whenever an incident clears."""
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(
        RouteTracker(spark, run.path("route_state"), distance, tallied=True)
    )
    history_table = run.keep(HistoryTable(spark, run.path("history")))

    def process_step(step: Step) -> None:
        step.publish(
            history_table, history_rows(tracker.advance(step).cleared(), "batch")
        )

    run.analyse(
        build_topic_feed(run, source, interval).reduced(tally),
        process_step,
        BatchTiming(interval + grace),
    )
    return history_table.read()


def stream_user_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Append to ``alerts`` as soon as a commuter is within ``distance`` behind an open incident, once per incident.

    The ``alerted`` state table deduplicates alerts. Its entries are evicted when the incident clears.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(RouteTracker(spark, run.path("route_state"), distance=None))
    schema = f"{_ALERT_KEY}, route BIGINT, incident_loc BIGINT, ts TIMESTAMP"
    alerts_table = run.keep(RevisionLogTable(spark, run.path("alerts"), schema))
    alerted_table = run.keep(StateTable(spark, run.path("alerted"), _ALERT_KEY))
    key_columns = alerted_table.schema.names

    def process_step(step: Step) -> None:
        result = tracker.advance(step)
        exposed_df = filter_pings(step.events).join(
            get_open_incident_batches(result.lifecycle, result.incidents()),
            ["route", "batch"],
        )
        if step.redoes is None:
            alerted_df = alerted_table.read(before=step.number)
        else:
            # Reprocessing can reopen incidents already evicted from the state, so rebuild it from the alerts.
            alerted_df = (
                alerts_table.standing(before=step.number)
                .where(f"NOT ({step.scope})")
                .select(key_columns)
            )
        step.publish(
            alerts_table,
            get_first_alerts(exposed_df, distance).join(
                alerted_df, key_columns, "left_anti"
            ),
        )
        open_incidents_df = tracker.table.read().selectExpr("open_seq AS incident_seq")
        alerted_df = alerted_df.union(step.published(alerts_table).select(key_columns))
        alerted_table.replace(
            alerted_df.join(open_incidents_df, "incident_seq", "left_semi"), step.number
        )

    run.analyse(
        build_topic_feed(run, source, interval).reduced(tally_by_commuter),
        process_step,
        BatchTiming(interval + grace),
    )
    return alerts_table.read()


def _write_log(
    run: StreamRun, source: str, log: str | None, interval: int, grace: int
) -> LogTable:
    table = open_event_log(run.spark, log or run.path("event_log"))
    feed = build_topic_feed(run, source, interval)
    run.analyse(
        feed,
        lambda step: table.append(to_grouped_log(step.fresh), step.number),
        BatchTiming(interval + grace),
    )
    return table
