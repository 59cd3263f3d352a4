"""Long-running streaming analyser jobs that consume the text record queue or the stored event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators.history import LEGACY_COUNT_COLUMNS, history_rows
from tailback.operators.queue import queue_log
from tailback.sources.history import DailyReport, HistoryTable
from tailback.sources.tables import get_table_path
from tailback.streaming.feeds import build_log_feed, build_queue_feed
from tailback.streaming.journal import BatchTiming
from tailback.streaming.run import REPLAY, Schedule, StreamRun
from tailback.streaming.tracker import RouteTracker, Step


def stream_queue_analyser(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
) -> DataFrame:
    """Consume the queue, keep ``route_state`` up to date, and return the state of each route.

    Cleared incidents are appended to ``history`` with the route's lifetime counters, and
    invalid records to ``quarantine``. Affected users are counted using the legacy rule.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(RouteTracker(spark, run.path("route_state"), to_log=queue_log))
    history_table = run.keep(HistoryTable(spark, run.path("history")))

    def process_step(step: Step) -> None:
        cleared_df = tracker.advance(step).cleared_with_lifetime_counts()
        step.publish(history_table, history_rows(cleared_df, "batch", lifetime=True))

    run.analyse(build_queue_feed(run, source), process_step, BatchTiming())
    return tracker.table.read().selectExpr(
        "route",
        "expects",
        "open_loc",
        "incidents_reported",
        "incidents_cleared",
        "users_total",
        "users_past AS users_affected",
        "dropped",
    )


def event_log_to_daily_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log: str | None = None,
    schedule: Schedule = REPLAY,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Incrementally process the event log, keep the ``daily`` report up to date, and return the report.

    This job only reads the log, so the log's writer can keep running. Cleared incidents are appended to
    ``history`` with both per-incident and legacy user counts, and invalid rows to ``quarantine``.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(
        RouteTracker(spark, run.path("route_state"), distance, tallied=True)
    )
    history_table = run.keep(
        HistoryTable(spark, run.path("history"), list(LEGACY_COUNT_COLUMNS))
    )
    report = DailyReport(spark, run.path("daily"), history_table)
    run.keep(report.table)
    legacy_count_exprs = [
        f"{expr} AS {name}" for name, expr in LEGACY_COUNT_COLUMNS.items()
    ]

    def process_step(step: Step) -> None:
        cleared_df = tracker.advance(step).cleared_with_lifetime_counts()
        step.publish(
            history_table, history_rows(cleared_df, "batch", *legacy_count_exprs)
        )
        report.refresh()

    run.analyse(
        build_log_feed(run, log or get_table_path(source, "event_log")),
        process_step,
        BatchTiming(),
    )
    return report.table.read().drop("appended")
