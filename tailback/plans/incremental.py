"""Jobs that incrementally update stored tables with new and late-arriving events."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.clock import (
    BATCH_SECONDS,
    LATENESS_SECONDS,
    epoch_seconds,
    is_within_lateness,
    start_of_day,
    floor_timestamp,
)
from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators import log_records
from tailback.operators.episodes import measure_episodes
from tailback.operators.events import assign_batches
from tailback.operators.history import history_rows, compute_net_changes, diff_rows
from tailback.operators.joins import broadcast_if_small
from tailback.operators.totals import TOTAL_COLUMNS
from tailback.plans.inputs import read_archive_events
from tailback.session import checkpoint, resolve_target_dir
from tailback.sources.event_log import open_event_log
from tailback.sources.store import LogTable, MetadataFile, StateTable
from tailback.sources.tables import read_table
from tailback.streaming.feeds import ARCHIVE_TABLES, read_archive_stream
from tailback.streaming.run import REPLAY, StreamRun
from tailback.streaming.tracker import RouteTracker, Step

_REPAIRED_VALUES = (
    "tod TIMESTAMP, route BIGINT, loc BIGINT, users_total BIGINT, users_affected BIGINT"
)
# Sentinel lower bound in epoch seconds, long before the year 1.
_DAWN = -(10**12)

_log = logging.getLogger(__name__)


class _RunBounds(NamedTuple):
    """A run's batch range ``[since, until)`` in epoch seconds, and its ``arrived`` cutoff in epoch microseconds."""

    number: int = -1
    since: int = _DAWN
    until: int = _DAWN
    arrived_before: int = _DAWN * 10**6
    arrived: int = _DAWN * 10**6


def advance_route_state(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    until: date,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Advance the ``route_state`` table to the start of day ``until``, using only unprocessed events.

    Returns each route that has had an incident, with its ``outcome`` in the latest non-empty run. The last
    batch actually processed is stored as a high-water mark, and the next run resumes from there.
    Events that arrive later for earlier batches are written to the ``too_late`` table.
    """
    tracker = RouteTracker(spark, f"{target}/route_state", distance)
    return _with_outcome(
        tracker,
        _advance(
            tracker,
            read_archive_events(spark, source, interval),
            target,
            until,
            interval,
        ),
    )


def route_state_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    split: date = date(2025, 3, 17),
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Build route state up to the ``split`` date, then update it incrementally using only the later events.

    ``outcome`` shows how each route has changed since ``split``. Subsequent runs process any newly added events.
    """
    target = resolve_target_dir(spark, target)
    events = read_archive_events(spark, source, interval)
    tracker = RouteTracker(spark, f"{target}/route_state", distance)
    for until in (split, date.max):
        _advance(tracker, events, target, until, interval)
    return _with_outcome(tracker, epoch_seconds(split))


def late_history_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Correct the ``history`` table for late events, and return the net inserts, updates and deletes so far.

    If the table does not exist, it is first built from the on-time events, as a live stream would have seen them.
    After that, every event in a new source file is treated as late. A late record can change which subsequent
    records are accepted, so its route is reprocessed from the last clear before that record. The changes
    are logged to ``repairs`` and then upserted.
    """
    run = StreamRun(spark, target, REPLAY)
    history = StateTable(
        spark,
        run.path("history"),
        f"clear_seq BIGINT, {_REPAIRED_VALUES}",
        ["clear_seq"],
    )
    change_schema = f"clear_seq BIGINT, version INT, old STRUCT<{_REPAIRED_VALUES}>, new STRUCT<{_REPAIRED_VALUES}>"
    repairs = LogTable(spark, run.path("repairs"), change_schema)
    arrivals = LogTable(
        spark,
        run.path("arrivals"),
        "route BIGINT, first_batch TIMESTAMP, first_late TIMESTAMP",
    )
    late_batch = (
        F.col("batch")
        if history.next_number()
        else F.when(~is_within_lateness(lateness), F.col("batch"))
    )

    def record_arrivals(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = F.min("batch").alias("first_batch"), F.min(late_batch).alias(
            "first_late"
        )
        arrivals.append(
            assign_batches(batch_df, "ts", interval)
            .groupBy("route")
            .agg(*aggregations),
            batch_id,
        )

    def build_history(input_events: DataFrame) -> DataFrame:
        return history_rows(measure_episodes(input_events, distance)).drop("duration")

    def merge_latest_repair() -> None:
        if (version := repairs.next_number() - 1) > 0:
            changes = repairs.read(since=version).select("clear_seq", "new", "new.*")
            history.upsert(changes, version, deleted="new IS NULL")

    run.execute(
        read_archive_stream(run, source, *ARCHIVE_TABLES).writeStream.foreachBatch(
            record_arrivals
        )
    )
    events = read_archive_events(spark, source, interval)
    if not history.next_number():
        history.replace(build_history(events.where(is_within_lateness(lateness))))
    merge_latest_repair()
    # History version N reflects the arrivals numbered below N.
    if (version := arrivals.next_number()) >= history.next_number():
        restart_points = _find_restart_points(arrivals, history, interval)
        old_rows = (
            history.read()
            .join(restart_points, "route")
            .where("after IS NULL OR (tod, clear_seq) > after")
        )
        changes = diff_rows(
            old_rows.select(history.schema.names),
            build_history(_filter_events_after_restart(events, restart_points)),
            "clear_seq",
        )
        repairs.append(changes.withColumn("version", F.lit(version)), version)
        merge_latest_repair()
    return compute_net_changes(repairs.read(), "clear_seq", "version")


def event_log_compaction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log: str | None = None,
    cutoff: date = date(2025, 4, 21),
) -> DataFrame:
    """Merge an event log's split ping batches, and expire the records before ``cutoff`` that no open incident needs.

    Compacts a streaming job's ``log``, or by default a copy of the source's ``event_log`` in ``target``, and returns
    the log as read back. Invalid rows go to ``quarantine``. A single rename swaps the result in for the parts present
    at the start, so the log's writer and consumers can keep running. Superseded parts are deleted if this run wrote
    them. Those from other runs are listed in a warning, and can be deleted once all consumers have read them.
    """
    target = resolve_target_dir(spark, target)
    path = log or f"{target}/event_log"
    table = open_event_log(spark, path)
    quarantine = open_event_log(spark, f"{target}/quarantine")
    if not table.parts():
        if log:
            raise FileNotFoundError(f"No stream job has written an event log at {log}.")
        table.append(read_table(spark, source, "event_log"))
    quarantine.append(
        log_records.invalid_rows(table.read(since=quarantine.next_number())),
        table.next_number() - 1,
    )
    retained_rows = log_records.filter_unexpired_rows(
        log_records.filter_valid_rows(table.read()), start_of_day(cutoff)
    )
    table.rewrite(
        table.parts(), log_records.merge_split_batches(checkpoint(retained_rows))
    )
    if superseded_paths := table.superseded():
        _log.warning(
            "%d folders of the event log are no longer read: %s",
            len(superseded_paths),
            " ".join(superseded_paths),
        )
    return open_event_log(spark, path).read()


def _advance(
    tracker: RouteTracker, events: DataFrame, target: str, until: date, interval: int
) -> int:
    """Process any new events in an incremental run, and return the latest run's lower bound in epoch seconds."""
    run_metadata = MetadataFile(events.sparkSession, f"{target}/route_state/_runs")
    too_late = LogTable(events.sparkSession, f"{target}/too_late", events.schema)

    def complete_run(run: _RunBounds) -> None:
        if run.number < 0 or tracker.table.has(run.number):
            return
        arrived_events = events.where(~_arrived_after(run.arrived))
        if run.number:
            too_late.append(
                arrived_events.where(
                    _arrived_after(run.arrived_before)
                    & _batch_before(run.since, interval)
                ),
                run.number,
            )
        new_events = arrived_events.where(
            _batch_at_or_after(run.since) & _batch_before(run.until, interval)
        )
        tracker.advance(
            Step(
                run.number,
                f"position >= {run.since}",
                run.until,
                new_events,
                new_events.limit(0),
            )
        )

    latest_run = _RunBounds(**run_metadata.read())
    complete_run(latest_run)
    upper_bound = max(epoch_seconds(until), latest_run.until)
    unprocessed = events.where(
        (_batch_at_or_after(latest_run.until) | _arrived_after(latest_run.arrived))
        & _batch_before(upper_bound, interval)
    )
    last_batch, last_arrival = unprocessed.selectExpr(
        "bigint(max(batch))", "unix_micros(max(arrived_at))"
    ).first()
    if last_batch is not None:
        high_water_mark = max(last_batch + 1, latest_run.until)
        last_arrival = max(last_arrival, latest_run.arrived)
        latest_run = _RunBounds(
            latest_run.number + 1,
            latest_run.until,
            high_water_mark,
            latest_run.arrived,
            last_arrival,
        )
        run_metadata.write(latest_run._asdict())
        complete_run(latest_run)
    return latest_run.since


def _with_outcome(tracker: RouteTracker, since: int) -> DataFrame:
    transition_counts = (
        tracker.transitions.standing()
        .where(f"position >= {since}")
        .groupBy("route")
        .count()
    )
    state = (
        tracker.table.read().where("turns > 0").join(transition_counts, "route", "left")
    )
    outcome = "CASE coalesce(count, 0) WHEN 0 THEN 'unchanged' WHEN turns THEN 'inserted' ELSE 'updated' END"
    return state.selectExpr(
        "route", *TOTAL_COLUMNS, "open_loc", f"{outcome} AS outcome"
    )


def _find_restart_points(
    arrivals: LogTable, history: StateTable, interval: int
) -> DataFrame:
    """For each route with new late events, return the last clear before them (``after``) and the batch to restart at."""
    pending_arrivals = arrivals.read(since=history.next_number() - 1)
    late_routes = (
        pending_arrivals.groupBy("route")
        .agg(F.min("first_late").alias("late"))
        .dropna()
    )
    prior_clears = (
        history.read().join(late_routes, "route").where("tod < late").groupBy("route")
    )
    prior_clears = prior_clears.agg(F.expr("max(struct(tod, clear_seq)) AS after"))
    first_batches = (
        arrivals.read().groupBy("route").agg(F.min("first_batch").alias("first_batch"))
    )
    start = F.coalesce(floor_timestamp("after.tod", interval), "first_batch").alias(
        "start"
    )
    return checkpoint(
        late_routes.join(first_batches, "route")
        .join(prior_clears, "route", "left")
        .select("route", "after", start)
    )


def _filter_events_after_restart(
    events: DataFrame, restart_points: DataFrame
) -> DataFrame:
    """Return the events after their route's restart point in log order. Predicate pushdown skips earlier data."""
    earliest_start = restart_points.selectExpr(
        f"coalesce(bigint(min(start)), {-_DAWN})"
    ).first()[0]
    bounds = broadcast_if_small(restart_points.select("route", "start", "after.*"))
    candidate_events = (
        events.where(_batch_at_or_after(earliest_start))
        .join(bounds, "route")
        .where("batch >= start")
    )
    is_after_clear = (
        "tod IS NULL OR kind = 'positions' OR ts > tod OR ts = tod AND seq > clear_seq"
    )
    return candidate_events.where(is_after_clear).select(events.columns)


def _batch_at_or_after(second: int) -> Column:
    """Return whether ``batch`` starts at or after ``second``. The looser ``ts`` bound is pushed down to the scan."""
    return F.expr(
        f"batch >= timestamp_seconds({second}) AND ts >= timestamp_seconds({second})"
    )


def _batch_before(second: int, interval: int) -> Column:
    """Return whether ``batch`` starts before ``second``. The looser ``ts`` bound is pushed down to the scan."""
    return F.expr(
        f"batch < timestamp_seconds({second}) AND ts < timestamp_seconds({second + interval})"
    )


def _arrived_after(microsecond: int) -> Column:
    return F.expr(f"arrived_at > timestamp_micros({microsecond})")
