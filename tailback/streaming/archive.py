"""Streaming jobs over decoded pings and incident reports.

Most jobs use event time. Rows whose ``ts`` is more than ``lateness`` seconds from their arrival time go to the
``untimely`` table. This check is per row, so results do not depend on how the input is split into micro-batches.
The watermark delay covers every row that passes the check, so input in arrival order needs no corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.clock import (
    BATCH_SECONDS,
    LATENESS_SECONDS,
    MINUTE,
    floor_timestamp,
    add_seconds,
)
from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators.events import (
    group_pings_by_batch,
    assign_batches,
    filter_pings,
    filter_reports,
    tally,
)
from tailback.operators.exposure import join_same_batch_pings
from tailback.operators.lookups import resolve_lookups_from_state
from tailback.sources.store import LogTable, RevisionLogTable, StateTable
from tailback.sources.tables import get_table_path
from tailback.streaming.feeds import (
    ARCHIVE_TABLES,
    read_archive_stream,
    build_timely_feed,
)
from tailback.streaming.journal import BatchTiming
from tailback.streaming.run import REPLAY, Feed, Schedule, StreamRun
from tailback.streaming.topics import GRACE_SECONDS
from tailback.streaming.tracker import RouteTracker, Step

OVERDUE_SECONDS = 15 * MINUTE

_TRANSITION = (
    "route BIGINT, episode BIGINT, kind STRING, seq BIGINT, incident_loc BIGINT, "
    "users_total BIGINT, users_affected BIGINT"
)
_NOTICE = "incident_seq BIGINT, route BIGINT, loc BIGINT, opened_at TIMESTAMP, due_at TIMESTAMP"
_ANSWER = "lookup_id BIGINT, route BIGINT, roadtext STRING, users_total BIGINT, users_affected BIGINT"


def stream_position_batches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Append each route's batch of pings to the ``batches`` table once the watermark has passed it."""

    def select_ping_columns(pings_df: DataFrame) -> DataFrame:
        return pings_df.select("kind", "route", "batch", "ts", "seq", "loc", "user_id")

    def build_batches(pings_df: DataFrame) -> DataFrame:
        return group_pings_by_batch(pings_df).withColumn("batch", F.col("batch_start"))

    run = StreamRun(spark, target, schedule)
    feed = build_timely_feed(
        read_archive_stream(run, source, "pings"), interval, lateness
    )
    return run.maintain(
        feed.reduced(select_ping_columns),
        "batches",
        build_batches,
        BatchTiming(_watermark_delay_seconds(interval, lateness)),
    )


def stream_batch_join(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Join incidents to pings on route and batch, appending each match to ``pairs`` as soon as both sides arrive."""

    def join_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return join_same_batch_pings(
            filter_reports(left_df), filter_pings(right_df), distance
        ).drop("incident_ts")

    def process_step(step: Step) -> None:
        pairs_table.append(
            join_pairs(step.fresh, step.events).union(
                join_pairs(step.earlier, step.fresh)
            ),
            step.number,
        )

    run = StreamRun(spark, target, schedule)
    feed = build_timely_feed(
        read_archive_stream(run, source, *ARCHIVE_TABLES), interval, lateness
    )
    events_df = feed.events(feed.rows)
    pairs_table = run.keep(
        LogTable(spark, run.path("pairs"), join_pairs(events_df, events_df).schema)
    )
    run.analyse(feed, process_step, BatchTiming())
    return pairs_table.read()


def stream_lifecycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Run the incident lifecycle in event-time order, appending each accepted record to ``transitions``.

    Events on any route advance the watermark, so batches on an idle route are still finalized.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(
        RouteTracker(spark, run.path("route_state"), distance, tallied=True)
    )
    transitions_table = run.keep(
        RevisionLogTable(spark, run.path("transitions"), _TRANSITION)
    )
    count_cols = {
        name: F.expr(f"IF(kind = 'positions', {name}, NULL)")
        for name in ("users_total", "users_affected")
    }

    def process_step(step: Step) -> None:
        step.publish(
            transitions_table,
            tracker.advance(step).accepted.withColumns(
                {**count_cols, "batch": F.col("position")}
            ),
        )

    feed = build_timely_feed(
        read_archive_stream(run, source, *ARCHIVE_TABLES), interval, lateness
    )
    run.analyse(
        feed.reduced(tally),
        process_step,
        BatchTiming(_watermark_delay_seconds(interval, lateness)),
    )
    return transitions_table.read()


def stream_overdue_incidents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    lateness: int = LATENESS_SECONDS,
    overdue: int = OVERDUE_SECONDS,
) -> DataFrame:
    """Append a notice to ``notices`` for each incident that is still open after ``overdue`` seconds.

    A notice is assigned to the batch containing its due time. Once events on any route advance the watermark past
    that batch, all earlier clear events are known, so the notice needs no further messages from its own route.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(
        RouteTracker(spark, run.path("route_state"), distance=None, tallied=True)
    )
    notices_table = run.keep(RevisionLogTable(spark, run.path("notices"), _NOTICE))
    due_at = add_seconds("opened_at", overdue)

    def collapse_ping_batches(events_df: DataFrame) -> DataFrame:
        return tally(
            events_df.withColumn("loc", F.expr("IF(kind = 'positions', NULL, loc)"))
        )

    def process_step(step: Step) -> None:
        update = tracker.advance(step)
        on_time_df = update.cleared().where(F.col("cleared_at") <= due_at)
        overdue_df = (
            update.incidents()
            .join(on_time_df, ["route", "episode"], "left_anti")
            .withColumn("due_at", due_at)
        )
        notices_df = overdue_df.withColumns(
            {"loc": F.col("incident_loc"), "batch": floor_timestamp("due_at", interval)}
        )
        step.publish(notices_table, notices_df)

    feed = build_timely_feed(
        read_archive_stream(run, source, *ARCHIVE_TABLES), interval, lateness
    )
    run.analyse(
        feed.reduced(collapse_ping_batches),
        process_step,
        BatchTiming(_watermark_delay_seconds(interval, lateness), overdue + interval),
    )
    return notices_table.read()


def stream_dedup_pings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Deduplicate replayed and resent pings, appending the first occurrence of each to ``distinct_pings``.

    Duplicates are combined before the shuffle, and new pings are only checked against those with the same event times.
    """
    run = StreamRun(spark, target, schedule)
    key_cols = ["user_id", "ts", "route", "loc"]
    pings_df = read_archive_stream(run, source, "pings")
    table = run.keep(
        LogTable(
            spark, run.path("distinct_pings"), pings_df.select(*key_cols, "seq").schema
        )
    )

    def process_step(step: Step) -> None:
        deduped_df = step.fresh.groupBy(key_cols).agg(F.min("seq").alias("seq"))
        table.append(
            deduped_df.join(
                step.earlier.join(deduped_df, key_cols, "left_semi"),
                key_cols,
                "left_anti",
            ),
            step.number,
        )

    run.analyse(build_timely_feed(pings_df, 1, lateness), process_step, BatchTiming())
    return table.read()


def stream_last_position(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    state_partitions: int = 16,
) -> DataFrame:
    """Upsert each commuter's latest ping into the ``last_positions`` table. Late pings are never dropped.

    Spark's state store holds one row per commuter. Its partition count is fixed by the first run for a target.
    """
    run = StreamRun(
        spark, target, schedule, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    pings_by_user = read_archive_stream(run, source, "pings").groupBy("user_id")
    latest_df = pings_by_user.agg(F.expr("max(struct(ts, seq, route, loc)) AS ping"))
    positions_df = latest_df.select(
        "user_id", "ping.route", "ping.loc", "ping.ts", "ping.seq"
    )
    table = run.keep(
        StateTable(spark, run.path("last_positions"), positions_df.schema, ["user_id"])
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits a micro-batch's state if it is evaluated, so force that when the upsert will be skipped.
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)
        run.tidy()

    run.execute(
        positions_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    return table.read()


def stream_route_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    schedule: Schedule = REPLAY,
    minutes: int = 5,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Append each route's ping and distinct commuter counts to ``route_load``, over a window sliding by one minute.

    Aggregating in two stages, by commuter and then by route, gives an exact distinct count without collecting
    all of a busy route's user IDs in one task. A window is finalized together with its last minute.
    """
    span_seconds = (minutes - 1) * MINUTE

    def compute_route_load(pings_df: DataFrame) -> DataFrame:
        window_start = F.window(
            "batch", f"{minutes:d} minutes", "1 minute"
        ).start.alias("window_start")
        users_by_window = (
            pings_df.groupBy("route", window_start, "user_id")
            .count()
            .groupBy("route", "window_start")
        )
        route_load_df = users_by_window.agg(
            F.sum("count").alias("ping_count"), F.count("*").alias("commuters")
        )
        return route_load_df.withColumn(
            "batch", add_seconds("window_start", span_seconds)
        )

    run = StreamRun(spark, target, schedule)
    feed = build_timely_feed(
        read_archive_stream(run, source, "pings"), MINUTE, lateness
    )
    return run.maintain(
        feed,
        "route_load",
        compute_route_load,
        BatchTiming(
            _watermark_delay_seconds(MINUTE, lateness),
            reach=span_seconds,
            memory=span_seconds,
        ),
    )


def stream_lookup_answers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    requests: str | None = None,
    state: str | None = None,
    schedule: Schedule = REPLAY,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
    grace: int = GRACE_SECONDS,
) -> DataFrame:
    """Keep ``route_state`` up to date, resolve route lookups against it, and append the responses to ``answers``.

    Events are batched by arrival time, and a request sees exactly the batches that had ended when it was made.
    The ``conditions`` endpoint returns a description of the route's open incident, and ``curr`` returns the user
    counters of every route matching its pattern. Requests to any other endpoint go to the ``unanswered`` table.
    """
    run = StreamRun(spark, target, schedule)
    tracker = run.keep(
        RouteTracker(spark, state or run.path("route_state"), distance, tallied=True)
    )
    answers_table = run.keep(RevisionLogTable(spark, run.path("answers"), _ANSWER))
    is_valid = (
        F.col("endpoint").isin("conditions", "curr")
        & F.isnotnull("route_arg")
        & F.isnotnull("asked_at")
    )

    def batch_events_and_requests(df: DataFrame) -> DataFrame:
        events_df = tally(
            assign_batches(df.where("kind != 'request'"), "arrived_at", interval)
        )
        valid_requests_df = df.where(is_valid).select(
            "kind",
            *requests_df.columns,
            floor_timestamp("asked_at", interval).alias("batch"),
        )
        return events_df.unionByName(valid_requests_df, allowMissingColumns=True)

    def filter_invalid_requests(df: DataFrame) -> DataFrame:
        return df.where(
            (F.col("kind") == "request") & ~is_valid.eqNullSafe(True)
        ).select(*requests_df.columns)

    def process_step(step: Step) -> None:
        initial_state_df, _, accepted_df = tracker.advance(
            step.where("kind != 'request'")
        )
        step.publish(
            answers_table,
            resolve_lookups_from_state(
                step.events.where("kind = 'request'"), initial_state_df, accepted_df
            ),
        )

    requests_df = run.follow(
        "route_lookups", requests or get_table_path(source, "route_lookups")
    )
    input_df = read_archive_stream(run, source, *ARCHIVE_TABLES).unionByName(
        requests_df.withColumn("kind", F.lit("request")), True
    )
    feed = Feed(
        input_df, batch_events_and_requests, "unanswered", filter_invalid_requests
    )
    run.analyse(feed, process_step, BatchTiming(interval + grace, by_route=False))
    return answers_table.read()


def _watermark_delay_seconds(interval: int, lateness: int) -> int:
    """Return how far an on-time row's batch can lag the newest: clock skew in both directions plus one interval."""
    return 2 * lateness + interval
