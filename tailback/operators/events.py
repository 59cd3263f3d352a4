"""Combine pings and reports into one events DataFrame and build the per-route event log.

An *event* is a ping (``kind`` is ``positions``), an ``incident`` or a ``clear``. :func:`assign_batches`
assigns events to time batches. The *log* has one record per report and one per route and batch with pings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import BATCH_SECONDS, floor_timestamp, time_slice
from tailback.operators.messages import report_kind

_COPIES_PER_RUN = 10_000


def complete_pings(pings: DataFrame) -> DataFrame:
    """Convert archived pings to events, dropping rows with nulls."""
    return pings.where(is_complete(pings)).withColumn("kind", F.lit("positions"))


def complete_reports(reports: DataFrame) -> DataFrame:
    """Convert archived incident and clear reports to events, dropping rows with nulls or an unknown kind."""
    valid_reports = reports.where(is_complete(reports)).where("occur_clear IN (0, 1)")
    return valid_reports.withColumn("kind", report_kind(F.col("occur_clear"))).drop(
        "occur_clear"
    )


def classify_events(pings: DataFrame, reports: DataFrame) -> DataFrame:
    """Union both archive tables into one events DataFrame."""
    return complete_pings(pings).unionByName(
        complete_reports(reports), allowMissingColumns=True
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate matching rows with no nulls. Unlike ``dropna``, it is pushed down to the scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in df.columns))


def assign_batches(
    events: DataFrame, time_col: str = "ts", interval: int = BATCH_SECONDS
) -> DataFrame:
    """Assign events to batches by event time (``ts``) or broker arrival time (``arrived_at``).

    Adds ``clock`` (the chosen timestamp), ``batch`` (the batch start) and ``copies`` (the row's event count).
    """
    copies = F.expr("1L")
    return events.withColumns(
        {
            "clock": F.col(time_col),
            "batch": floor_timestamp(time_col, interval),
            "copies": copies,
        }
    )


def filter_pings(events: DataFrame) -> DataFrame:
    """Return only the ping events."""
    return events.where("kind = 'positions'")


def filter_reports(events: DataFrame) -> DataFrame:
    """Return only the incident and clear events."""
    return events.where("kind != 'positions'")


def tally(events: DataFrame) -> DataFrame:
    """Aggregate pings into one event per route, batch and segment, dropping the user ID.

    This is sufficient for counting, and the output scales with the road network rather than with traffic volume.
    Distinct reports remain separate rows.
    """
    report_keys = [
        F.expr(f"IF(kind = 'positions', NULL, {name}) AS report_{name}")
        for name in ("clock", "seq")
    ]
    aggregated = events.groupBy(
        "route", "batch", "kind", "loc", "duration", *report_keys
    ).agg(
        F.min("seq").alias("seq"),
        F.min("ts").alias("ts"),
        F.sum("copies").alias("copies"),
    )
    return aggregated.withColumnRenamed("report_clock", "clock").drop("report_seq")


def tally_by_commuter(events: DataFrame) -> DataFrame:
    """Aggregate pings by commuter, route, batch and segment, keeping the earliest, which is sufficient for alerts."""
    report_key = F.expr("IF(kind = 'positions', NULL, seq) AS report_seq")
    aggregated = events.groupBy(
        "route", "batch", "kind", "loc", "duration", "user_id", report_key
    ).agg(
        F.expr("min(struct(clock, seq, ts)) AS earliest"),
        F.sum("copies").alias("copies"),
    )
    return aggregated.select("*", "earliest.*").drop("earliest", "report_seq")


def event_log(events: DataFrame) -> DataFrame:
    """Aggregate events into the time-sliced log that is the input to the incident lifecycle.

    A batch's pings become one record with their minimum ``seq`` and ``ts``. Duplicate reports become
    one record with a ``copies`` count. Both benefit from partial aggregation before the shuffle.
    """
    ping_batches = (
        filter_pings(events)
        .groupBy("route", "batch")
        .agg(F.min("seq").alias("seq"), F.min("ts").alias("ts"))
    )
    grouped_reports = filter_reports(events).groupBy(
        "route", "batch", "kind", "clock", "seq", "ts", "loc", "duration"
    )
    log = grouped_reports.agg(F.sum("copies").alias("copies")).unionByName(
        ping_batches.selectExpr("*", "'positions' AS kind", "1L AS copies"),
        allowMissingColumns=True,
    )
    return log.withColumn("slice", time_slice("batch"))


def explode_copies(records: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index.

    Only rows with many copies are shuffled: they are split into chunks and repartitioned to avoid task skew.
    """
    small_records = records.where(f"copies BETWEEN 1 AND {_COPIES_PER_RUN}").selectExpr(
        "*", "1L AS _from"
    )
    large_records = records.where(f"copies > {_COPIES_PER_RUN}")
    chunks = large_records.selectExpr(
        "*", f"explode(sequence(1L, copies, {_COPIES_PER_RUN}L)) AS _from"
    )
    repartitioned = chunks.repartition(
        records.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_expr = f"explode(sequence(_from, least(copies, _from + {_COPIES_PER_RUN - 1}))) AS copy"
    return small_records.union(repartitioned).selectExpr(*records.columns, copy_expr)


def collect_sorted_pings() -> Column:
    """Aggregate a group's pings into an array sorted by ``ts`` and ``seq``."""
    return F.expr(
        "sort_array(collect_list(IF(kind = 'positions', struct(ts, seq, loc, user_id), NULL)))"
    )


def group_pings_by_batch(pings: DataFrame) -> DataFrame:
    """Return one row per route and batch, with its ping count and sorted array of pings."""
    batches = pings.groupBy("route", "batch").agg(collect_sorted_pings().alias("pings"))
    return batches.selectExpr(
        "route", "batch AS batch_start", "bigint(size(pings)) AS ping_count", "pings"
    )
