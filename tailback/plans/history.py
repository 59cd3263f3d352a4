"""Reporting jobs over the incident history table.

Each job reads ``hist_traffic`` from ``source``, or the table at ``history``: an analyser-managed table, plain
Parquet, or a ``jdbc:...#table`` warehouse table. ``since`` and ``until`` filter it to a date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators import history as reports
from tailback.session import resolve_target_dir
from tailback.sources.history import (
    DailyReport,
    HistoryTable,
    JdbcHistoryTable,
    read_history,
)
from tailback.sources.store import save_table


def history_day_time(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    history: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Export history to the ``day_time`` table, splitting each clear timestamp into date and time columns."""
    day_time = reports.split_day_time(
        read_history(spark, source, history, since, until)
    )
    return save_table(day_time, f"{resolve_target_dir(spark, target)}/day_time")


def history_daily_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    history: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Refresh the ``day_time`` table and sum its total and affected user counts by day, without correction."""
    day_time = history_day_time(
        spark, source, target, history=history, since=since, until=until
    )
    return reports.aggregate_daily(day_time).drop("incidents")


def refresh_daily_report(
    spark: SparkSession,
    history: str,
    target: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Incrementally refresh the ``daily`` report from an analyser-managed history table, and return the full report.

    Re-aggregates only the days with rows added or removed since the last refresh, plus those in the given date range.
    """
    if not (table := HistoryTable(spark, history)).exists():
        raise FileNotFoundError(
            f"No analyser has written a history table at {history}."
        )
    return DailyReport(spark, f"{target}/daily", table).refresh(since, until)


def history_chart_series(
    spark: SparkSession,
    source: str,
    *,
    history: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return the daily totals as two date-aligned series for the history chart."""
    day_time = reports.split_day_time(
        read_history(spark, source, history, since, until)
    )
    return reports.build_chart_series(reports.aggregate_daily(day_time))


def history_per_incident(
    spark: SparkSession,
    source: str,
    *,
    history: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Derive per-incident user counts as the delta between the lifetime counters of a route's consecutive rows."""
    per_incident = reports.derive_per_incident_counts(
        read_history(spark, source, history, None, until)
    ).drop("users_total", "users_affected")
    return per_incident.where(F.col("tod") >= since) if since else per_incident


def history_daily_corrected(
    spark: SparkSession,
    source: str,
    *,
    history: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return total and affected users per day, without double counting earlier incidents.

    History rows store cumulative lifetime counters, so summing them makes each day include all previous days.
    This report sums per-incident counts instead. It also includes the uncorrected daily report's totals, which
    count duplicate and incomplete rows too.
    """
    daily_totals = reports.aggregate_daily_corrected(
        read_history(spark, source, history, None, until)
    )
    return daily_totals.where(F.col("idate") >= since) if since else daily_totals


def history_worst_routes(
    spark: SparkSession,
    source: str,
    *,
    history: str | None = None,
    since: date | None = None,
    until: date | None = None,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` routes per month, ranked by the total duration of their cleared incidents."""
    return reports.rank_routes_by_incident_duration(
        read_history(spark, source, history, since, until), places
    )


def history_to_warehouse(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str,
    since: date,
    until: date,
    history: str | None = None,
) -> DataFrame:
    """Insert the history rows in a date range that are missing from an existing warehouse table, and return them.

    A failed run is therefore safe to rerun. The warehouse table has no unique key, so a task that is retried
    after committing can still insert duplicates.
    """
    table = JdbcHistoryTable.at(spark, warehouse)
    missing_rows = read_history(spark, source, history, since, until).exceptAll(
        table.read(since, until)
    )
    missing_rows = save_table(missing_rows, resolve_target_dir(spark, None))
    table.append(missing_rows)
    return missing_rows
