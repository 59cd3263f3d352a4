"""Batch jobs that read the analyser's queue of text records without consuming it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators.counters import compute_counter_changes, route_counters
from tailback.operators.episodes import (
    pair_records_into_episodes,
    with_lifetime_counts,
    with_user_counts,
)
from tailback.operators.history import history_rows
from tailback.operators.lifecycle import get_accepted_records
from tailback.operators.queue import (
    invalid_records,
    parse_records,
    queue_log,
    explode_record_pings,
    filter_valid_records,
)
from tailback.session import checkpoint, resolve_target_dir
from tailback.sources.history import HISTORY_COLUMNS, DailyReport, HistoryTable
from tailback.sources.store import Folder, StateTable, save_table
from tailback.sources.tables import (
    SCHEMAS,
    read_for_parsing,
    read_table,
    get_table_path,
)


def queue_to_event_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid records to the typed table ``queue_log`` and the rest to ``quarantine``; return one row per record."""
    target = resolve_target_dir(spark, target)
    records, quarantined = _parse_and_quarantine(
        read_for_parsing(spark, source, "raw_input"), target
    )
    valid_records = filter_valid_records(records).withColumn(
        "ping_count", F.array_size("pings").cast("bigint")
    )
    log = save_table(valid_records, f"{target}/queue_log")
    return log.drop("pings").unionByName(
        quarantined.selectExpr("seq", "'invalid' AS kind"), allowMissingColumns=True
    )


def unnest_queue_positions(spark: SparkSession, source: str) -> DataFrame:
    """Explode the queue's valid ping batches into one row per ping."""
    return explode_record_pings(
        parse_records(read_for_parsing(spark, source, "raw_input"))
    )


def analyse_queue_to_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    queue: str | None = None,
    store: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Append a history row for each incident cleared in the queue, and return the full history.

    New rows accumulate on top of the counter store's lifetime counters, using the legacy rule. The history table
    is initialised from ``hist_traffic`` if it does not exist. Appends are idempotent per queue and clear record.
    ``queue``, ``store`` and ``history`` override the default locations under ``source`` and ``target``.
    """
    target = resolve_target_dir(spark, target)
    table = HistoryTable(spark, history or f"{target}/history")
    if not table.exists():
        table.revise(read_table(spark, source, "hist_traffic"), 0)
    _append_history(spark, table, source, target, queue, store)
    return table.read().select(*HISTORY_COLUMNS)


def history_report_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    queue: str | None = None,
    store: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Append the queue's cleared incidents to history, and incrementally refresh the ``daily`` report.

    The history table and report are initialised from ``hist_traffic`` if they do not exist. After that, only days
    with new rows are re-aggregated. Returns the full report, where ``appended`` counts the rows from the queue.
    """
    target = resolve_target_dir(spark, target)
    table = HistoryTable(spark, history or f"{target}/history")
    report = DailyReport(spark, f"{target}/daily", table)
    if not table.exists():
        table.revise(read_table(spark, source, "hist_traffic"), 0)
        report.refresh()
    _append_history(spark, table, source, target, queue, store)
    return report.refresh()


def analyse_queue_to_counters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    queue: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Upsert the queue's counter changes into ``counters``, a copy of the counter store, and return that table.

    The job is idempotent: new values are computed from the counter store's initial state, so a rerun
    writes the same values instead of double counting.
    """
    target = resolve_target_dir(spark, target)
    episodes = _build_queue_episodes(
        read_for_parsing(spark, source, "raw_input", queue), target
    )
    initial_counters = read_table(spark, source, "counter_store", store)

    table = StateTable(
        spark, f"{target}/counters", SCHEMAS["counter_store"], ["counter_key"]
    )
    table.replace(initial_counters, version=0)
    table.upsert(
        compute_counter_changes(initial_counters, episodes),
        deleted="counter_value IS NULL",
    )
    return table.read()


def _append_history(
    spark: SparkSession,
    table: HistoryTable,
    source: str,
    target: str,
    queue: str | None,
    store: str | None,
) -> None:
    episodes = _build_queue_episodes(
        read_for_parsing(spark, source, "raw_input", queue), target
    )
    initial_counters = route_counters(read_table(spark, source, "counter_store", store))
    episodes = with_lifetime_counts(
        episodes, initial_counters.withColumnRenamed("users_affected", "users_past")
    )
    queue_uri = Folder(spark, queue or get_table_path(source, "raw_input")).uri()
    table.append_new(history_rows(episodes, lifetime=True), queue_uri)


def _parse_and_quarantine(queue: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Parse the queue once and write invalid records to ``quarantine``. Return (all records, quarantined records)."""
    records = checkpoint(parse_records(queue))
    return records, save_table(invalid_records(records), f"{target}/quarantine")


def _build_queue_episodes(queue: DataFrame, target: str) -> DataFrame:
    records, _ = _parse_and_quarantine(queue, target)
    log, pings = queue_log(records)
    return with_user_counts(
        pair_records_into_episodes(get_accepted_records(log)), pings
    )
