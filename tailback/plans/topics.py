"""Batch jobs that publish, decode and analyse the two raw JSON topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.clock import BATCH_SECONDS
from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators import messages
from tailback.operators.episodes import measure_episodes, with_lifetime_counts
from tailback.operators.events import (
    complete_pings,
    complete_reports,
    assign_batches,
    tally,
)
from tailback.operators.history import (
    aggregate_daily,
    build_history_with_legacy_counts,
    split_day_time,
)
from tailback.operators.log_records import explode_log_events, to_ungrouped_log
from tailback.operators.totals import (
    build_counter_series,
    compute_network_totals,
    compute_route_totals,
)
from tailback.plans.inputs import read_decoded_topics
from tailback.session import checkpoint, resolve_target_dir
from tailback.sources import kafka
from tailback.sources.store import LogTable, save_table
from tailback.sources.tables import (
    INCIDENT_TOPIC,
    POSITION_TOPIC,
    SCHEMAS,
    read_for_parsing,
    read_table,
    get_table_path,
)


def publish_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the archived pings and reports as JSON messages and return the published messages.

    ``target`` is a Kafka location, or a directory that the topic jobs can then use as their source.
    This job is not idempotent: a rerun publishes every message again. Incomplete rows are skipped.
    """
    target = resolve_target_dir(spark, target)

    def publish(topic: str, encoded_df: DataFrame) -> DataFrame:
        if kafka.is_kafka(target):
            kafka.send_messages(encoded_df, target, topic)
        else:
            topic_table = LogTable(spark, get_table_path(target, topic), SCHEMAS[topic])
            encoded_df = topic_table.read(topic_table.append(encoded_df))
        return encoded_df.selectExpr(
            f"'{topic}' AS topic", "seq", "partition_num AS msg_key", "payload"
        )

    positions_df = messages.encode_positions(
        complete_pings(read_table(spark, source, "pings"))
    )
    incidents_df = messages.encode_incidents(
        complete_reports(read_table(spark, source, "incident_reports"))
    )
    return publish(POSITION_TOPIC, positions_df).unionByName(
        publish(INCIDENT_TOPIC, incidents_df)
    )


def ingest_positions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decode the position topic into the ``pings`` table and write invalid messages to ``rejected_pings``."""
    decoded = messages.decode_positions(read_for_parsing(spark, source, POSITION_TOPIC))
    return _ingest(
        decoded, target, "pings", ["seq", "route", "loc", "user_id", "ts", "arrived_at"]
    )


def ingest_incidents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decode the incident topic into the ``reports`` table and write invalid messages to ``rejected_reports``."""
    decoded = messages.decode_incidents(read_for_parsing(spark, source, INCIDENT_TOPIC))
    return _ingest(
        decoded,
        target,
        "reports",
        ["seq", "route", "loc", "ts", "kind", "duration", "arrived_at"],
    )


def rejected_messages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write invalid messages from both topics to the ``quarantine`` table, with their rejection reason."""
    rejected_df = messages.invalid_messages(read_decoded_topics(spark, source))
    return save_table(rejected_df, f"{resolve_target_dir(spark, target)}/quarantine")


def current_counter_series(
    spark: SparkSession,
    source: str,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Compute the chart series for current users and incidents from the raw topics."""
    events_df = assign_batches(
        messages.filter_valid_messages(read_decoded_topics(spark, source)),
        "arrived_at",
        interval,
    )
    episodes_df = measure_episodes(checkpoint(tally(events_df)), distance)
    return build_counter_series(
        compute_network_totals(compute_route_totals(episodes_df))
    )


def topics_to_daily_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    interval: int = BATCH_SECONDS,
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Run the end-to-end pipeline once, from the raw topics to daily counts of total and affected users.

    Overwrites the ``quarantine``, ``event_log``, ``history`` and ``daily`` tables. Each stage reads the persisted
    output of the previous one. The event log has one row per ping, so row size does not grow with traffic volume.
    """
    target = resolve_target_dir(spark, target)
    decoded = checkpoint(read_decoded_topics(spark, source))
    save_table(messages.invalid_messages(decoded), f"{target}/quarantine")
    events_df = assign_batches(
        messages.filter_valid_messages(decoded), "arrived_at", interval
    )
    log_df = save_table(to_ungrouped_log(events_df), f"{target}/event_log")
    episodes_df = with_lifetime_counts(
        measure_episodes(explode_log_events(log_df), distance)
    )
    history_df = save_table(
        build_history_with_legacy_counts(episodes_df), f"{target}/history"
    )
    return save_table(aggregate_daily(split_day_time(history_df)), f"{target}/daily")


def _ingest(
    decoded: DataFrame, target: str | None, name: str, columns: list[str]
) -> DataFrame:
    target = resolve_target_dir(decoded.sparkSession, target)
    decoded = checkpoint(decoded)
    save_table(messages.invalid_messages(decoded), f"{target}/rejected_{name}")
    return save_table(
        messages.filter_valid_messages(decoded).select(*columns), f"{target}/{name}"
    )
