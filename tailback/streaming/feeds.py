"""Input feeds for the streaming jobs. Each is decoded once and split into valid events and rejected rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tailback.functions.clock import is_within_lateness
from tailback.operators import log_records
from tailback.operators.events import (
    complete_pings,
    complete_reports,
    assign_batches,
    tally,
)
from tailback.operators.messages import (
    decode_topics,
    invalid_messages,
    filter_valid_messages,
)
from tailback.operators.queue import (
    invalid_records,
    parse_records,
    filter_valid_records,
)
from tailback.sources.event_log import read_log_stream
from tailback.sources.store import MetadataFile
from tailback.sources.tables import TOPICS
from tailback.streaming.run import Feed, StreamRun

_CLEANERS = {"pings": complete_pings, "incident_reports": complete_reports}

ARCHIVE_TABLES = tuple(_CLEANERS)


def build_topic_feed(run: StreamRun, source: str, interval: int) -> Feed:
    """Build a feed of messages from both topics, batched by broker time. Invalid messages go to ``quarantine``."""

    def to_events(df: DataFrame) -> DataFrame:
        return assign_batches(filter_valid_messages(df), "arrived_at", interval)

    decoded_df = decode_topics(
        *map(_repartition_for_parsing, run.streams(source, *TOPICS))
    )
    return Feed(decoded_df, to_events, "quarantine", invalid_messages)


def read_archive_stream(run: StreamRun, source: str, *table_names: str) -> DataFrame:
    """Union the given archive tables into a single stream, dropping input rows with nulls."""
    streams = [
        _CLEANERS[name](df)
        for name, df in zip(table_names, run.streams(source, *table_names))
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def build_timely_feed(archive_df: DataFrame, interval: int, lateness: int) -> Feed:
    """Build a feed of archive rows batched by event time. Rows outside the allowed lateness go to ``untimely``."""
    is_on_time = is_within_lateness(lateness)

    def to_events(df: DataFrame) -> DataFrame:
        return assign_batches(df.where(is_on_time), "ts", interval)

    return Feed(archive_df, to_events, "untimely", lambda df: df.where(~is_on_time))


def build_queue_feed(run: StreamRun, source: str) -> Feed:
    """Build a feed of queue records, with one batch per record. Invalid records go to ``quarantine``."""

    def to_events(df: DataFrame) -> DataFrame:
        return filter_valid_records(df).selectExpr("*", "seq AS batch")

    records_df = parse_records(
        *map(_repartition_for_parsing, run.streams(source, "raw_input"))
    )
    return Feed(records_df, to_events, "quarantine", invalid_records)


def build_log_feed(run: StreamRun, log_path: str) -> Feed:
    """Build a feed from a stored event log, with pings counted per segment. Invalid rows go to ``quarantine``."""

    def to_events(df: DataFrame) -> DataFrame:
        return tally(log_records.explode_log_events(log_records.filter_valid_rows(df)))

    run.backlog.watch("event_log", log_path)
    log_df = read_log_stream(
        run.spark,
        log_path,
        MetadataFile(run.spark, run.path("_log_start")),
        run.trigger_bytes,
    )
    return Feed(log_df, to_events, "quarantine", log_records.invalid_rows)


def _repartition_for_parsing(text: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing, since a micro-batch often contains only one file."""
    return text.repartition("seq")
