"""Input readers shared by most batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.operators.events import classify_events, complete_pings, assign_batches
from tailback.operators.messages import decode_topics
from tailback.sources.tables import TOPICS, read_for_parsing, read_table


def read_archive_pings(spark: SparkSession, source: str) -> DataFrame:
    """Read the archived pings, dropping incomplete rows."""
    return complete_pings(read_table(spark, source, "pings"))


def read_archive_events(spark: SparkSession, source: str, interval: int) -> DataFrame:
    """Read the archived pings and reports, drop incomplete rows, and assign batches by event time."""
    events = classify_events(
        read_table(spark, source, "pings"),
        read_table(spark, source, "incident_reports"),
    )
    return assign_batches(events, "ts", interval)


def read_decoded_topics(spark: SparkSession, source: str) -> DataFrame:
    """Read and decode all messages from both stored topics, flagging invalid ones."""
    return decode_topics(*[read_for_parsing(spark, source, topic) for topic in TOPICS])
