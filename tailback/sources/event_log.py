"""The persisted event log, written by the streaming job and consumed by the analyser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.session import set_utc_timezone
from tailback.sources.store import LogTable, MetadataFile, LogPart
from tailback.sources.tables import SCHEMAS, read_table_stream


def open_event_log(spark: SparkSession, path: str) -> LogTable:
    """Open the event log at ``path``, which does not need to exist yet."""
    set_utc_timezone(spark)
    return LogTable(spark, path, SCHEMAS["event_log"])


def read_log_stream(
    spark: SparkSession, path: str, start_metadata: MetadataFile, trigger_bytes: int
) -> DataFrame:
    """Stream each log row exactly once, even if the log is compacted while the stream runs.

    On its first run, a consumer records the current compacted part in ``start_metadata``. It reads only that part
    and the parts appended after it. Plain Parquet files in ``path`` are read unfiltered.
    """
    if not start_metadata.read():
        compacted_parts = [
            part for part in open_event_log(spark, path).parts() if part.edition
        ]
        start_metadata.write((compacted_parts or [LogPart(-1, -1)])[0]._asdict())
    start_part = LogPart(**start_metadata.read())
    part_dir = F.regexp_extract("_metadata.file_path", r"/(part=[^/]+)/[^/]+\z", 1)
    is_after_start = (
        F.substring_index(part_dir, "=", -1).try_cast("bigint") > start_part.last
    )
    return read_table_stream(spark, path, "event_log", trigger_bytes).where(
        part_dir.isin("", start_part.name) | is_after_start
    )
