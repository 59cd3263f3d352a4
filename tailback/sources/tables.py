"""Input table schemas and readers. Table ``name`` is stored as the file or directory ``name.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback.session import set_utc_timezone
from tailback.sources.store import Folder

# The topic names double as the names of their stored tables.
POSITION_TOPIC = "user_pos"
INCIDENT_TOPIC = "user_accident"
TOPICS = (POSITION_TOPIC, INCIDENT_TOPIC)

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MESSAGE_SCHEMA = "seq BIGINT, partition_num INT, arrived_at TIMESTAMP, payload STRING"

SCHEMAS = {
    POSITION_TOPIC: _MESSAGE_SCHEMA,
    INCIDENT_TOPIC: _MESSAGE_SCHEMA,
    "pings": "seq BIGINT, route BIGINT, loc BIGINT, user_id STRING, ts TIMESTAMP, arrived_at TIMESTAMP",
    "incident_reports": (
        "seq BIGINT, route BIGINT, loc BIGINT, ts TIMESTAMP, occur_clear INT, duration BIGINT, "
        "arrived_at TIMESTAMP"
    ),
    "raw_input": "seq BIGINT, record_text STRING",
    "hist_traffic": (
        "tod TIMESTAMP, route BIGINT, loc BIGINT, users_total BIGINT, users_affected BIGINT, duration BIGINT"
    ),
    "counter_store": "counter_key STRING, counter_value STRING",
    "route_lookups": "lookup_id BIGINT, asked_at TIMESTAMP, endpoint STRING, route_arg STRING",
    "roads": "route BIGINT, loc_start BIGINT, loc_end BIGINT",
    "event_log": (
        "seq BIGINT, kind STRING, route BIGINT, batch_start TIMESTAMP, ts TIMESTAMP, arrived_at TIMESTAMP, loc BIGINT, "
        "duration BIGINT, pings ARRAY<STRUCT<ts: TIMESTAMP, seq: BIGINT, loc: BIGINT, user_id: STRING>>"
    ),
}


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``input_dir``."""
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, input_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema. ``path`` overrides its default location in ``input_dir``."""
    set_utc_timezone(spark)
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(path or get_table_path(input_dir, name))
        .select(*schema.names)
    )


def read_table_stream(
    spark: SparkSession, path: str, name: str, trigger_bytes: int
) -> DataFrame:
    """Stream the files at ``path``, about ``trigger_bytes`` per micro-batch. The path does not have to exist yet."""
    set_utc_timezone(spark)
    # The file source requires a directory or a glob. A glob with one alternative also matches a single file.
    path_glob = re.sub(r"([^/]+)/*\Z", r"{\1}", str(path))
    # Without maxFileAge, Spark ignores new files whose modification time is over a week before the latest file's.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": trigger_bytes,
        "maxFileAge": "100000d",
    }
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path_glob)


def read_for_parsing(
    spark: SparkSession, input_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read a raw text table, repartitioning it if it is too small for the scan to use all cores."""
    df = read_table(spark, input_dir, name, path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, path or get_table_path(input_dir, name)).size()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, "seq") if is_small else df
