"""SparkSession setup and helpers for the shared directory that holds intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every AQE stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams run the same plans on every trigger; these two settings avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# RocksDB keeps streaming state off-heap, and changelog checkpointing uploads only each trigger's changes.
CLUSTER_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tailback", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``conf``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONFIG, **(conf or {})})
        .getOrCreate()
    )
    if not _is_local(spark):
        for key, value in CLUSTER_STATE_STORE_CONFIG.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC, since the feeds' timezone-naive timestamps are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the session within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case it gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tailback-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_target_dir(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if set, otherwise a unique path under the shared directory."""
    return target or f"{get_shared_dir(spark).rstrip('/')}/tailback-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
