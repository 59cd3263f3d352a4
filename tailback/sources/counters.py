"""Reader for the current counters and open incidents in any supported storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.operators.counters import state_to_counters
from tailback.sources.store import load_table, read_stored_schema
from tailback.sources.tables import read_table


def read_counters(spark: SparkSession, source: str, location: str | None) -> DataFrame:
    """Read counter key-value pairs from ``location``, defaulting to ``counter_store`` in ``source``.

    ``location`` can be plain Parquet, the queue analyser's ``counters`` table, or any job's ``route_state`` table.
    """
    schema = read_stored_schema(spark, location) if location else None
    if schema is None:
        return read_table(spark, source, "counter_store", location)
    if "route" in schema.names:
        return state_to_counters(load_table(spark, location, ["route"]))
    return load_table(spark, location, ["counter_key"])
