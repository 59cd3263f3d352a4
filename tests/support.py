"""Helpers for writing small input tables and comparing results."""

import json
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tailback.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us"),
}
_DDL_FIELD_PATTERN = re.compile(r"(\w+):? (\w+)(?:<STRUCT<(.*)>>)?")


def at(time_of_day, day="2025-03-05"):
    """Return the datetime for ``time_of_day`` on ``day``."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def ping(seq, route, loc, user_id, ts, arrived_at=None):
    """Build a ``pings`` row. ``arrived_at`` defaults to the event time ``ts``."""
    return {
        "seq": seq,
        "route": route,
        "loc": loc,
        "user_id": user_id,
        "ts": ts,
        "arrived_at": arrived_at or ts,
    }


def report(seq, route, loc, occur_clear, ts, duration=0, arrived_at=None):
    """Build an ``incident_reports`` row. ``arrived_at`` defaults to the event time ``ts``."""
    base_fields = {"seq": seq, "route": route, "loc": loc, "ts": ts}
    return {
        **base_fields,
        "occur_clear": occur_clear,
        "duration": duration,
        "arrived_at": arrived_at or ts,
    }


def message(row):
    """Serialize a ping or incident report as a raw topic row with a JSON payload."""
    if "user_id" in row:
        field_to_column = {
            "user_route_num": "route",
            "user_loc": "loc",
            "user_id": "user_id",
        }
    else:
        field_to_column = {
            "incident_route_num": "route",
            "incident_loc": "loc",
            "occur_clear": "occur_clear",
            "accident_duration": "duration",
        }
    payload = {
        field: None if row[column] is None else str(row[column])
        for field, column in {**field_to_column, "ts": "ts"}.items()
    }
    return {
        "seq": row["seq"],
        "partition_num": 0,
        "arrived_at": row["arrived_at"],
        "payload": json.dumps(payload),
    }


def make_log_row(*events):
    """Build an ``event_log`` row from one incident report, or from pings with the same route and batch."""
    first_event = events[0]
    arrived_at = min(event["arrived_at"] for event in events)
    batch_start = arrived_at.replace(second=arrived_at.second // 4 * 4, microsecond=0)
    row = {
        "route": first_event["route"],
        "batch_start": batch_start,
        "arrived_at": arrived_at,
    }
    if "occur_clear" in first_event:
        return {
            **first_event,
            **row,
            "kind": {1: "incident", 0: "clear"}.get(
                first_event["occur_clear"], "other"
            ),
        }
    pings = sorted(events, key=lambda event: (event["ts"], event["seq"]))
    seq = min(event["seq"] for event in events)
    return {
        **row,
        "kind": "positions",
        "seq": seq,
        "ts": pings[0]["ts"],
        "pings": pings,
    }


def write_tables(output_dir, **tables):
    """Append one Parquet file to every input table, empty unless rows are given, and return the directory."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(_parse_arrow_fields(ddl))
        path = Path(output_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        file_index = len(list(path.glob("*.parquet")))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema), path / "_incoming"
        )
        (path / "_incoming").rename(path / f"{file_index}.parquet")
    return str(output_dir)


def run_sql(sql, source_dir):
    """Run DuckDB SQL over the input tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_row_counts(result):
    """Collect a DataFrame or Arrow table into a multiset of row tuples, with timestamps as naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(_round_if_float(row) for row in table.to_pylist())


def assert_rows_equal(df, expected):
    """Assert that a DataFrame contains exactly the ``expected`` tuples, in any order."""
    assert collect_row_counts(df) == Counter(_round_if_float(row) for row in expected)


def assert_matches_sql(df, sql, source_dir):
    """Assert that a DataFrame has the same columns and rows as the result of ``sql``, and return the row count."""
    expected = run_sql(sql, source_dir)
    assert df.columns == expected.column_names
    actual_counts = collect_row_counts(df)
    expected_counts = collect_row_counts(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])
    return expected.num_rows


def _parse_arrow_fields(ddl):
    return [
        (
            name,
            (
                pa.list_(pa.struct(_parse_arrow_fields(struct_ddl)))
                if struct_ddl
                else _ARROW_TYPES[type_name]
            ),
        )
        for name, type_name, struct_ddl in _DDL_FIELD_PATTERN.findall(ddl)
    ]


def _round_if_float(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
