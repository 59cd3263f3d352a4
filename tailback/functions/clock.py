"""Timestamp bucketing, arithmetic and formats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Batch interval for counting pings.
BATCH_SECONDS = 4
# Maximum difference between event time and arrival time for a row to count as on time.
LATENESS_SECONDS = 10 * MINUTE
# Time range that one task processes for a single route or user. Does not affect results.
SLICE_SECONDS = 10 * MINUTE

DAY_FORMAT = "yyyy-MM-dd"
CLOCK_FORMAT = "HH:mm:ss"
TIME_FORMAT = f"{DAY_FORMAT} {CLOCK_FORMAT}"


def floor_timestamp(column: str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    if seconds < 1:
        raise ValueError(f"A period must last at least one second, not {seconds}.")
    epoch_expr = f"unix_seconds({column})"
    return F.expr(f"timestamp_seconds({epoch_expr} - pmod({epoch_expr}, {seconds:d}))")


def time_slice(column: str) -> Column:
    """Return a timestamp's time bucket, for operators that must not process all rows of a key at once."""
    return floor_timestamp(column, SLICE_SECONDS)


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal."""
    return F.expr(f"TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def epoch_seconds(day: date) -> int:
    """Return midnight UTC on ``day`` in seconds since the epoch."""
    return (day - date(1970, 1, 1)).days * DAY


def add_seconds(column: str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.expr(f"timestampadd(SECOND, {seconds:d}, {column})")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.expr(f"unix_seconds({end}) - unix_seconds({start})")


def is_within_lateness(lateness: int = LATENESS_SECONDS) -> Column:
    """Check whether the event time ``ts`` is within ``lateness`` seconds of ``arrived_at``, in either direction."""
    return F.expr(
        f"abs(unix_micros(arrived_at) - unix_micros(ts)) <= {lateness * 1_000_000:d}"
    )


def is_weekend(column: str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(column) >= 5
