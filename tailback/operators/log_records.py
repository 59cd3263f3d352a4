"""The storage and interchange format of the event log: one row per report, plus rows with arrays of pings.

A route's batch can be *split* across several rows that form one logical record. This keeps the log
append-only: a writer never has to wait for a batch's last ping or update a row that may have been read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.episodes import find_episodes
from tailback.operators.events import collect_sorted_pings, filter_pings, filter_reports
from tailback.operators.joins import broadcast_if_small
from tailback.session import checkpoint

_BATCH_KEYS = ["route", "batch_start"]
_MIN_AGG_COLUMNS = ("seq", "ts", "arrived_at")
_COLUMNS = (
    "seq",
    "kind",
    "route",
    "batch_start",
    "ts",
    "arrived_at",
    "loc",
    "duration",
    "pings",
)
_IS_VALID = """(
    CASE WHEN kind IN ('incident', 'clear') THEN loc IS NOT NULL AND duration IS NOT NULL
         WHEN kind = 'positions' THEN size(pings) > 0 AND NOT exists(
             pings, ping -> ping.ts IS NULL OR ping.seq IS NULL OR ping.loc IS NULL OR ping.user_id IS NULL)
    END) IS TRUE"""


def filter_valid_rows(log: DataFrame) -> DataFrame:
    """Return reports with a location and duration, and rows with a non-empty ping array that has no null fields."""
    return log.where(_IS_VALID)


def invalid_rows(log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, for quarantine."""
    return log.where(f"NOT ({_IS_VALID})")


def to_ungrouped_log(events: DataFrame) -> DataFrame:
    """Convert batched events to a log with one row per ping, which avoids a shuffle."""
    pings = F.expr("IF(kind = 'positions', array(struct(ts, seq, loc, user_id)), NULL)")
    columns = {
        "batch_start": F.col("batch"),
        "loc": F.expr("IF(kind = 'positions', NULL, loc)"),
        "pings": pings,
    }
    return events.withColumns(columns).select(*_COLUMNS)


def to_grouped_log(events: DataFrame) -> DataFrame:
    """Convert batched events to a log with pings grouped into one row per route and batch."""
    batches = _aggregate_by_batch(
        filter_pings(events).withColumnRenamed("batch", "batch_start"),
        collect_sorted_pings(),
    )
    return to_ungrouped_log(filter_reports(events)).unionByName(
        batches, allowMissingColumns=True
    )


def explode_log_events(log: DataFrame) -> DataFrame:
    """Explode valid log rows into batched events. Each ping keeps its ``loc``; other fields come from the row."""
    return log.selectExpr(
        "route",
        "batch_start AS batch",
        "kind",
        "arrived_at AS clock",
        "seq",
        "ts",
        "IF(kind = 'positions', NULL, duration) AS duration",
        "1L AS copies",
        "explode(IF(kind = 'positions', pings.loc, array(loc))) AS loc",
    )


def merge_split_batches(log: DataFrame) -> DataFrame:
    """Compact each batch of a valid log into one row with sorted pings. Only split batches are re-aggregated."""
    ping_rows = filter_pings(log).drop("loc", "duration")
    split_keys = broadcast_if_small(
        checkpoint(
            ping_rows.groupBy(*_BATCH_KEYS).count().where("count > 1").drop("count")
        )
    )
    unsplit_batches = ping_rows.join(split_keys, _BATCH_KEYS, "left_anti").withColumn(
        "pings", F.sort_array("pings")
    )
    pings_agg = F.sort_array(F.flatten(F.collect_list("pings")))
    merged_batches = _aggregate_by_batch(
        ping_rows.join(split_keys, _BATCH_KEYS, "left_semi"), pings_agg
    )
    return filter_reports(log).unionByName(
        unsplit_batches.unionByName(merged_batches), allowMissingColumns=True
    )


def filter_unexpired_rows(log: DataFrame, cutoff: Column) -> DataFrame:
    """Return the rows of a valid log at or after ``cutoff``, plus the rows of episodes still open at that time.

    Replaying only these rows leaves every route in the same state as replaying the full log.
    """
    before_cutoff = log.where(F.col("batch_start") < cutoff)
    events = before_cutoff.selectExpr(
        "*", "batch_start AS batch", "arrived_at AS clock", "1L AS copies"
    )
    open_episode_keys = (
        find_episodes(events)
        .where("stage < 3")
        .selectExpr(
            "route",
            "stack(2, opened_batch, true, incident_seq, counted_batch, false, 0L) AS (batch_start, opens, report)",
        )
    )
    candidates = before_cutoff.where("kind != 'clear'").selectExpr(
        "*", "kind = 'incident' AS opens", "IF(kind = 'incident', seq, 0L) AS report"
    )
    open_episode_rows = candidates.join(
        broadcast_if_small(checkpoint(open_episode_keys)),
        open_episode_keys.columns,
        "left_semi",
    )
    return log.where(F.col("batch_start") >= cutoff).union(
        open_episode_rows.select(*log.columns)
    )


def _aggregate_by_batch(df: DataFrame, pings_agg: Column) -> DataFrame:
    return df.groupBy("kind", *_BATCH_KEYS).agg(
        *[F.min(name).alias(name) for name in _MIN_AGG_COLUMNS],
        pings_agg.alias("pings"),
    )
