"""Per-route state for processing new events incrementally.

State is updated by *transitions*, the records that the lifecycle accepts. Each transition includes
everything known about its episode at that point, so the same rows can also roll the state back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.operators.episodes import USER_COUNT_COLUMNS
from tailback.operators.lifecycle import KINDS

STATE_SCHEMA = """
    route BIGINT, expects STRING, incidents_reported BIGINT, incidents_cleared BIGINT, dropped BIGINT,
    turns BIGINT, records BIGINT, pings BIGINT, users_total BIGINT, users_affected BIGINT, users_past BIGINT,
    open_seq BIGINT, open_loc BIGINT, open_since TIMESTAMP, open_total BIGINT, open_affected BIGINT, open_past BIGINT
"""
TRANSITION_SCHEMA = """
    route BIGINT, episode BIGINT, kind STRING, turns BIGINT, seq BIGINT,
    incident_seq BIGINT, incident_loc BIGINT, opened_at TIMESTAMP,
    users_total BIGINT, users_affected BIGINT, users_past BIGINT, cleared_at TIMESTAMP, duration BIGINT
"""

_COUNTER_COLUMNS = ("turns", "records", "pings", *USER_COUNT_COLUMNS)
# Maps each open-incident state column to its episode column. All are null when no incident is open.
_OPEN_INCIDENT_COLUMNS = {
    "open_seq": "incident_seq",
    "open_loc": "incident_loc",
    "open_since": "opened_at",
    "open_total": "users_total",
    "open_affected": "users_affected",
    "open_past": "users_past",
}


def get_open_episodes(state_df: DataFrame) -> DataFrame:
    """Return the episodes that are still open in ``state_df``."""
    return state_df.where("turns % 3 != 0").selectExpr(
        "route",
        "incidents_reported AS episode",
        "int(turns % 3) AS stage",
        "int(turns % 3) AS prior_stage",
        *[
            f"{state_col} AS {episode_col}"
            for state_col, episode_col in _OPEN_INCIDENT_COLUMNS.items()
        ],
    )


def get_counts_at_last_clear(state_df: DataFrame) -> DataFrame:
    """Return each route's ``users_total`` and ``users_past`` as of its last clear."""
    return state_df.selectExpr(
        "route",
        *[
            f"users_{suffix} - coalesce(open_{suffix}, 0) AS users_{suffix}"
            for suffix in ("total", "past")
        ],
    )


def compute_updated_state(
    state_df: DataFrame,
    transitions_df: DataFrame,
    log_df: DataFrame,
    pings_df: DataFrame,
) -> DataFrame:
    """Return the state of each route in ``log_df`` after applying that log, its pings and its transitions."""
    return (
        _apply_state_delta(state_df, transitions_df, log_df, pings_df, 1)
        .where("moved")
        .drop("moved")
    )


def roll_back_state(
    state_df: DataFrame,
    transitions_df: DataFrame,
    log_df: DataFrame,
    pings_df: DataFrame,
) -> DataFrame:
    """Return the state of all routes before the latest ``log_df``, its pings and its transitions were applied."""
    return _apply_state_delta(state_df, transitions_df, log_df, pings_df, -1).drop(
        "moved"
    )


def _apply_state_delta(
    state_df: DataFrame,
    transitions_df: DataFrame,
    log_df: DataFrame,
    pings_df: DataFrame,
    sign: int,
) -> DataFrame:
    """Apply (``sign`` = 1) or revert (``sign`` = -1) changes to the counters and the open incident.

    The open incident is taken from after the last transition when applying, and from before the
    first when reverting.
    """
    stage_sql = "turns % 3" if sign > 0 else "(turns - 1) % 3"
    open_incident_exprs = [
        f"IF({stage_sql} > {int(episode_col in USER_COUNT_COLUMNS)}, {episode_col}, NULL) AS {state_col}"
        for state_col, episode_col in _OPEN_INCIDENT_COLUMNS.items()
    ]
    input_dfs = [
        state_df.selectExpr(
            "route",
            *_COUNTER_COLUMNS,
            *_OPEN_INCIDENT_COLUMNS,
            f"{-1 << 63} AS distance",
        ),
        log_df.selectExpr("route", f"{sign} * copies AS records", "true AS moved"),
        pings_df.selectExpr("route", f"{sign} * copies AS pings"),
        transitions_df.selectExpr(
            "route",
            f"{sign} AS turns",
            *[
                f"IF(kind = 'positions', {sign} * {name}, 0) AS {name}"
                for name in USER_COUNT_COLUMNS
            ],
            *open_incident_exprs,
            f"{sign} * turns AS distance",
        ),
    ]
    grouped_by_route = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    ).groupBy("route")
    return grouped_by_route.agg(
        F.bool_or("moved").alias("moved"),
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTER_COLUMNS],
        *[
            F.expr(f"max_by({name}, distance) AS {name}")
            for name in _OPEN_INCIDENT_COLUMNS
        ],
    ).selectExpr(
        "*",
        f"array{KINDS}[int(turns % 3)] AS expects",
        "(turns + 2) DIV 3 AS incidents_reported",
        "turns DIV 3 AS incidents_cleared",
        "records - turns AS dropped",
    )
