"""Transformations for the key-value counter store. Per-route keys have the form ``<counter>_on_route_<route>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.text import CANONICAL_NUMBER_PATTERN, parse_number
from tailback.operators.totals import TOTAL_COLUMNS

ON_ROUTE_KEY_INFIX = "_on_route_"
OPEN_INCIDENT_KEY = "incident"


def route_counters(store: DataFrame) -> DataFrame:
    """Pivot the store into one typed row per route that has a key. Missing or non-numeric counters are null."""
    counter_to_column = {
        **{name: name for name in TOTAL_COLUMNS},
        OPEN_INCIDENT_KEY: "open_loc",
    }
    pattern = rf"\A({'|'.join(counter_to_column)}){ON_ROUTE_KEY_INFIX}({CANONICAL_NUMBER_PATTERN})\z"
    entries = store.where(F.col("counter_key").rlike(pattern)).select(
        F.regexp_extract("counter_key", pattern, 1).alias("counter"),
        F.regexp_extract("counter_key", pattern, 2).cast("bigint").alias("route"),
        parse_number(F.col("counter_value")).alias("value"),
    )
    return entries.groupBy("route").agg(
        *[
            F.expr(f"max(IF(counter = '{counter}', value, NULL)) AS {name}")
            for counter, name in counter_to_column.items()
        ]
    )


def state_to_counters(state: DataFrame) -> DataFrame:
    """Convert route state to key-value rows. A counter is emitted only once a record affecting it has been accepted."""
    min_turns_by_counter = {
        "incidents_reported": 1,
        "users_total": 2,
        "users_affected": 2,
        "incidents_cleared": 3,
    }
    route_totals = state.where("turns > 0").selectExpr(
        "route",
        "open_loc",
        *[
            f"IF(turns >= {min_turns}, {name}, NULL) AS {name}"
            for name, min_turns in min_turns_by_counter.items()
        ],
    )
    entries = _build_counter_entries(route_totals).where("amount IS NOT NULL")
    return entries.selectExpr("counter_key", "string(amount) AS counter_value")


def with_consistency_flag(routes: DataFrame) -> DataFrame:
    """Add ``consistent``: whether the uncleared incident count is 1 when ``open_loc`` is set and 0 otherwise."""
    return routes.selectExpr(
        "*",
        "incidents_reported - incidents_cleared = int(open_loc IS NOT NULL) AS consistent",
    )


def audit_against_history(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each route's user counters against the snapshot in its latest history row.

    ``verdict`` is ``agrees`` if both counters match, and ``behind_history`` if counts have since been reset or
    lost. Higher counters yield ``ahead_of_history``, which indicates a missing history row, or
    ``ahead_with_incident_open``, where the open incident's users may explain the difference. If either side
    is missing, the verdict is ``no_counters`` or ``no_history``.
    """
    valid_history = history.dropna(
        subset=["tod", "route", "users_total", "users_affected"]
    )
    latest_history = valid_history.groupBy("route").agg(
        F.expr("max(struct(tod, users_total, users_affected)) AS latest")
    )
    verdict_sql = """
        CASE WHEN users_total IS NULL OR users_affected IS NULL THEN 'no_counters'
             WHEN latest IS NULL THEN 'no_history'
             WHEN users_total < latest.users_total OR users_affected < latest.users_affected THEN 'behind_history'
             WHEN users_total = latest.users_total AND users_affected = latest.users_affected THEN 'agrees'
             WHEN open_loc IS NOT NULL THEN 'ahead_with_incident_open'
             ELSE 'ahead_of_history'
        END"""
    return routes.join(latest_history, "route", "full").selectExpr(
        "route",
        "users_total",
        "users_affected",
        "latest.tod AS last_cleared",
        "latest.users_total AS history_total",
        "latest.users_affected AS history_affected",
        f"{verdict_sql} AS verdict",
    )


def compute_counter_changes(store: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the upserts and deletes that ``episodes`` produce for the store. A null ``counter_value`` is a delete.

    A key is written only if a record affecting it was accepted. Missing or unparseable counters
    start from zero. Affected users are counted using the legacy rule.
    """
    route_totals = episodes.groupBy("route").agg(
        F.expr("count(*) AS incidents_reported"),
        F.expr("nullif(count(clear_seq), 0) AS incidents_cleared"),
        F.expr("sum(users_total) AS users_total"),
        F.expr("sum(users_past) AS users_affected"),
        F.expr("max(IF(stage < 3, incident_loc, NULL)) AS open_loc"),
    )
    joined = (
        _build_counter_entries(route_totals)
        .where("amount IS NOT NULL OR NOT adds")
        .join(store, "counter_key", "left")
    )
    base_value = F.coalesce(
        F.when(F.col("adds"), parse_number(F.col("counter_value"))), F.lit(0)
    )
    return joined.select(
        "counter_key",
        (base_value + F.col("amount")).cast("string").alias("counter_value"),
    )


def counters_to_chart_series(store: DataFrame) -> DataFrame:
    """Return one chart series (``name``, ``data``) per key with a numeric value."""
    values = store.select(
        F.col("counter_key").alias("name"),
        parse_number(F.col("counter_value")).alias("value"),
    )
    return values.where("value IS NOT NULL").selectExpr("name", "array(value) AS data")


def _build_counter_entries(route_totals: DataFrame) -> DataFrame:
    """Unpivot route totals into an ``amount`` per key. ``adds`` is true for increments and false for overwrites."""
    stack_rows = [
        f"'{OPEN_INCIDENT_KEY}{ON_ROUTE_KEY_INFIX}' || route, open_loc, false",
        "'routes_affected', incidents_reported, true",
    ]
    stack_rows += [
        f"{key}, {name}, true"
        for name in TOTAL_COLUMNS
        for key in (f"'{name}'", f"'{name}{ON_ROUTE_KEY_INFIX}' || route")
    ]
    entries = route_totals.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (counter_key, amount, adds)"
    )
    return entries.groupBy("counter_key", "adds").agg(F.sum("amount").alias("amount"))
