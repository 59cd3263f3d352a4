"""Build, correct and report on the history table, which has one row per cleared incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import CLOCK_FORMAT, DAY_FORMAT, time_slice
from tailback.operators.ordered import add_window_columns, top_n_per_group

# Maps each legacy count column in history to its source column in episodes.
LEGACY_COUNT_COLUMNS = {
    "users_total_as_coded": "lifetime_total",
    "users_affected_as_coded": "lifetime_past",
}

_CHART_COLUMNS = ("users_total", "users_affected")


def history_rows(
    episodes: DataFrame, *extra_columns: str, lifetime: bool = False
) -> DataFrame:
    """Return a history row per cleared episode, with the clear time, incident location and any ``extra_columns``.

    User counts are per incident by default. With ``lifetime``, they are the route's running totals under
    the legacy rule, matching stored history.
    """
    total_col, affected_col = (
        ("lifetime_total", "lifetime_past") if lifetime else _CHART_COLUMNS
    )
    return episodes.where("stage = 3").selectExpr(
        "clear_seq",
        "cleared_at AS tod",
        "route",
        "incident_loc AS loc",
        f"{total_col} AS users_total",
        f"{affected_col} AS users_affected",
        "duration",
        *extra_columns,
    )


def build_history_with_legacy_counts(episodes: DataFrame) -> DataFrame:
    """Build history with both per-incident counts and legacy counts, the latter named ``*_as_coded``."""
    return episodes.where("stage = 3").selectExpr(
        "route",
        "episode",
        "cleared_at AS tod",
        "incident_loc AS loc",
        "duration",
        "users_total",
        "users_affected",
        *[f"{source} AS {name}" for name, source in LEGACY_COUNT_COLUMNS.items()],
    )


def split_day_time(history: DataFrame) -> DataFrame:
    """Replace ``tod`` with date and 24-hour time string columns."""
    date_col = F.date_format("tod", DAY_FORMAT)
    time_col = F.date_format("tod", CLOCK_FORMAT)
    return history.select(
        date_col.alias("idate"), time_col.alias("itime"), *history.drop("tod").columns
    )


def aggregate_daily(dated_history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by ``idate``: the ``incidents`` count, any ``extra_aggs``, and the sum of every ``users_*`` column."""
    sums = [
        F.sum(name).alias(name)
        for name in dated_history.columns
        if name.startswith("users_")
    ]
    return dated_history.groupBy("idate").agg(
        F.count("*").alias("incidents"), *extra_aggs, *sums
    )


def aggregate_daily_corrected(history: DataFrame) -> DataFrame:
    """Aggregate by day the incidents with recoverable per-incident counts, alongside the sums of all stored rows."""
    per_incident = derive_per_incident_counts(history).selectExpr(
        "tod", "own_total AS users_total", "own_affected AS users_affected"
    )
    corrected_daily = aggregate_daily(split_day_time(per_incident)).withColumnRenamed(
        "idate", "day"
    )
    legacy_columns = [f"{name} AS {name}_as_coded" for name in _CHART_COLUMNS]
    stored_daily = aggregate_daily(split_day_time(history)).selectExpr(
        "idate", *legacy_columns
    )
    joined = stored_daily.join(corrected_daily, F.expr("idate = day"), "left")
    return joined.selectExpr(
        "idate",
        "coalesce(incidents, 0) AS incidents",
        *_CHART_COLUMNS,
        *LEGACY_COUNT_COLUMNS,
    )


def build_chart_series(daily_totals: DataFrame) -> DataFrame:
    """Build the two history chart series, aligned with the dates in ``categories``."""
    valid_days = daily_totals.where("idate IS NOT NULL").fillna(0, list(_CHART_COLUMNS))
    chart = valid_days.agg(
        F.sort_array(F.collect_list(F.struct("idate", *_CHART_COLUMNS))).alias("days")
    )
    stack_args = ", ".join(
        f"'{name}', days.idate, days.{name}" for name in _CHART_COLUMNS
    )
    return chart.selectExpr(
        f"stack({len(_CHART_COLUMNS)}, {stack_args}) AS (name, categories, data)"
    )


def derive_per_incident_counts(history: DataFrame) -> DataFrame:
    """Derive per-incident counts from cumulative counters, treating any decrease as a counter reset."""
    deduplicated = history.dropna(subset=["tod", "route", *_CHART_COLUMNS]).distinct()
    with_previous = add_window_columns(
        deduplicated,
        ["route"],
        ["tod", *_CHART_COLUMNS, "loc", "duration"],
        time_slice("tod"),
        totals={"step": F.lit(1)},
        previous={"earlier": F.struct(*_CHART_COLUMNS)},
    )
    reset_condition = "earlier IS NULL OR users_total < earlier.users_total OR users_affected < earlier.users_affected"
    return with_previous.withColumn("restarted", F.expr(reset_condition)).selectExpr(
        "route",
        "step",
        "tod",
        "loc",
        "duration",
        *_CHART_COLUMNS,
        "restarted",
        "users_total - IF(restarted, 0, earlier.users_total) AS own_total",
        "users_affected - IF(restarted, 0, earlier.users_affected) AS own_affected",
    )


def rank_routes_by_incident_duration(history: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` routes by total incident duration, with their share of the monthly total."""
    valid_history = history.where("tod IS NOT NULL AND route IS NOT NULL")
    route_totals = valid_history.groupBy(
        F.trunc("tod", "month").alias("month_start"), "route"
    ).agg(
        F.count("*").alias("incidents"),
        F.expr("coalesce(sum(duration), 0) AS total_duration"),
    )
    monthly_totals = route_totals.groupBy("month_start").agg(
        F.sum("total_duration").alias("in_month")
    )
    order_by = [F.desc("total_duration"), F.desc("incidents"), F.asc("route")]
    top_routes = top_n_per_group(route_totals, ["month_start"], order_by, top_n).join(
        monthly_totals, "month_start"
    )
    duration_share = F.try_divide("total_duration", "in_month").alias("duration_share")
    return top_routes.select(
        "month_start", "place", "route", "incidents", "total_duration", duration_share
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` whose row differs between two tables, with ``old`` and ``new`` structs (null if absent)."""
    value_struct = F.struct(*new_df.drop(key).columns)
    joined = old_df.select(key, value_struct.alias("old")).join(
        new_df.select(key, value_struct.alias("new")), key, "full"
    )
    return joined.where("NOT old <=> new")


def compute_net_changes(changes: DataFrame, key: str, order_col: str) -> DataFrame:
    """Collapse successive :func:`diff_rows` results into one net change per key.

    The outcome is ``inserted``, ``updated`` or ``deleted``. Deleted rows keep their old values.
    """
    net_changes = changes.groupBy(key).agg(
        F.min_by("old", order_col).alias("old"), F.max_by("new", order_col).alias("new")
    )
    outcome_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
    changed_rows = net_changes.where("NOT old <=> new").selectExpr(
        key, f"{outcome_expr} AS outcome", "coalesce(new, old) AS shown"
    )
    return changed_rows.select(key, "outcome", "shown.*")
