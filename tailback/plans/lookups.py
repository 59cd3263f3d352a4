"""Jobs that resolve route lookups and query the counter store.

Counters are read from ``counter_store`` in the source, or from the table at ``store`` if given. ``store`` can also
point to the ``counters`` or ``route_state`` table of an analyser, even while it is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.clock import BATCH_SECONDS
from tailback.operators.counters import (
    audit_against_history,
    route_counters,
    counters_to_chart_series,
    with_consistency_flag,
)
from tailback.operators.events import event_log
from tailback.operators.lifecycle import get_accepted_records
from tailback.operators.lookups import (
    resolve_condition_lookups,
    resolve_condition_lookups_asof,
    resolve_counter_lookups,
)
from tailback.operators.totals import TOTAL_COLUMNS
from tailback.plans.inputs import read_archive_events
from tailback.session import resolve_target_dir
from tailback.sources.counters import read_counters
from tailback.sources.history import read_history
from tailback.sources.store import save_table
from tailback.sources.tables import read_table


def route_counter_lookup(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Resolve each lookup of the user counters for a route or a route pattern such as ``4*``."""
    return resolve_counter_lookups(
        _requests(spark, source, "curr"), read_counters(spark, source, store)
    )


def road_conditions(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Resolve each road condition lookup against the open incidents in the counter store."""
    return resolve_condition_lookups(
        _requests(spark, source, "conditions"), read_counters(spark, source, store)
    )


def road_conditions_asof(
    spark: SparkSession, source: str, *, interval: int = BATCH_SECONDS
) -> DataFrame:
    """Resolve each road condition lookup against the archive, as of the request timestamp."""
    accepted_df = get_accepted_records(
        event_log(read_archive_events(spark, source, interval))
    )
    return resolve_condition_lookups_asof(
        _requests(spark, source, "conditions"), accepted_df
    )


def stored_counter_series(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Return the chart series for current users and incidents from the counter store."""
    return counters_to_chart_series(
        read_counters(spark, source, store).where(
            F.col("counter_key").isin(*TOTAL_COLUMNS)
        )
    )


def counters_to_route_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    store: str | None = None,
) -> DataFrame:
    """Convert the counter store to the typed ``route_counters`` table, flagging routes with inconsistent counters."""
    routes_df = with_consistency_flag(
        route_counters(read_counters(spark, source, store))
    )
    return save_table(routes_df, f"{resolve_target_dir(spark, target)}/route_counters")


def counter_store_audit(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Reconcile each route's stored user counters with history before an analyser resumes from them."""
    routes_df = route_counters(read_counters(spark, source, store))
    return audit_against_history(
        routes_df, read_history(spark, source, history, None, None)
    )


def _requests(spark: SparkSession, source: str, endpoint: str) -> DataFrame:
    return (
        read_table(spark, source, "route_lookups")
        .where(F.col("endpoint") == endpoint)
        .drop("endpoint")
    )
