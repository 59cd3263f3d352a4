"""Resolve road lookup requests in bulk. Each request specifies its route in ``route_arg``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import SLICE_SECONDS
from tailback.functions.rules import format_road_status
from tailback.functions.text import parse_route, glob_to_regex
from tailback.operators.counters import (
    ON_ROUTE_KEY_INFIX,
    OPEN_INCIDENT_KEY,
    counters_to_chart_series,
)
from tailback.operators.ordered import asof_join, add_window_columns

_USER_COUNTER_PATTERN = rf"\Ausers_(?:total|affected){ON_ROUTE_KEY_INFIX}"


def match_globs(
    globs: DataFrame, texts: DataFrame, glob_col: str, text_col: str
) -> DataFrame:
    """Join glob patterns to the strings they fully match, without a cross join.

    Each string is indexed by its exact value and by all its prefixes and suffixes. A pattern without
    wildcards joins on the exact value; any other joins on the longer of its literal prefix and suffix.
    Only the resulting candidates are tested against the full pattern.
    """
    index_keys_expr = f"""
        concat(array('=' || {text_col}),
               transform(sequence(0, length({text_col})), n -> '<' || left({text_col}, n)),
               transform(sequence(0, length({text_col})), n -> '>' || right({text_col}, n)))"""
    indexed_texts = texts.selectExpr("*", f"explode({index_keys_expr}) AS _anchor")

    prefix = F.regexp_extract(glob_col, r"\A[^*?\[]*", 0)
    suffix = F.reverse(F.regexp_extract(F.reverse(glob_col), r"\A[^*?\]]*", 0))
    join_key_expr = f"""
        CASE WHEN _head = {glob_col} THEN '=' || _head
             WHEN length(_head) >= length(_tail) THEN '<' || _head
             ELSE '>' || _tail
        END"""
    parsed_globs = globs.withColumns(
        {"_head": prefix, "_tail": suffix, "_regex": glob_to_regex(F.col(glob_col))}
    )
    candidates = parsed_globs.withColumn("_anchor", F.expr(join_key_expr)).join(
        indexed_texts, "_anchor"
    )
    return candidates.where(F.regexp_like(text_col, "_regex")).select(
        *globs.columns, *texts.columns
    )


def resolve_counter_lookups(lookups: DataFrame, counter_store: DataFrame) -> DataFrame:
    """Return the user counters of every route matching a lookup's pattern. Each distinct pattern is matched once."""
    counters = counters_to_chart_series(counter_store).where(
        F.col("name").rlike(_USER_COUNTER_PATTERN)
    )
    counters = counters.withColumn(
        "route_text", F.regexp_replace("name", _USER_COUNTER_PATTERN, "")
    )
    matches = match_globs(
        lookups.select("route_arg").distinct(), counters, "route_arg", "route_text"
    )
    return lookups.join(matches, "route_arg").select("lookup_id", "name", "data")


def resolve_condition_lookups(
    lookups: DataFrame, counter_store: DataFrame
) -> DataFrame:
    """Look up each road's condition in the counter store, using its keys and values verbatim."""
    prefix = OPEN_INCIDENT_KEY + ON_ROUTE_KEY_INFIX
    open_incidents = counter_store.where(F.col("counter_key").startswith(prefix))
    open_incidents = open_incidents.selectExpr(
        f"substring(counter_key, {len(prefix) + 1}) AS route_arg",
        "counter_value AS loc",
    )
    results = lookups.join(open_incidents, "route_arg", "left")
    return results.select(
        "lookup_id",
        "route_arg",
        "loc",
        format_road_status("route_arg", "loc").alias("roadtext"),
    )


def resolve_condition_lookups_asof(
    lookups: DataFrame, accepted_records: DataFrame
) -> DataFrame:
    """Look up each road's condition as of ``asked_at``, using the latest report accepted up to that time."""
    condition_changes = accepted_records.where("kind != 'positions'").selectExpr(
        "route",
        "ts AS asked_at",
        "turns",
        "struct(IF(kind = 'incident', loc, NULL) AS loc, IF(kind = 'incident', ts, NULL) AS opened_at) AS condition",
    )
    route_lookups = lookups.withColumn("route", parse_route(F.col("route_arg")))
    results = asof_join(
        route_lookups,
        condition_changes,
        key="route",
        time="asked_at",
        order="turns",
        value="condition",
    )
    return results.select(
        "lookup_id",
        "condition.*",
        format_road_status("route_arg", "condition.loc").alias("roadtext"),
    )


def resolve_lookups_from_state(
    lookups: DataFrame, initial_state: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Resolve counter and condition lookups against route state as of the start of each request's ``batch``.

    ``initial_state`` is the state before all requests, and ``transitions`` holds the transitions since, each with
    the ``position`` of its batch. Each pattern is matched once and each route's state is computed once per batch,
    regardless of the number of requests.
    """
    lookups = lookups.selectExpr(
        "lookup_id", "endpoint", "route_arg", "bigint(batch) AS position"
    )
    count_columns = ("users_total", "users_affected")
    state_changes = transitions.selectExpr(
        "route",
        "position",
        "turns",
        "struct(IF(kind = 'clear', NULL, incident_loc) AS open_loc) AS road",
        *[
            f"IF(kind = 'positions', {name}, 0) AS added_{name}"
            for name in count_columns
        ],
    ).union(
        initial_state.selectExpr(
            "route", "NULL", "turns", "struct(open_loc)", *count_columns
        )
    )

    counter_lookups = lookups.where("endpoint = 'curr'")
    routes_with_counts = (
        state_changes.where("added_users_total > 0")
        .selectExpr("route", "string(route) AS route_text")
        .distinct()
    )
    matches = match_globs(
        counter_lookups.select("route_arg").distinct(),
        routes_with_counts,
        "route_arg",
        "route_text",
    )
    condition_lookups = lookups.where("endpoint = 'conditions'").withColumn(
        "route", parse_route(F.col("route_arg"))
    )
    route_lookups = condition_lookups.unionByName(
        counter_lookups.join(matches.drop("route_text"), "route_arg")
    )

    # The ordering relies on nulls sorting first: the initial state has a null position, and requests have null turns.
    lookup_keys = route_lookups.select("route", "position").dropna().distinct()
    states = add_window_columns(
        state_changes.unionByName(lookup_keys, allowMissingColumns=True),
        ["route"],
        ["position", "turns"],
        F.expr(f"coalesce(position DIV {SLICE_SECONDS}, {-1 << 63})"),
        totals={name: F.col(f"added_{name}") for name in count_columns},
        previous={"held": F.col("road")},
    )
    results = route_lookups.join(
        states.where("turns IS NULL"), ["route", "position"], "left"
    )
    is_counter_lookup = F.col("endpoint") == "curr"
    return results.where(~is_counter_lookup | (F.col("users_total") > 0)).select(
        "lookup_id",
        F.when(is_counter_lookup, F.col("route")).alias("route"),
        F.when(
            ~is_counter_lookup, format_road_status("route_arg", "held.open_loc")
        ).alias("roadtext"),
        *[F.when(is_counter_lookup, F.col(name)).alias(name) for name in count_columns],
        F.col("position").alias("batch"),
    )
