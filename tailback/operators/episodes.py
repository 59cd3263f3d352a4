"""Build episodes, which link each accepted incident to its counted ping batch and its clear report.

Each episode is one row, keyed by ``route`` and ``episode``:

* ``stage`` is the number of its three records accepted so far, and ``prior_stage`` the number
  already accepted by a previous run;
* ``opened_batch``, ``incident_seq``, ``incident_loc`` and ``opened_at`` come from the incident;
* ``counted_batch``, ``positions_seq`` and ``first_ts`` come from the ping batch;
* ``cleared_batch``, ``clear_seq``, ``cleared_at`` and ``duration`` come from the clear report;
* ``users_total`` counts the batch's pings, ``users_affected`` those just behind the incident and
  ``users_past`` those beyond it. A commuter who sent two pings is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.rules import ALERT_DISTANCE, is_behind, is_past
from tailback.operators.events import event_log, filter_pings
from tailback.operators.joins import can_broadcast
from tailback.operators.lifecycle import KINDS, get_accepted_records
from tailback.operators.ordered import add_window_columns
from tailback.session import checkpoint

USER_COUNT_COLUMNS = ("users_total", "users_affected", "users_past")

_EPISODE_COLUMNS_BY_KIND = {
    "incident": {
        "opened_batch": "batch",
        "incident_seq": "seq",
        "incident_loc": "loc",
        "opened_at": "ts",
    },
    "positions": {"counted_batch": "batch", "positions_seq": "seq", "first_ts": "ts"},
    "clear": {
        "cleared_batch": "batch",
        "clear_seq": "seq",
        "cleared_at": "ts",
        "duration": "duration",
    },
}
_EPISODES_PER_SLICE = 10_000


def find_episodes(events: DataFrame) -> DataFrame:
    """Build episodes from batched events, without user counts."""
    return pair_records_into_episodes(get_accepted_records(event_log(events)))


def measure_episodes(events: DataFrame, distance: int = ALERT_DISTANCE) -> DataFrame:
    """Build episodes from batched events, including user counts."""
    return with_user_counts(find_episodes(events), filter_pings(events), distance)


def pair_records_into_episodes(
    accepted_records: DataFrame, open_episodes: DataFrame | None = None
) -> DataFrame:
    """Group accepted records into episodes, merging in any ``open_episodes`` from a previous run."""
    columns = [
        f"IF(kind = '{kind}', {source}, NULL) AS {name}"
        for kind, column_mapping in _EPISODE_COLUMNS_BY_KIND.items()
        for name, source in column_mapping.items()
    ]
    partial_episodes = accepted_records.selectExpr(
        "route",
        "episode",
        "int((turns - 1) % 3 + 1) AS stage",
        "0 AS prior_stage",
        *columns,
    )
    return _merge_partial_episodes(partial_episodes, open_episodes)


def with_user_counts(
    episodes: DataFrame, pings: DataFrame, distance: int = ALERT_DISTANCE
) -> DataFrame:
    """Add user counts from each episode's counted ping batch, or nulls if it has no batch yet.

    Individual pings are never shuffled: either the batches are broadcast, or the pings are
    pre-aggregated by segment.
    """
    episodes = checkpoint(episodes)
    batches = get_counted_batches(episodes).drop("incident_seq")
    if can_broadcast(batches):
        batches = F.broadcast(batches)
    else:
        pings = _count_pings_by_segment(pings)
    count_exprs = [
        count.alias(name) for name, count in _user_count_aggregates(distance).items()
    ]
    return _merge_partial_episodes(
        episodes,
        pings.join(batches, ["route", "batch"])
        .groupBy("route", "episode")
        .agg(*count_exprs),
    )


def with_incremental_user_counts(
    episodes: DataFrame,
    pings: DataFrame,
    distance: int = ALERT_DISTANCE,
    pre_aggregated: bool = False,
) -> DataFrame:
    """Add user counts to episodes, falling back to any counts from a previous run.

    This variant does not checkpoint, which suits a streaming trigger: it has few enough pings to shuffle by segment.
    Pings that are ``pre_aggregated`` by segment are shuffled only for the join.
    """
    segment_counts = (
        pings.select("route", "batch", "loc", "copies")
        if pre_aggregated
        else _count_pings_by_segment(pings)
    )
    segment_counts = segment_counts.withColumnRenamed("batch", "counted_batch")
    count_exprs = [
        F.coalesce(count, F.max(name)).alias(name)
        for name, count in _user_count_aggregates(distance).items()
    ]
    joined = episodes.join(segment_counts, ["route", "counted_batch"], "left")
    return joined.groupBy(*episodes.drop(*USER_COUNT_COLUMNS).columns).agg(*count_exprs)


def get_counted_batches(episodes: DataFrame) -> DataFrame:
    """Return the ``route`` and ``batch`` counted for each episode, with its incident columns."""
    counted_episodes = episodes.where("counted_batch IS NOT NULL")
    return counted_episodes.selectExpr(
        "route", "counted_batch AS batch", "episode", "incident_seq", "incident_loc"
    )


def with_lifetime_counts(
    episodes: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add the per-route running totals ``lifetime_total`` and ``lifetime_past`` to each episode.

    Totals start from the route's ``users_total`` and ``users_past`` in ``initial_state``, defaulting to zero.
    """
    column_mapping = {"lifetime_total": "users_total", "lifetime_past": "users_past"}
    totals = {name: F.col(source) for name, source in column_mapping.items()}
    running_totals = add_window_columns(
        episodes,
        ["route"],
        ["episode"],
        F.expr(f"episode DIV {_EPISODES_PER_SLICE}"),
        totals,
    )
    if initial_state is None:
        return running_totals
    running_totals = running_totals.join(
        initial_state.select(
            "route", F.struct(*column_mapping.values()).alias("opening")
        ),
        "route",
        "left",
    )
    adjusted_totals = {
        name: F.expr(f"{name} + coalesce(opening.{source}, 0)")
        for name, source in column_mapping.items()
    }
    return running_totals.withColumns(adjusted_totals).drop("opening")


def transitions(episodes: DataFrame) -> DataFrame:
    """Return one row per newly accepted record, with the state of its episode after that record."""
    new_stages = episodes.where("stage > prior_stage").selectExpr(
        "*", "explode(sequence(prior_stage, stage - 1)) AS code"
    )
    return new_stages.selectExpr(
        "route",
        "episode",
        f"array{KINDS}[code] AS kind",
        "3 * episode - 2 + code AS turns",
        "array(opened_batch, counted_batch, cleared_batch)[code] AS batch",
        "array(incident_seq, positions_seq, clear_seq)[code] AS seq",
        "incident_seq",
        "incident_loc",
        "opened_at",
        *[f"IF(code >= 1, {name}, NULL) AS {name}" for name in USER_COUNT_COLUMNS],
        *[
            f"IF(code = 2, {name}, NULL) AS {name}"
            for name in ("cleared_at", "duration")
        ],
    )


def _count_pings_by_segment(pings: DataFrame) -> DataFrame:
    return pings.groupBy("route", "batch", "loc").agg(F.sum("copies").alias("copies"))


def _user_count_aggregates(distance: int) -> dict[str, Column]:
    conditions = (F.lit(True), is_behind(distance), is_past())
    return {
        name: F.sum(F.col("copies") * condition.cast("int"))
        for name, condition in zip(USER_COUNT_COLUMNS, conditions)
    }


def _merge_partial_episodes(
    partial_episodes: DataFrame, extra_rows: DataFrame | None
) -> DataFrame:
    """Merge partial rows, whose unpopulated columns are null, into one row per episode."""
    if extra_rows is not None:
        partial_episodes = partial_episodes.unionByName(
            extra_rows, allowMissingColumns=True
        )
    keys = ("route", "episode")
    return partial_episodes.groupBy(*keys).agg(
        *[
            F.expr(f"max({name}) AS {name}")
            for name in partial_episodes.columns
            if name not in keys
        ]
    )
