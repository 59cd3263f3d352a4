"""Persist incident lifecycle state in tables across triggers and runs.

Keyed state in Spark's state store would send all of a route's events through a single task. Storing
the state in a table with one row per route lets each trigger use the sliced batch operators instead,
and makes the state queryable while the stream is running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators import route_state
from tailback.operators.episodes import (
    with_incremental_user_counts,
    pair_records_into_episodes,
    transitions,
    with_lifetime_counts,
)
from tailback.operators.events import event_log, filter_pings
from tailback.operators.lifecycle import run_lifecycle
from tailback.session import checkpoint
from tailback.sources.store import RevisionLogTable, StateTable

LogAndPingsFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Step:
    """Processing step ``number``, covering the batches in ``scope`` up to position ``until`` (exclusive).

    A batch's position is its start in epoch seconds, or a queued record's ``seq``. ``scope`` is a SQL predicate on
    ``position`` and ``route`` that sets each route's lower bound. ``fresh`` holds the events not yet processed.
    If any are late, their routes are reprocessed from the affected batches onward: ``earlier`` holds the previously
    processed events for those batches, and their results from step ``redoes`` onward are replaced.
    """

    number: int
    scope: str
    until: int
    fresh: DataFrame
    earlier: DataFrame
    redoes: int | None = None

    @property
    def events(self) -> DataFrame:
        """The union of the new and previously processed events."""
        return self.fresh.union(self.earlier)

    def where(self, condition: str) -> Step:
        """Return a copy of this step with its events filtered by ``condition``."""
        return replace(
            self,
            fresh=self.fresh.where(condition),
            earlier=self.earlier.where(condition),
        )

    def replaced(self, table: RevisionLogTable) -> DataFrame | None:
        """Return the rows earlier steps published to ``table`` for this step's batches, or None if not reprocessing."""
        if self.redoes is None:
            return None
        return table.standing(self.redoes, self.number).where(self.scope)

    def publish(self, table: RevisionLogTable, df: DataFrame) -> None:
        """Write the rows of ``df`` whose ``batch`` is in this step, replacing earlier results for those batches."""
        positioned_df = df.withColumn("position", F.col("batch").cast("bigint"))
        in_scope_df = positioned_df.where(self.scope).where(f"position < {self.until}")
        table.revise(in_scope_df, self.number, self.replaced(table))

    def published(self, table: RevisionLogTable) -> DataFrame:
        """Read back the table's results for this step's batches."""
        first_step = self.number if self.redoes is None else self.redoes
        return table.standing(first_step, self.number + 1).where(self.scope)


class StepResult(NamedTuple):
    """The result of one step: its initial state, its labelled log and its accepted transitions."""

    opening: DataFrame
    lifecycle: DataFrame
    accepted: DataFrame

    def incidents(self) -> DataFrame:
        """Return the incidents that were open at any point during the step."""
        columns = ("route", "episode", "incident_seq", "incident_loc", "opened_at")
        opened_df = self.accepted.where("kind = 'incident'").select(*columns)
        return (
            route_state.get_open_episodes(self.opening)
            .select(*columns)
            .union(opened_df)
        )

    def cleared(self) -> DataFrame:
        """Return the episodes cleared during the step, each with the ``batch`` of its clear event."""
        clears_df = self.accepted.where("kind = 'clear'")
        return clears_df.selectExpr(
            "*", "3 AS stage", "seq AS clear_seq", "position AS batch"
        )

    def cleared_with_lifetime_counts(self) -> DataFrame:
        """Return the cleared episodes with the route's cumulative counts at each clear event."""
        return with_lifetime_counts(
            self.cleared(), route_state.get_counts_at_last_clear(self.opening)
        )


class RouteTracker:
    """Maintains the route state table at ``path`` and its changelog in the ``_transitions`` subdirectory.

    If ``distance`` is None, users are not counted. ``to_log`` converts events into a log and its pings.
    Set ``tallied`` for pre-aggregated events when only transitions and counts are needed. Pings are then not
    re-aggregated by segment, and the labelled log omits repeated records that can never be accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        distance: int | None = ALERT_DISTANCE,
        to_log: LogAndPingsFn = lambda events_df: (
            event_log(events_df),
            filter_pings(events_df),
        ),
        tallied: bool = False,
    ):
        self.table = StateTable(spark, path, route_state.STATE_SCHEMA, ["route"])
        self.transitions = RevisionLogTable(
            spark, f"{path}/_transitions", route_state.TRANSITION_SCHEMA
        )
        self._distance = distance
        self._to_log = to_log
        self._tallied = tallied

    def advance(self, step: Step) -> StepResult:
        """Run the lifecycle over a step's batches, and upsert the state of the routes that have events in them.

        Idempotent: it reads the tables as of before the step, so a retry returns the same result and writes nothing.
        """
        state_df = self.table.read(before=step.number)
        if (superseded_df := step.replaced(self.transitions)) is not None:
            state_df = checkpoint(
                route_state.roll_back_state(
                    state_df, superseded_df, *self._to_log(step.earlier)
                )
            )
        log_df, pings_df = self._to_log(step.events)
        lifecycle_df = run_lifecycle(log_df, state_df, skip_repeats=self._tallied)
        episodes_df = pair_records_into_episodes(
            lifecycle_df.where("accepted"), route_state.get_open_episodes(state_df)
        )
        if self._distance is not None:
            episodes_df = with_incremental_user_counts(
                episodes_df, pings_df, self._distance, self._tallied
            )
        step.publish(self.transitions, transitions(episodes_df))
        accepted_df = step.published(self.transitions)
        self.table.upsert(
            route_state.compute_updated_state(state_df, accepted_df, log_df, pings_df),
            step.number,
        )
        return StepResult(state_df, lifecycle_df, accepted_df)

    def tidy(self, num_recent: int) -> None:
        """Delete old state versions and compact small parts of the transitions table."""
        self.table.tidy(num_recent)
        self.transitions.tidy(num_recent)
