"""Persist a stream's events in a table, process finalized batches, and reprocess batches that receive late data.

A watermark drops late events and cannot be moved back once a backlog has been processed. Here, a dropped
clear event would leave a road blocked permanently. Each trigger's events are persisted instead, so results
depend only on the events, regardless of arrival order or how they were split across triggers and runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.sources.store import LogTable, MetadataFile
from tailback.streaming.tracker import Step

# Sentinel positions below and above those of any batch.
BEGINNING, END = -1 << 64, 1 << 64

# Routes with late events are tracked by bucket, so the list stays bounded regardless of the number of routes.
_ROUTE_GROUP = "pmod(route, 4096)"

# Slightly above a default trigger's volume, so that buffered events cannot make a step run out of memory.
_STEP_EVENTS_PER_CORE = 3_000_000


@dataclass(frozen=True)
class BatchTiming:
    """When a job's batches are finalized and which time range its results depend on, in seconds.

    ``wait``
        How far past a batch every feed with data in a trigger must be before the batch is finalized. An idle
        feed does not block progress, while a feed with a backlog limits it. 0 disables waiting.
    ``reach``
        How long after its last event a job can still produce results.
    ``memory``
        The lookback window: how long before a result's batch the events it depends on can start.
    ``by_route``
        Whether a result depends only on its own route, so that a late event does not affect other routes.
    """

    wait: int = 0
    reach: int = 0
    memory: int = 0
    by_route: bool = True


class _TriggerOffset(NamedTuple):
    """The ``highest`` position and total ``rows`` stored through ``trigger``, and the ``steps`` completed before it."""

    trigger: int = -1
    highest: int = BEGINNING
    rows: int = 0
    steps: int = 0


@dataclass
class _Progress:
    """Persisted progress: batches before ``frontier`` have been processed with events up to the offset ``analysed``.

    Events stored since then start at position ``lowest``, finalize the batches before ``finished``, and are late
    for the route buckets in ``late_groups``. ``until`` is the end position of the in-progress step, if any.
    Events before ``horizon`` may have expired.
    """

    marks: list[_TriggerOffset] = field(default_factory=lambda: [_TriggerOffset()])
    analysed: _TriggerOffset = _TriggerOffset()
    steps: int = 0
    frontier: int = BEGINNING
    lowest: int = END
    finished: int = BEGINNING
    late_groups: list[int] = field(default_factory=list)
    until: int | None = None
    horizon: int = BEGINNING

    def __post_init__(self) -> None:
        self.marks, self.analysed = [
            _TriggerOffset(*offset) for offset in self.marks
        ], _TriggerOffset(*self.analysed)

    def mark_before(self, position: int) -> _TriggerOffset:
        """Return the latest trigger offset up to which all stored events are before ``position``."""
        return max(
            (offset for offset in self.marks if offset.highest < position),
            default=self.marks[0],
        )


class Journal:
    """The ``events`` table in a job's ``folder``, whose batches are passed to ``analyse`` in steps.

    After a failure, the failed step is retried before any other step runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        timing: BatchTiming,
        analyse: Callable[[Step], object],
    ):
        storage_schema = StructType(
            [*schema, *StructType.fromDDL("position BIGINT, trigger BIGINT")]
        )
        self._events = LogTable(
            spark, f"{folder}/events", storage_schema, sort_by=["position"]
        )
        self._too_late = LogTable(spark, f"{folder}/too_late", schema)
        self._note = MetadataFile(spark, f"{folder}/events/_progress")
        self._progress = _Progress(**self._note.read())
        self._timing, self._analyse = timing, analyse
        self._step_events = (
            _STEP_EVENTS_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def store(self, events: DataFrame, trigger_id: int) -> None:
        """Idempotently append a trigger's batched events. Events for expired batches go to ``too_late``."""
        self._finish_step()
        progress = self._progress
        latest_offset = self._progress.marks[-1]
        if trigger_id <= latest_offset.trigger:
            return
        events = events.selectExpr(
            "*", "bigint(batch) AS position", f"{trigger_id:d}L AS trigger"
        )
        if progress.horizon > BEGINNING:
            self._too_late.append(
                events.where(f"position < {progress.horizon}"), trigger_id
            )
            events = events.where(f"position >= {progress.horizon}")
        self._events.append(events, trigger_id)

        by_feed = self._events.read(since=trigger_id).groupBy(
            F.expr("IF(kind = 'clear', 'incident', kind)")
        )
        stats_aggs = (
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.count("*").alias("rows"),
        )
        late_buckets_agg = F.expr(
            f"collect_set(IF(position < {progress.frontier}, {_ROUTE_GROUP}, NULL)) AS late"
        )
        feed_stats = by_feed.agg(*stats_aggs, late_buckets_agg).collect()
        max_position = max([latest_offset.highest, *(feed.high for feed in feed_stats)])
        progress.marks.append(
            _TriggerOffset(
                trigger_id,
                max_position,
                latest_offset.rows + sum(feed.rows for feed in feed_stats),
                progress.steps,
            )
        )
        if feed_stats:
            stream_position = (
                min(feed.high for feed in feed_stats)
                if self._timing.wait
                else max_position
            )
            progress.finished = max(
                progress.finished, stream_position - self._timing.wait + 1
            )
            progress.lowest = min(progress.lowest, *(feed.low for feed in feed_stats))
            progress.late_groups = sorted(
                set(progress.late_groups).union(*(feed.late for feed in feed_stats))
            )
        self._note.write(asdict(progress))

    def is_worth_a_step(self) -> bool:
        """Return whether a step would reprocess no more events than have been stored since the last step.

        Deferring costlier steps keeps backlog processing linear, even if the files are completely out of order.
        """
        progress = self._progress
        reprocess_count = (
            progress.analysed.rows - progress.mark_before(progress.lowest).rows
        )
        return (
            progress.lowest >= progress.frontier
            or reprocess_count <= progress.marks[-1].rows - progress.analysed.rows
        )

    def advance(self, earliest_unread: int = END) -> None:
        """Process late events and finalized batches, except those that input from ``earliest_unread`` on can affect."""
        progress = self._progress
        complete_until = earliest_unread - self._timing.wait
        if progress.steps or complete_until > progress.lowest:
            self._analyse_until(min(progress.finished, complete_until))

    def drain(self, to_the_end: bool) -> None:
        """Once no feed has a backlog, advance based on the furthest feed, or process everything if ``to_the_end``."""
        if (latest_offset := self._progress.marks[-1]).rows:
            self._analyse_until(
                latest_offset.highest
                + 1
                + (self._timing.reach if to_the_end else -self._timing.wait)
            )

    def expire(self, seconds: int) -> None:
        """Expire events whose batches were finalized more than ``seconds`` ago."""
        progress = self._progress
        progress.horizon = max(
            progress.horizon,
            min(progress.finished, progress.frontier, progress.lowest) - seconds,
        )
        self._note.write(asdict(progress))
        last_expired_trigger = progress.mark_before(
            progress.horizon - self._timing.memory
        ).trigger
        self._events.expire(
            [part for part in self._events.parts() if part.last <= last_expired_trigger]
        )

    def tidy(self, num_recent: int) -> None:
        """Compact small parts and drop the trigger offsets that no longer fall on a part boundary."""
        self._events.tidy(num_recent)
        self._too_late.tidy(num_recent)
        offsets = self._progress.marks
        boundary_triggers = {
            offsets[0].trigger,
            offsets[-1].trigger,
            *(part.last for part in self._events.parts()),
        }
        offsets[:] = [
            offset for offset in offsets if offset.trigger in boundary_triggers
        ]

    def _analyse_until(self, until: int) -> None:
        self._finish_step()
        progress = self._progress
        if until > progress.frontier or progress.lowest < progress.frontier:
            for step_end in [*self._stops_before(until), max(until, progress.frontier)]:
                progress.until = step_end
                self._note.write(asdict(progress))
                self._finish_step()

    def _stops_before(self, until: int) -> list[int]:
        """Return the positions that split the events between the frontier and ``until`` into steps of bounded size."""
        progress = self._progress
        processed_offset = progress.mark_before(progress.frontier)
        if progress.marks[-1].rows - processed_offset.rows <= self._step_events:
            return []
        pending_df = self._events.read(processed_offset.trigger + 1).where(
            f"position >= {progress.frontier} AND position < {until}"
        )
        if (num_steps := math.ceil(pending_df.count() / self._step_events)) <= 1:
            return []
        split_points = F.percentile_approx(
            "position", [step / num_steps for step in range(1, num_steps)]
        )
        return sorted(set(pending_df.agg(split_points).first()[0]))

    def _finish_step(self) -> None:
        progress = self._progress
        if progress.until is None:
            return
        self._analyse(self._step())
        progress.steps, progress.analysed = progress.steps + 1, progress.marks[-1]
        progress.frontier, progress.until = progress.until, None
        progress.lowest, progress.late_groups = END, []
        self._note.write(asdict(progress))

    def _step(self) -> Step:
        progress = self._progress
        since = min(progress.lowest, progress.frontier)
        first_new_trigger = progress.analysed.trigger + 1
        is_processed = (
            f"trigger < {first_new_trigger} AND position < {progress.frontier}"
        )
        first_pending_trigger = progress.mark_before(progress.frontier).trigger + 1
        new_df = self._events.read(min(first_pending_trigger, first_new_trigger)).where(
            f"position < {progress.until} AND NOT ({is_processed})"
        )

        lookback_start = since - self._timing.memory
        first_lookback_trigger = (
            progress.mark_before(lookback_start).trigger + 1
            if lookback_start < progress.frontier
            else first_new_trigger
        )
        processed_df = (
            self._events.read(first_lookback_trigger, first_new_trigger)
            .where(is_processed)
            .where(self._scope(since, self._timing.memory))
        )
        reprocess_from_step = (
            progress.mark_before(since - self._timing.reach).steps
            if since < progress.frontier
            else None
        )
        new_df, processed_df = (
            df.drop("position", "trigger") for df in (new_df, processed_df)
        )
        return Step(
            progress.steps,
            self._scope(since),
            progress.until,
            new_df,
            processed_df,
            reprocess_from_step,
        )

    def _scope(self, since: int, lookback: int = 0) -> str:
        """Build a SQL predicate that starts routes with late events at ``since`` and all others at the frontier."""
        progress = self._progress
        since_predicate = f"position >= {since - lookback}"
        if not (self._timing.by_route and progress.late_groups):
            return since_predicate
        is_late = f"{_ROUTE_GROUP} IN ({', '.join(map(str, progress.late_groups))})"
        return f"{since_predicate} AND ({is_late} OR position >= {progress.frontier - lookback})"
