"""Shared infrastructure for streaming jobs: rate-limited sources, query execution and table maintenance."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tailback.functions.clock import HOUR
from tailback.session import resolve_target_dir, temporarily
from tailback.sources import kafka
from tailback.sources.store import Folder, LogTable, RevisionLogTable
from tailback.sources.tables import read_table_stream, get_table_path
from tailback.streaming.backlog import Backlog
from tailback.streaming.journal import END, Journal, BatchTiming
from tailback.streaming.tracker import Step

MODES = ("replay", "catch_up", "follow")

_TRIGGER_BYTES_PER_CORE = 32 * 1024 * 1024


@dataclass(frozen=True)
class Schedule:
    """Run mode, trigger size and retention settings for a streaming job.

    ``mode``
        ``follow`` runs continuously, with a trigger every ``trigger_seconds``. ``catch_up`` processes the available
        data and stops, leaving incomplete batches for the next run. ``replay`` finalizes those batches too.
        Any mode can resume from any other, and corrects the results of a batch that receives late data.
    ``trigger_bytes``
        Approximate maximum read from each source per trigger, but at least one file. Defaults to 32 MB per core.
    ``recent_steps``
        How many of a table's latest parts and versions are left untouched for concurrent readers. Older
        small parts are compacted and older versions deleted. 0 disables this maintenance.
    ``keep_hours``
        How long a finalized batch can still be corrected; unlimited by default. Older events expire,
        and late events for expired batches are written to the ``too_late`` table.
    """

    mode: str = "replay"
    trigger_seconds: int = 4
    trigger_bytes: int | None = None
    recent_steps: int = 30
    keep_hours: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"The mode must be one of {', '.join(MODES)}, not {self.mode!r}."
            )


REPLAY = Schedule()


class Feed(NamedTuple):
    """A source stream, with transforms for its batched ``events`` and the rows to ``set_aside`` in ``side_table``."""

    rows: DataFrame
    events: Callable[[DataFrame], DataFrame]
    side_table: str
    set_aside: Callable[[DataFrame], DataFrame]

    def reduced(self, reduce_events: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a copy of this feed that applies ``reduce_events`` to each trigger's events."""
        return self._replace(events=lambda df: reduce_events(self.events(df)))


class _SupportsCleanup(Protocol):
    def tidy(self, num_recent: int) -> None: ...


class StreamRun:
    """One run of a streaming job. Tables and the checkpoint go in ``target``; ``spark_conf`` applies to its query."""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None,
        schedule: Schedule,
        spark_conf: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._settings = spark_conf or {}
        self.trigger_bytes = (
            schedule.trigger_bytes
            or _TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self._target = str(resolve_target_dir(spark, target)).rstrip("/")
        self._schedule = schedule
        self._tables: list[_SupportsCleanup] = []
        self.backlog = Backlog(spark, self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return the path of the job's table ``name``."""
        return f"{self._target}/{name}"

    def keep[Table: _SupportsCleanup](self, table: Table) -> Table:
        """Register ``table`` for maintenance after each trigger, and return it."""
        self._tables.append(table)
        return table

    def streams(self, source: str, *table_names: str) -> list[DataFrame]:
        """Open tables in a directory, or Kafka topics, as streams. Replay mode requires at least one table to exist."""
        if kafka.is_kafka(source):
            return [
                kafka.read_topic_stream(self.spark, source, name, self.trigger_bytes)
                for name in table_names
            ]
        paths = {name: get_table_path(source, name) for name in table_names}
        if self._schedule.mode == "replay" and not any(
            Folder(self.spark, path).exists() for path in paths.values()
        ):
            raise FileNotFoundError(
                f"There is no {' or '.join(table_names)} to replay in {source}."
            )
        return [self.follow(name, path) for name, path in paths.items()]

    def follow(self, name: str, path: str) -> DataFrame:
        """Open the table ``name`` at ``path`` as a stream whose unread files delay the batches they could affect."""
        self.backlog.watch(name, path)
        return read_table_stream(self.spark, path, name, self.trigger_bytes)

    def analyse(
        self,
        feed: Feed,
        process_step: Callable[[Step], object],
        timing: BatchTiming,
        producer: Callable[[], object] | None = None,
    ) -> None:
        """Run the query, persisting the feed's events and passing them to ``process_step`` as batches are finalized.

        ``producer`` is an optional job that writes to the feed's source. It runs concurrently and is read until it ends.
        """
        journal = self.keep(
            Journal(
                self.spark,
                self._target,
                feed.events(feed.rows).schema,
                timing,
                process_step,
            )
        )
        side_table = self.keep(
            LogTable(
                self.spark, self.path(feed.side_table), feed.set_aside(feed.rows).schema
            )
        )

        def process_micro_batch(df: DataFrame, trigger_id: int) -> None:
            df.persist()
            try:
                side_table.append(feed.set_aside(df), trigger_id)
                journal.store(feed.events(df), trigger_id)
            finally:
                df.unpersist()
            if self._schedule.mode == "follow" or journal.is_worth_a_step():
                journal.advance(
                    END
                    if self._schedule.mode == "follow" or producer
                    else self.backlog.earliest()
                )
                if self._schedule.keep_hours is not None:
                    journal.expire(self._schedule.keep_hours * HOUR)
                self.tidy()

        self.execute(feed.rows.writeStream.foreachBatch(process_micro_batch), producer)
        if self._schedule.mode != "follow":
            journal.drain(to_the_end=self._schedule.mode == "replay")

    def maintain(
        self,
        feed: Feed,
        name: str,
        view: Callable[[DataFrame], DataFrame],
        timing: BatchTiming,
    ) -> DataFrame:
        """Incrementally materialize a ``view`` of the events as table ``name``. Each row must belong to one ``batch``."""
        table = self.keep(
            RevisionLogTable(
                self.spark,
                self.path(name),
                view(feed.events(feed.rows)).drop("batch").schema,
            )
        )
        self.analyse(feed, lambda step: step.publish(table, view(step.events)), timing)
        return table.read()

    def tidy(self) -> None:
        """Compact the job's tables and delete old versions according to the schedule's retention settings."""
        for table in self._tables if self._schedule.recent_steps else ():
            table.tidy(self._schedule.recent_steps)

    def execute(
        self, sink: DataStreamWriter, producer: Callable[[], object] | None = None
    ) -> None:
        """Run the streaming query according to the schedule, or until it has processed all of ``producer``'s output."""
        if self._schedule.mode == "follow":
            sink = sink.trigger(
                processingTime=f"{self._schedule.trigger_seconds:d} seconds"
            )
        else:
            sink = (
                sink.trigger(processingTime="200 milliseconds")
                if producer
                else sink.trigger(availableNow=True)
            )
        # A query copies the session config at startup, so the overrides are only needed for start().
        with temporarily(self.spark, self._settings):
            query = sink.start(checkpointLocation=self.path("checkpoint"))
        try:
            if producer:
                producer()
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()
