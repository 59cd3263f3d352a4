"""Check that a backlog is processed exactly once, regardless of file order. All traffic data is synthetic."""

import os
import random
from datetime import timedelta

from pyspark.sql.types import StructType

from tailback.operators import lifecycle
from tailback.session import checkpoint
from tailback.streaming import journal
from tailback.streaming.run import Schedule
from tests.catalogue import JOBS, REFERENCE_SQL
from tests.support import assert_matches_sql, at, ping, report, write_tables

SINGLE_FILE_SCHEDULE = Schedule(trigger_bytes=1)


def write_backlog(
    source_dir, ping_hours, report_hours=(0, 1, 2), lookup_hours=(0, 1, 2)
):
    """Write one file per table and hour, with mtimes in the given order. Long user ids pad the data to over 1 MB."""
    rng = random.Random(0)

    def make_ids_and_timestamps(hour, count):
        return [
            (
                1000 * hour + n,
                at(f"{hour:02}:00") + timedelta(seconds=3600 * n // count),
            )
            for n in range(count)
        ]

    for hours in zip(ping_hours, report_hours, lookup_hours):
        pings = [
            ping(n, n % 3, n % 5, rng.randbytes(1000).hex(), ts)
            for n, ts in make_ids_and_timestamps(hours[0], 400)
        ]
        reports = [
            report(n, n % 3, 4, n % 2, ts)
            for n, ts in make_ids_and_timestamps(hours[1], 20)
        ]
        lookups = [
            {
                "lookup_id": n,
                "asked_at": ts,
                "endpoint": ["curr", "conditions"][n % 2],
                "route_arg": "01*"[n % 3],
            }
            for n, ts in make_ids_and_timestamps(hours[2], 30)
        ]
        write_tables(
            source_dir, pings=pings, incident_reports=reports, route_lookups=lookups
        )
    for file in source_dir.glob("*/*.parquet"):
        os.utime(file, (10**9 + int(file.stem),) * 2)
    return str(source_dir)


def assert_written_once(spark, job_name, source, target, table):
    result = JOBS[job_name](spark, source, str(target), schedule=SINGLE_FILE_SCHEDULE)
    assert (
        spark.read.parquet(str(target / table)).count()
        == assert_matches_sql(result, REFERENCE_SQL[job_name], source)
        > 0
    )
    assert not list(target.rglob("_withdrawn"))


def test_batches_are_emitted_as_soon_as_earlier_files_are_read(spark, tmp_path):
    source = write_backlog(tmp_path / "copied folder", (0, 2, 1))
    target = tmp_path / "target"
    assert_written_once(spark, "stream_position_batches", source, target, "batches")
    first_partition = target / "batches/part=0"
    assert not spark.read.parquet(str(first_partition)).isEmpty()
    assert (
        first_partition.stat().st_mtime
        <= (target / "checkpoint/commits/0").stat().st_mtime
    )


def test_buffered_events_are_processed_in_bounded_steps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "_STEP_EVENTS_PER_CORE", 20)
    steps = []
    schema = StructType.fromDDL("kind STRING, route BIGINT, batch BIGINT")
    event_journal = journal.Journal(
        spark, str(tmp_path), schema, journal.BatchTiming(), steps.append
    )
    for trigger, earliest_unread in enumerate([0, journal.END]):
        events_df = spark.range(1 - trigger, 100, 2).selectExpr(
            "'positions' AS kind", "7L AS route", "id AS batch"
        )
        event_journal.store(events_df, trigger)
        event_journal.advance(earliest_unread)
    batches_by_step = [
        sorted(row.batch for row in step.events.collect()) for step in steps
    ]
    assert [batch for step in batches_by_step for batch in step] == list(range(100))
    assert len(batches_by_step) == 3 and max(map(len, batches_by_step)) <= 40


def test_lookup_answers_wait_for_out_of_order_request_files(spark, tmp_path):
    source = write_backlog(tmp_path / "source", (0, 2, 1), lookup_hours=(2, 1, 0))
    assert_written_once(
        spark, "stream_lookup_answers", source, tmp_path / "target", "answers"
    )


def test_transitions_are_written_once_and_redundant_ping_batches_are_pruned(
    spark, tmp_path, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        lifecycle,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    source = write_backlog(tmp_path / "source", (2, 0, 1), report_hours=(1, 2, 0))
    assert_written_once(
        spark, "stream_lifecycle", source, tmp_path / "target", "transitions"
    )
    report_count, slice_count = 3 * 20, 3 * 18
    assert (
        sum(df.where("kind = 'positions'").count() for df in checkpointed_dfs)
        <= report_count + slice_count
    )
