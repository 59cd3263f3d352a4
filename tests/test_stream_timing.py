"""Check the intermediate output of streaming jobs while input is still arriving. The truncated record is synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tailback.plans.topics_sql import REJECTED_MESSAGES, TOPICS_TO_DAILY_HISTORY
from tailback.sources.history import HistoryTable
from tailback.streaming import analyser, archive, topics
from tailback.streaming.run import Schedule
from tests.catalogue import JOBS, REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    message,
    ping,
    report,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to the source, runs a job until it catches up, and returns its stored output."""

    def append_and_run(job, schedule=Schedule("catch_up"), **tables):
        source = write_tables(tmp_path / "source", **tables)
        return job(spark, source, str(tmp_path / "target"), schedule=schedule)

    return append_and_run


def test_batches_finalize_while_incident_topic_is_empty(feed):
    job = topics.stream_topics_to_event_log
    assert feed(job, user_pos=[message(ping(1, 7, 3, "a", at("13:00:01")))]).isEmpty()
    later_pings = [
        ping(2, 7, 4, "b", at("09:00:00"), at("13:00:03")),
        ping(3, 8, 1, "c", at("13:01:00")),
    ]
    event_log_df = feed(job, user_pos=[message(row) for row in later_pings])
    assert_rows_equal(
        event_log_df.select("route", "batch_start", "pings.user_id"),
        [(7, at("13:00"), ["b", "a"])],
    )


def test_alerts_are_emitted_once_before_incident_clears(feed):
    def make_ping_messages(*rows):
        return [
            message(ping(seq, route, 4, user_id, at(time_of_day)))
            for seq, route, user_id, time_of_day in rows
        ]

    incident = message(report(1, 7, 5, 1, at("13:00:00")))
    first_batch = make_ping_messages(
        (1, 7, "a", "13:00:01"), (2, 8, "elsewhere", "13:01")
    )
    assert_rows_equal(
        feed(
            topics.stream_user_alerts, user_accident=[incident], user_pos=first_batch
        ).select("user_id"),
        [("a",)],
    )
    second_batch = make_ping_messages(
        (3, 7, "a", "13:02"), (4, 7, "b", "13:02"), (5, 8, "elsewhere", "13:03")
    )
    alerts_df = feed(topics.stream_user_alerts, user_pos=second_batch)
    assert_rows_equal(
        alerts_df, [(1, "a", 7, 5, at("13:00:01")), (1, "b", 7, 5, at("13:02"))]
    )


def test_idle_route_gets_overdue_notice_after_allowed_lateness_expires(feed):
    job = archive.stream_overdue_incidents
    open_reports = [report(route, route, 5, 1, at("13:00")) for route in (7, 8, 9)]
    counted_pings = [ping(route, route, 4, "a", at("13:00")) for route in (8, 9)]
    assert feed(
        job,
        incident_reports=open_reports,
        pings=[*counted_pings, ping(1, 1, 1, "a", at("13:35"), at("13:25"))],
    ).isEmpty()

    clear_at_deadline = report(18, 8, 5, 0, at("13:15:00"), arrived_at=at("13:25"))
    clear_after_deadline = report(19, 9, 5, 0, at("13:15:01"), arrived_at=at("13:25"))
    notices_df = feed(
        job,
        incident_reports=[clear_at_deadline, clear_after_deadline],
        pings=[ping(2, 1, 1, "a", at("13:35:04"))],
    )
    assert_rows_equal(
        notices_df, [(route, route, 5, at("13:00"), at("13:15")) for route in (7, 9)]
    )


def test_dedup_emits_pings_immediately_and_stores_late_pings_separately(
    spark, feed, tmp_path
):
    original = ping(1, 7, 4, "a", at("13:00"))
    assert feed(archive.stream_dedup_pings, pings=[original] * 3).count() == 1
    duplicates = [
        {**original, "seq": 0, "arrived_at": at("13:10")},
        {**original, "seq": 3, "arrived_at": at("13:10:01")},
    ]
    assert_rows_equal(
        feed(archive.stream_dedup_pings, pings=duplicates),
        [("a", at("13:00"), 7, 4, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "target/untimely")).select("seq"), [(3,)]
    )


def test_analyser_preserves_history_and_quarantine_across_restarts(
    spark, feed, tmp_path
):
    noon = "2025-03-05 12:00:00"
    record_texts = [
        f"1 7 5 {noon} 1 0",
        f"2 7 4 a {noon} 6 b {noon}",
        f"0 7 9 {noon} 0 8",
    ] * 2 + ["1 7"]
    queue = [{"seq": seq, "record_text": text} for seq, text in enumerate(record_texts)]
    assert_rows_equal(
        feed(analyser.stream_queue_analyser, raw_input=queue[:5]),
        [(7, "clear", 5, 2, 1, 4, 2, 0)],
    )
    assert_rows_equal(
        feed(analyser.stream_queue_analyser, raw_input=queue[5:]),
        [(7, "incident", None, 2, 2, 4, 2, 0)],
    )
    history_df = HistoryTable(spark, str(tmp_path / "target/history")).read()
    assert_rows_equal(
        history_df, [(2, at("12:00"), 7, 5, 2, 1, 8), (5, at("12:00"), 7, 5, 4, 2, 8)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "target/quarantine")).drop("part"),
        [(6, "1 7")],
    )


def test_builds_daily_history_from_stored_event_log(spark, rough, tmp_path):
    topics.stream_topics_to_event_log(spark, rough, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("part"),
        REJECTED_MESSAGES,
        rough,
    )
    daily_history_df = analyser.event_log_to_daily_history(
        spark, rough, log=str(tmp_path / "event_log")
    )
    assert_matches_sql(daily_history_df, TOPICS_TO_DAILY_HISTORY, rough)


def test_out_of_order_input_is_merged_into_finalized_batch(spark, feed, tmp_path):
    job = archive.stream_position_batches
    feed(
        job,
        pings=[
            ping(1, 7, 4, "a", at("13:00")),
            ping(2, 8, 4, "b", at("14:00")),
            ping(3, 7, 4, "c", at("15:00")),
        ],
    )
    batches_df = feed(job, pings=[ping(4, 7, 4, "d", at("13:00:01"))])
    assert_rows_equal(
        batches_df.select("route", "pings.user_id"), [(7, ["a", "d"]), (8, ["b"])]
    )
    for partition_dir, user_ids in {
        "part=1": ["a", "d"],
        "_withdrawn/part=1": ["a"],
    }.items():
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/target/batches/{partition_dir}").select(
                "pings.user_id"
            ),
            [(user_ids,)],
        )


@pytest.fixture(scope="module")
def lagging_runs(started_together, spark, tmp_path_factory):
    def run_with_reports_delayed_one_trigger(name):
        base_dir = tmp_path_factory.mktemp(name)
        for minute in range(3):
            pings = [
                ping(
                    10 * minute + n,
                    7,
                    n,
                    f"user{n}",
                    at(f"13:0{minute + n // 6}:{n % 6}1"),
                )
                for n in range(8)
            ]
            reports = [
                report(10 * minute + n, 7, 3, n % 2, at(f"13:0{minute - 1}:{n}0"))
                for n in (1, 4, 5)
                if minute
            ]
            source = write_tables(
                base_dir,
                user_pos=[*map(message, pings)],
                user_accident=[*map(message, reports)],
            )
            schedule = Schedule("catch_up" if minute < 2 else "replay")
            result_df = JOBS[name](
                spark, source, f"{base_dir}/target", schedule=schedule
            )
        return assert_matches_sql(result_df, REFERENCE_SQL[name], source)

    return started_together(
        test_a_topic_that_lags_by_a_minute_loses_nothing,
        run_with_reports_delayed_one_trigger,
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_route_counters",
        "stream_incident_history",
        "stream_user_alerts",
        "stream_topic_join",
        "stream_log_handover",
    ],
)
def test_a_topic_that_lags_by_a_minute_loses_nothing(request, lagging_runs, name):
    assert lagging_runs[request.node.name].result() > 0


def test_end_of_replay_notice_is_retracted_if_incident_cleared_on_time(feed):
    job = archive.stream_overdue_incidents
    open_reports = [report(route, route, 5, 1, at("13:00")) for route in (7, 8)]
    assert (
        feed(
            job,
            Schedule(),
            incident_reports=open_reports,
            pings=[ping(1, 7, 4, "a", at("13:00"))],
        ).count()
        == 2
    )
    assert_rows_equal(
        feed(
            job, Schedule(), incident_reports=[report(9, 7, 5, 0, at("13:14"))]
        ).select("route"),
        [(8,)],
    )


def test_long_run_bounds_partition_count_and_stores_late_records(
    spark, feed, tmp_path, monkeypatch
):
    original_checkpoint = DataFrame.checkpoint
    checkpoint_calls = []
    num_hours = 12
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpoint_calls.append(1) or original_checkpoint(df),
    )
    for hour in range(num_hours):
        reports = [
            report(2 * hour, 7, 5, 1, at(f"{hour:02}:00")),
            report(2 * hour + 1, 7, 5, 0, at(f"{hour:02}:30")),
        ]
        pings = [ping(hour, 7, 4, "a", at(f"{hour:02}:10"))]
        write_tables(
            tmp_path / "source",
            user_pos=[*map(message, pings)],
            user_accident=[*map(message, reports)],
        )
    schedule = Schedule(trigger_bytes=1, recent_steps=2, keep_hours=1)
    late_ping = ping(99, 7, 4, "b", at("00:10"))
    alerts_df = feed(topics.stream_user_alerts, schedule, user_pos=[message(late_ping)])

    assert_rows_equal(
        alerts_df.select("incident_seq", "user_id"),
        [(2 * hour, "a") for hour in range(num_hours)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/target/too_late").select("seq"), [(99,)]
    )
    assert len(checkpoint_calls) <= num_hours + 1
    for table in (
        "events",
        "alerts",
        "alerted",
        "quarantine",
        "route_state/_transitions",
    ):
        assert len(list(tmp_path.glob(f"target/{table}/*=*"))) <= 6, table
    assert spark.read.parquet(f"{tmp_path}/target/events").count() < 3 * num_hours / 2


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path):
    def wait_for_path(path):
        deadline = time.monotonic() + 120
        while not (tmp_path / path).exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    source = write_tables(tmp_path / "source", pings=[ping(1, 7, 4, "a", at("13:00"))])
    schedule = Schedule("follow", trigger_seconds=1)
    with ThreadPoolExecutor() as executor:
        job_future = executor.submit(
            archive.stream_last_position,
            spark,
            source,
            str(tmp_path),
            schedule=schedule,
        )
        try:
            wait_for_path("checkpoint/commits/0")
            write_tables(source, pings=[ping(2, 8, 5, "a", at("13:01"))])
            wait_for_path("checkpoint/commits/1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(job_future.result(), [("a", 8, 5, at("13:01"), 2)])


def test_replay_raises_when_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        archive.stream_lifecycle(spark, str(tmp_path))
