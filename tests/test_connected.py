"""Test that each stage reads its upstream stage's output: topics to event log to route state to lookup answers."""

import pytest

from tailback.plans import incremental, incremental_sql, lookups
from tailback.plans.analyser import analyse_queue_to_counters
from tailback.plans.topics import topics_to_daily_history
from tailback.sources.event_log import open_event_log
from tailback.sources.store import Folder, load_table
from tailback.sources.tables import read_table
from tailback.streaming.analyser import event_log_to_daily_history
from tailback.streaming.topics import stream_log_handover
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_log_row,
    message,
    ping,
    report,
    write_tables,
)

APRIL, MAY = "2025-04-10", "2025-05-01"


def test_lookup_answers_update_after_incident_and_clear(spark, tmp_path):
    def ingest_and_get_conditions(**events):
        write_tables(source, **{topic: [message(row)] for topic, row in events.items()})
        stream_log_handover(spark, source, str(tmp_path))
        return lookups.road_conditions(spark, source, store=state_path).first().roadtext

    lookup_requests = [
        {"lookup_id": 1, "endpoint": "conditions", "route_arg": "7"},
        {"lookup_id": 2, "endpoint": "curr", "route_arg": "*"},
    ]
    source = write_tables(tmp_path / "source", route_lookups=lookup_requests)
    state_path = f"{tmp_path}/route_state"
    assert (
        ingest_and_get_conditions(user_pos=ping(1, 7, 4, "a", at("12:00")))
        == "No incidents on Route 7"
    )
    assert (
        ingest_and_get_conditions(user_accident=report(1, 7, 5, 1, at("13:00")))
        == "Incident(s) on Route 7 at location 5"
    )
    clearing_events = {
        "user_pos": ping(2, 7, 9, "a", at("13:01")),
        "user_accident": report(2, 7, 5, 0, at("13:02")),
    }
    assert ingest_and_get_conditions(**clearing_events) == "No incidents on Route 7"

    expected_counters = [
        (2, "users_total_on_route_7", [1]),
        (2, "users_affected_on_route_7", [0]),
    ]
    assert_rows_equal(
        lookups.route_counter_lookup(spark, source, store=state_path), expected_counters
    )
    expected_series = [
        ("users_total", [1]),
        ("users_affected", [0]),
        ("incidents_reported", [1]),
        ("incidents_cleared", [1]),
    ]
    assert_rows_equal(
        lookups.stored_counter_series(spark, source, store=state_path), expected_series
    )


def test_counter_series_reads_queue_analyser_output(spark, tmp_path):
    queue = [{"seq": 1, "record_text": "1 7 5 2025-03-05 12:00:00 1 0"}]
    counter_rows = [{"counter_key": "incidents_reported", "counter_value": "41"}]
    source = write_tables(
        tmp_path / "source", raw_input=queue, counter_store=counter_rows
    )
    analyse_queue_to_counters(spark, source, str(tmp_path))
    series_df = lookups.stored_counter_series(
        spark, source, store=f"{tmp_path}/counters"
    )
    assert_rows_equal(series_df, [("incidents_reported", [42])])


def test_streaming_analyser_reads_event_log_written_by_batch_job(
    spark, rough, tmp_path
):
    daily_df = topics_to_daily_history(spark, rough, str(tmp_path))
    assert (
        load_table(spark, f"{tmp_path}/event_log").dtypes
        == read_table(spark, rough, "event_log").dtypes
    )
    assert_rows_equal(
        event_log_to_daily_history(spark, rough, log=f"{tmp_path}/event_log/base=0"),
        daily_df.collect(),
    )


def test_compaction_removes_superseded_partitions_and_is_idempotent(
    spark, rough, tmp_path
):
    def compact():
        return incremental.event_log_compaction(spark, rough, str(tmp_path))

    assert_matches_sql(compact(), incremental_sql.EVENT_LOG_COMPACTION, rough)
    assert [path.name for path in tmp_path.glob("event_log/part=*")] == ["part=0-0v1"]
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert_matches_sql(compact(), incremental_sql.EVENT_LOG_COMPACTION, rough)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == quarantined_count > 0


def test_compaction_is_safe_with_concurrent_writer_and_consumers(
    spark, tmp_path, monkeypatch
):
    def append(*events):
        source = write_tables(
            tmp_path / f"rows{events[0]['seq']}",
            event_log=[make_log_row(event) for event in events],
        )
        writer.append(read_table(spark, source, "event_log"))

    def get_daily_incidents(consumer):
        daily_df = event_log_to_daily_history(
            spark, "", f"{tmp_path}/{consumer}", log=log_path
        )
        return daily_df.select("idate", "incidents", "users_total")

    def compact(before_commit):
        with monkeypatch.context() as patches:
            patches.setattr(
                Folder,
                "_commit",
                lambda *args: (
                    "v" in args[2] and before_commit(),
                    original_commit(*args),
                ),
            )
            return incremental.event_log_compaction(
                spark, "", f"{tmp_path}/compaction", log=log_path
            ).select("seq")

    log_path = f"{tmp_path}/log"
    original_commit = Folder._commit
    writer = open_event_log(spark, log_path)
    incident_report = report(1, 7, 5, 1, at("10:00", APRIL))
    clear_report = report(3, 7, 5, 0, at("10:02", APRIL))
    append(incident_report, ping(2, 7, 4, "a", at("10:01", APRIL)), clear_report)
    later_pings = [
        ping(seq, 7, 4, "a", at(f"11:0{seq // 7}", APRIL)) for seq in (5, 6, 7)
    ]
    append(report(4, 7, 5, 1, at("11:00", APRIL)), *later_pings)
    assert_rows_equal(get_daily_incidents("old"), [(APRIL, 1, 1)])

    with pytest.raises(ZeroDivisionError):
        compact(lambda: 1 / 0)
    assert open_event_log(spark, log_path).read().count() == 7
    assert_rows_equal(
        compact(lambda: append(report(8, 7, 5, 0, at("09:00", MAY)))),
        [(4,), (5,), (8,)],
    )
    assert_rows_equal(get_daily_incidents("old"), [(APRIL, 1, 1), (MAY, 1, 2)])
    assert_rows_equal(get_daily_incidents("new"), [(MAY, 1, 2)])
