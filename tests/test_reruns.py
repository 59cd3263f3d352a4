"""Batch jobs that persist tables can be rerun or resumed without double counting."""

from datetime import date, datetime

from tailback.plans import analyser, analyser_sql, history, incremental, incremental_sql
from tailback.plans.incidents_sql import INCIDENT_HISTORY
from tailback.plans.topics import topics_to_daily_history
from tailback.sources.store import load_table
from tests.rough_traffic import generate_dirty_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    ping,
    report,
    collect_row_counts,
    write_tables,
)


def test_end_to_end_pipeline_is_idempotent(spark, rough, tmp_path):
    def run_pipeline():
        topics_to_daily_history(spark, rough, str(tmp_path))
        tables = ("quarantine", "event_log", "history", "daily")
        return [
            collect_row_counts(load_table(spark, f"{tmp_path}/{name}"))
            for name in tables
        ]

    assert run_pipeline() == run_pipeline()


def test_route_state_resumes_without_earlier_events(spark, rough, tmp_path):
    cutoff = datetime(2025, 3, 17)
    tables = generate_dirty_tables()
    target = str(tmp_path / "target")
    incremental.advance_route_state(spark, rough, target, until=cutoff.date())
    event_tables = ("pings", "incident_reports")
    new_events = {
        name: [row for row in tables[name] if row["ts"] and row["ts"] >= cutoff]
        for name in event_tables
    }
    source = write_tables(tmp_path / "later", **new_events)
    for _ in range(2):
        state_df = incremental.advance_route_state(
            spark, source, target, until=date(2025, 4, 1)
        )
        assert_matches_sql(state_df, incremental_sql.ROUTE_STATE_UPSERT, rough)


def test_history_repair_is_idempotent_and_matches_full_rebuild(spark, rough, tmp_path):
    rebuild_sql = (
        f"SELECT tod, route, loc, users_total, users_affected FROM ({INCIDENT_HISTORY})"
    )
    for _ in range(2):
        repairs_df = incremental.late_history_repair(spark, rough, str(tmp_path))
        assert_matches_sql(repairs_df, incremental_sql.LATE_HISTORY_REPAIR, rough)
        assert_matches_sql(
            load_table(spark, f"{tmp_path}/history", ["clear_seq"]).drop("clear_seq"),
            rebuild_sql,
            rough,
        )
    assert {row.outcome for row in repairs_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }


def test_third_upsert_applies_new_clear_and_quarantines_late_ping(spark, tmp_path):
    def run_upsert(**tables):
        return incremental.route_state_upsert(
            spark, write_tables(tmp_path / "source", **tables), str(tmp_path)
        )

    open_report = report(1, 7, 5, 1, at("13:00"))
    on_time_ping = ping(1, 7, 4, "a", at("13:00", "2025-03-20"))
    assert_rows_equal(
        run_upsert(incident_reports=[open_report], pings=[on_time_ping]),
        [(7, 1, 0, 1, 1, 5, "updated")],
    )
    clear_report = report(2, 7, 5, 0, at("14:00", "2025-03-20"))
    late_ping = ping(2, 7, 4, "b", at("13:30"), arrived_at=at("13:30", "2025-03-20"))
    for new_rows in ({"incident_reports": [clear_report], "pings": [late_ping]}, {}):
        assert_rows_equal(run_upsert(**new_rows), [(7, 1, 1, 1, 1, None, "updated")])
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/too_late").select("user_id"), [("b",)]
        )


def test_second_repair_reads_only_affected_range_and_returns_net_change(
    spark, tmp_path, monkeypatch
):
    def run_repair(**tables):
        return incremental.late_history_repair(
            spark, write_tables(tmp_path / "source", **tables), str(tmp_path)
        )

    episodes = [
        (100 * route + hour, route, hour) for route in (7, 8) for hour in (10, 11, 12)
    ]
    reports = [
        report(seq, route, 5, 1, at(f"{hour}:00")) for seq, route, hour in episodes
    ]
    reports += [
        report(seq + 50, route, 5, 0, at(f"{hour}:30")) for seq, route, hour in episodes
    ]
    pings = [
        ping(seq, route, 4, "a", at(f"{hour}:10")) for seq, route, hour in episodes
    ]
    late_pings = [
        ping(seq, 7, 4, "b", at("12:10"), arrived_at=at("15:00")) for seq in (1, 2)
    ]
    assert_rows_equal(
        run_repair(incident_reports=reports, pings=[*pings, late_pings[0]]),
        [(762, "updated", at("12:30"), 7, 5, 2, 2)],
    )

    original_measure = incremental.measure_episodes
    input_dfs = []
    monkeypatch.setattr(
        incremental,
        "measure_episodes",
        lambda *args: input_dfs.append(args[0]) or original_measure(*args),
    )
    assert_rows_equal(
        run_repair(pings=late_pings[1:]), [(762, "updated", at("12:30"), 7, 5, 3, 3)]
    )
    assert_rows_equal(input_dfs[0].select("seq"), [(1,), (2,), (712,), (712,), (762,)])


def make_episode_records(day):
    record_texts = [
        f"1 7 5 {day} 12:00:00 1 0",
        f"2 7 6 a {day} 12:00:00",
        f"0 7 9 {day} 12:00:00 0 8",
    ]
    return [{"seq": seq, "record_text": text} for seq, text in enumerate(record_texts)]


def test_queues_with_same_sequence_numbers_are_both_written_to_history(spark, tmp_path):
    queues = [
        write_tables(tmp_path / name, raw_input=make_episode_records("2025-03-05"))
        for name in ("north", "south")
    ]
    for source, expected_count in zip([*queues, f"file://{queues[0]}/"], (1, 2, 2)):
        assert (
            analyser.analyse_queue_to_history(
                spark, source, history=f"{tmp_path}/history"
            ).count()
            == expected_count
        )


def test_daily_report_recomputes_only_changed_or_requested_days(spark, rough, tmp_path):
    def read_last_refreshed_days():
        return spark.read.parquet(str(max(tmp_path.glob("daily/delta=*")))).select(
            "idate"
        )

    target = str(tmp_path)
    history_path = f"{tmp_path}/history"
    for _ in range(2):
        refreshed_df = analyser.history_report_refresh(spark, rough, target)
        assert_matches_sql(refreshed_df, analyser_sql.HISTORY_REPORT_REFRESH, rough)
    assert_rows_equal(read_last_refreshed_days(), [])

    source = write_tables(
        tmp_path / "next", raw_input=make_episode_records("2025-05-01")
    )
    analyser.analyse_queue_to_history(spark, source, history=history_path)
    daily_df = history.refresh_daily_report(
        spark, history_path, target, since=date(2025, 1, 16), until=date(2025, 1, 17)
    )
    assert_rows_equal(read_last_refreshed_days(), [("2025-05-01",), ("2025-01-16",)])
    assert_rows_equal(daily_df.where("idate > '2025-04'"), [("2025-05-01", 1, 1, 1, 1)])
    since_april_df = history.history_daily_report(
        spark, rough, history=history_path, since=date(2025, 4, 1)
    )
    assert_rows_equal(since_april_df, [("2025-05-01", 1, 1)])
