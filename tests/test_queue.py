"""Test parsing and analysis of the text record queue. The malformed records are synthetic."""

from datetime import date

from tailback.plans.analyser import (
    analyse_queue_to_counters,
    analyse_queue_to_history,
    queue_to_event_log,
    unnest_queue_positions,
)
from tailback.sources.history import HistoryTable
from tailback.sources.store import load_table
from tests.support import assert_rows_equal, at, write_tables

NOON = "2025-03-05 12:00:00"


def records(*texts, first_seq=0):
    return [
        {"seq": seq, "record_text": text} for seq, text in enumerate(texts, first_seq)
    ]


def test_parser_ignores_extra_whitespace_and_leading_zeros(spark, tmp_path):
    queue = records(
        f"1 7 105 {NOON} 1 0",
        "\t0  007\r\n105 2025-03-05\x0b12:00:00\f0 08 ",
        f"2 7 103 a\u00a0b 2025-03-05 12:00:01 104 2 {NOON}",
    )
    assert_rows_equal(
        queue_to_event_log(spark, write_tables(tmp_path, raw_input=queue)),
        [
            (0, "incident", 7, at("12:00"), 105, 0, None),
            (1, "clear", 7, at("12:00"), 105, 8, None),
            (2, "positions", 7, at("12:00"), None, None, 2),
        ],
    )


def test_any_malformed_field_quarantines_entire_record(spark, tmp_path):
    malformed_texts = [
        "",
        "2 7",
        f"3 7 105 {NOON} 3 0",
        f"01 7 105 {NOON} 1 0",
        f"1 7 105 {NOON} 0 0",
        f"1 7 105 {NOON} 1",
        f"1 7 105 {NOON} 1 0 0",
        f"1 -7 105 {NOON} 1 0",
        f"1\u00a07 105 {NOON} 1 0",
        "1 7 105 2025-02-30 12:00:00 1 0",
        f"2 7 103 a {NOON} 104 b 2025-03-05 12:61:00",
        f"2 7 103 a {NOON} {'1' * 19} b {NOON}",
        f"2 7 103 a b {NOON}",
        f"2 7 103  {NOON}",
    ]
    source = write_tables(tmp_path / "source", raw_input=records(*malformed_texts))
    event_log_df = queue_to_event_log(spark, source, str(tmp_path))
    assert_rows_equal(
        event_log_df,
        [(seq, "invalid", *[None] * 5) for seq in range(len(malformed_texts))],
    )
    assert_rows_equal(
        load_table(spark, str(tmp_path / "quarantine")), enumerate(malformed_texts)
    )
    assert unnest_queue_positions(spark, source).isEmpty()


def test_large_batch_is_fully_unnested(spark, tmp_path):
    text = "2 7 " + " ".join(f"{loc} u {NOON}" for loc in range(1, 50_001))
    pings_df = unnest_queue_positions(
        spark, write_tables(tmp_path, raw_input=records(text))
    )
    assert_rows_equal(
        pings_df.selectExpr("count(*)", "bool_and(ping_num = loc)"), [(50_000, True)]
    )


def test_reruns_process_only_new_queue_records(spark, tmp_path):
    episode = [f"1 7 5 {NOON} 1 0", f"2 7 4 a {NOON} 6 b {NOON}", f"0 7 9 {NOON} 0 8"]
    existing_row = {"tod": at("08:00", "2025-01-31"), "route": 1, "loc": None}
    existing_row |= {"users_total": 1, "users_affected": 0, "duration": 5}
    counter_rows = [{"counter_key": "users_total_on_route_7", "counter_value": "10"}]
    tables = {
        "raw_input": records(*episode),
        "counter_store": counter_rows,
        "hist_traffic": [existing_row, existing_row],
    }
    source = write_tables(tmp_path / "source", **tables)
    target = str(tmp_path / "target")
    analyse_queue_to_history(spark, source, target)
    analyse_queue_to_counters(spark, source, target)

    write_tables(source, raw_input=records(*episode, episode[0], first_seq=10))
    appended_rows = [(at("12:00"), 7, 5, 12, 1, 8), (at("12:00"), 7, 5, 14, 2, 8)]
    assert_rows_equal(
        analyse_queue_to_history(spark, source, target),
        [existing_row, existing_row, *appended_rows],
    )
    assert dict(analyse_queue_to_counters(spark, source, target).collect()) == {
        "routes_affected": "3",
        "incidents_reported": "3",
        "incidents_reported_on_route_7": "3",
        "incidents_cleared": "2",
        "incidents_cleared_on_route_7": "2",
        "users_total": "4",
        "users_total_on_route_7": "14",
        "users_affected": "2",
        "users_affected_on_route_7": "2",
        "incident_on_route_7": "5",
    }
    history = HistoryTable(spark, f"{target}/history")
    assert_rows_equal(
        history.read(since=date(2025, 3, 5), until=date(2025, 3, 6)).drop("clear_seq"),
        appended_rows,
    )
    assert_rows_equal(
        history.read(until=date(2025, 3, 5)).drop("clear_seq"),
        [existing_row, existing_row],
    )
