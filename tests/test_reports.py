"""Test reports against hand-computed expected rows."""

from datetime import date

from tailback.plans import history, incidents, lookups
from tests.support import assert_rows_equal, at, ping, report, write_tables

NEXT_DAY = "2025-03-06"


def make_stored_row(route, tod, users_total, users_affected):
    return {
        "tod": tod,
        "route": route,
        "loc": 1,
        "users_total": users_total,
        "users_affected": users_affected,
    }


def test_counter_audit_reports_agreement_only_on_exact_match(spark, tmp_path):
    counters = {
        1: (35, 4, None),
        2: (35, 4, 9),
        3: (512, 4, 9),
        4: (35, 5, None),
        5: (36, 0, 9),
        6: (1, 1, None),
    }
    counter_rows = [
        {"counter_key": f"{name}_on_route_{route}", "counter_value": str(value)}
        for route, values in counters.items()
        for name, value in zip(("users_total", "users_affected", "incident"), values)
        if value is not None
    ]
    history_rows = [
        make_stored_row(1, at("09:00"), 99, 99),
        *[make_stored_row(route, at("10:00"), 35, 4) for route in (1, 2, 3, 4, 5, 7)],
    ]
    audit_df = lookups.counter_store_audit(
        spark,
        write_tables(tmp_path, counter_store=counter_rows, hist_traffic=history_rows),
    )
    expected_verdicts = "agrees agrees ahead_with_incident_open ahead_of_history behind_history no_history no_counters"
    assert_rows_equal(
        audit_df.select("route", "verdict"), enumerate(expected_verdicts.split(), 1)
    )


def test_corrected_daily_report_includes_corrected_and_raw_totals(spark, tmp_path):
    duplicate_rows = [make_stored_row(7, at("10:00"), 15, 3)] * 2
    rows = [
        make_stored_row(7, at("09:00"), 10, 1),
        *duplicate_rows,
        make_stored_row(7, at("09:00", NEXT_DAY), 18, 3),
    ]
    incomplete_rows = [
        make_stored_row(None, at("11:00", NEXT_DAY), 100, None),
        make_stored_row(7, None, 2, 2),
    ]
    source = write_tables(tmp_path, hist_traffic=[*rows, *incomplete_rows])
    expected = [
        ("2025-03-05", 2, 15, 3, 40, 7),
        (NEXT_DAY, 1, 3, 0, 118, 3),
        (None, 0, None, None, 2, 2),
    ]
    assert_rows_equal(history.history_daily_corrected(spark, source), expected)
    assert_rows_equal(
        history.history_daily_report(spark, source),
        [(row[0], *row[-2:]) for row in expected],
    )
    assert_rows_equal(
        history.history_daily_corrected(spark, source, since=date(2025, 3, 6)),
        expected[1:2],
    )


def test_daily_history_groups_incidents_by_clear_date(spark, tmp_path):
    reports = [report(1, 7, 5, 1, at("09:00")), report(2, 7, 5, 0, at("10:00"))]
    reports += [
        report(3, 7, 2, 1, at("23:00")),
        report(4, 7, 2, 0, at("01:00", NEXT_DAY)),
    ]
    pings = [ping(loc, 7, loc, "a", at("09:30")) for loc in (2, 3, 6)] + [
        ping(9, 7, 3, "a", at("23:30"))
    ]
    daily_df = incidents.daily_history(
        spark, write_tables(tmp_path, incident_reports=reports, pings=pings)
    )
    assert_rows_equal(
        daily_df, [("2025-03-05", 1, 3, 1, 3, 1), (NEXT_DAY, 1, 1, 0, 4, 2)]
    )


def test_only_distant_reports_during_an_open_incident_are_masked(spark, tmp_path):
    report_specs = [
        (5, 1, "09:00"),
        (7, 1, "09:05"),
        (8, 1, "09:10"),
        (8, 1, "09:20"),
        (5, 0, "09:30"),
        (12, 1, "09:40"),
    ]
    reports = [
        report(seq, 7, loc, occur_clear, at(time_str))
        for seq, (loc, occur_clear, time_str) in enumerate(report_specs)
    ]
    source = write_tables(
        tmp_path, incident_reports=reports, pings=[ping(1, 7, 4, "a", at("09:15"))]
    )
    assert_rows_equal(
        incidents.masked_incidents(spark, source),
        [(7, 0, 5, 8, 2, at("09:10"), at("09:20"))],
    )
