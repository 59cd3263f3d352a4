"""Test the sliced lifecycle state machine against a sequential implementation and a hand-computed scenario."""

import random
from itertools import product

import pyarrow as pa
import pytest

from tailback.operators.events import explode_copies
from tailback.operators.lifecycle import KINDS, get_accepted_records, run_lifecycle
from tailback.plans import alerts, incidents
from tests.support import assert_rows_equal, at, ping, report, write_tables


def simulate_transitions(kinds, transition_count):
    """For each event kind, yield whether it is accepted and the resulting transition count."""
    for kind in kinds:
        accepted = kind == KINDS[transition_count % 3]
        transition_count += accepted
        yield accepted, transition_count


def test_lifecycle_matches_simulation_across_slicings_and_initial_states(spark):
    cases = list(product(product(KINDS, repeat=5), product([0, 1], repeat=4), range(3)))
    rng = random.Random(0)
    for _ in range(50):
        cases.append(
            (
                rng.choices(KINDS, k=300),
                rng.choices([0, 1], [20, 1], k=299),
                rng.randrange(9),
            )
        )

    log, expected = [], []
    for route, (kinds, boundary_flags, initial_count) in enumerate(cases):
        for seq, (kind, outcome) in enumerate(
            zip(kinds, simulate_transitions(kinds, initial_count), strict=True)
        ):
            log.append(
                {
                    "route": route,
                    "slice": sum(boundary_flags[:seq]),
                    "batch": seq,
                    "clock": 0,
                    "seq": seq,
                    "kind": kind,
                }
            )
            expected.append((route, seq, *outcome))
    log = spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(log, len(log)))
    ).checkpoint()
    state_df = spark.createDataFrame(
        pa.table({"route": range(len(cases)), "turns": [case[2] for case in cases]})
    )

    columns = ["route", "seq", "accepted", "turns"]
    assert_rows_equal(run_lifecycle(log, state_df).select(columns), expected)
    assert_rows_equal(
        get_accepted_records(log, state_df).select(columns),
        [row for row in expected if row[2]],
    )


def test_explode_copies_numbers_rows_without_gaps(spark):
    copies_df = explode_copies(
        spark.sql(
            "SELECT * FROM VALUES (0L), (1L), (10000L), (25001L) AS records(copies)"
        )
    )
    sums_df = copies_df.groupBy("copies").agg({"copy": "sum"})
    assert_rows_equal(
        sums_df, [(count, count * (count + 1) // 2) for count in (1, 10_000, 25_001)]
    )


@pytest.fixture(scope="module")
def scenario(tmp_path_factory):
    """Write two days of events covering every combination of event kind and route state."""
    next_day = "2025-03-06"
    reports = [
        report(1, 7, 105, 0, at("13:00:00"), 9),
        report(4, 7, 105, 1, at("13:00:05")),
        report(5, 7, 110, 1, at("13:00:05")),
        report(6, 7, 105, 0, at("13:00:06"), 6),
        report(10, 7, 101, 1, at("13:00:08")),
        report(12, 7, 112, 0, at("13:00:12"), 8),
        report(13, 7, 108, 1, at("13:00:13")),
        report(16, 7, 108, 0, at("09:30:00", next_day), 5),
        report(17, 0, 0, 1, at("09:30:01", next_day)),
        report(19, 9, 135, 1, at("09:30:03", next_day)),
    ]
    pings = [
        ping(2, 7, 104, "user1", at("13:00:01")),
        ping(3, 7, 103, "user1", at("13:00:04")),
        ping(7, 7, 102, "user2", at("13:00:06")),
        ping(8, 7, 105, "user1", at("13:00:06")),
        ping(9, 7, 111, "user3", at("13:00:07")),
        ping(11, 7, 104, "user4", at("13:00:09")),
        ping(14, 7, 109, "user5", at("13:00:21")),
        ping(15, 7, 110, "user6", at("13:00:22")),
        ping(18, 0, 1, "user7", at("09:30:02", next_day)),
        ping(20, 8, 120, "user8", at("09:30:03", next_day)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("scenario"), pings=pings, incident_reports=reports
    )


def test_scenario_discards_invalid_transitions(spark, scenario):
    assert_rows_equal(
        incidents.discarded_events(spark, scenario).select("seq", "reason"),
        [
            (1, "nothing_open"),
            (2, "nothing_open"),
            (5, "already_open"),
            (6, "clear_before_positions"),
            (10, "already_open"),
            (11, "already_counted"),
            (20, "nothing_open"),
        ],
    )


def test_scenario_history_has_per_incident_and_legacy_counts(spark, scenario):
    assert_rows_equal(
        incidents.incident_history(spark, scenario),
        [
            (7, 1, at("13:00:12"), 105, 8, 4, 2, 4, 1),
            (7, 2, at("09:30:00", "2025-03-06"), 108, 5, 2, 0, 6, 3),
        ],
    )


def test_scenario_leaves_two_incidents_open(spark, scenario):
    open_incidents_df = incidents.open_incidents(spark, scenario).select(
        "route", "loc", "awaiting"
    )
    assert_rows_equal(open_incidents_df, [(0, 0, "clear"), (9, 135, "positions")])
    assert_rows_equal(
        incidents.global_summary(spark, scenario).drop("summary_json"),
        [(4, 3, 2, 2, 4, 2)],
    )


@pytest.mark.parametrize(
    ("distance", "users"),
    [(0, ["user1"]), (2, ["user1", "user4"]), (3, ["user1", "user2", "user4"])],
)
def test_scenario_alerts_each_commuter_within_distance_once(
    spark, scenario, distance, users
):
    alerts_df = alerts.user_alerts(spark, scenario, distance=distance).select(
        "incident_seq", "user_id"
    )
    assert_rows_equal(alerts_df, [(4, user) for user in users])


def test_scenario_impact_with_daily_batch_interval(spark, scenario):
    impact_df = incidents.incident_impact(spark, scenario, interval=86_400).drop(
        "first_ts"
    )
    assert_rows_equal(impact_df, [(7, 1, 105, 8, 4, 3), (0, 1, 0, 1, 0, 1)])
