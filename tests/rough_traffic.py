"""Generators for small, dense input tables with dirty data. All data, including the corrupted text, is synthetic.

Events cluster around hour and day boundaries, where the library splits its work into time slices. The
data is skewed: one route and one user account for a large share of the rows.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

from tailback.streaming.run import Schedule
from tests.support import at, make_log_row, message, ping, report, write_tables

_BURST_TIMES = [
    datetime(2025, 3, 16, 22) + timedelta(minutes=minutes)
    for minutes in (0, 10, 16, 60, 120, 135, 180, 3000)
]
_ROUTES = [42, 42, 42, 0, 7, 1001]
_USERS = [
    "shared",
    "shared",
    "shared",
    "",
    " a",
    "a",
    "A",
    "\u00e9",
    "e\u0301",
    'say "hi"',
    "\U0001f697",
]
_ARRIVAL_LAG_SECONDS = [0.25] * 12 + [3.9, 45, 600, 600.000001, -600, -600.5, -20, 5000]
# Both restarts occur mid-burst and mid-batch.
_RESTART_TIMES = [at("22:10:01.5", "2025-03-16"), at("00:14:58.5", "2025-03-17")]
_QUEUE_RESTART_SEQS = [150, 4 * 10**14]


def generate_dirty_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pings, reports = _events(rng)
    topic_pings, topic_reports = _events(rng)
    return {
        "pings": _inject_duplicates(rng, pings),
        "incident_reports": _inject_duplicates(rng, reports),
        "user_pos": [
            _maybe_corrupt(rng, message(row), "payload") for row in topic_pings
        ],
        "user_accident": [
            _maybe_corrupt(rng, message(row), "payload") for row in topic_reports
        ],
        "raw_input": _generate_queue(rng),
        "hist_traffic": _inject_duplicates(rng, _history(rng)),
        "counter_store": _generate_counters(),
        "route_lookups": _generate_lookups(
            rng, [row["ts"] for row in reports if row["ts"]]
        ),
        "roads": [
            {"route": route, "loc_start": start, "loc_end": end}
            for route, start, end in [
                (0, 0, 4),
                (7, 3, 6),
                (42, 1, 5),
                (8, 6, 6),
                (9, 7, 10**15),
            ]
        ],
        "event_log": _generate_event_log(rng),
    }


def run_with_restarts(spark, job, base_dir):
    """Feed the dirty tables to a streaming job in arrival order across three runs and return the final result.

    The first run leaves its last batches open. The second finalizes its batches, and the third adds rows to them.
    """

    def assign_increment(row):
        arrival_time = row.get("arrived_at") or row.get("asked_at")
        return (
            sum(arrival_time >= cutoff for cutoff in _RESTART_TIMES)
            if arrival_time
            else sum(row["seq"] >= cutoff for cutoff in _QUEUE_RESTART_SEQS)
        )

    for tables, mode in zip(
        _split_into_increments(assign_increment),
        ["catch_up", "replay", "replay"],
        strict=True,
    ):
        source_dir = write_tables(base_dir / "source", **tables)
        result = job(
            spark, source_dir, str(base_dir / "target"), schedule=Schedule(mode)
        )
    return result


def write_shuffled_tables(output_dir):
    """Write the dirty tables with rows randomly split across three files each, and return the directory."""
    rng = random.Random(2)
    return [
        write_tables(output_dir, **tables)
        for tables in _split_into_increments(lambda row: rng.randrange(3))
    ][-1]


def _split_into_increments(assign_increment):
    tables = generate_dirty_tables()
    increments = [defaultdict(list) for _ in range(3)]
    for name in (
        "pings",
        "incident_reports",
        "user_pos",
        "user_accident",
        "raw_input",
        "route_lookups",
        "event_log",
    ):
        for row in tables[name]:
            increments[assign_increment(row)][name].append(row)
    return increments


def _random_timestamp(rng):
    return rng.choice(_BURST_TIMES) + timedelta(seconds=rng.randint(-70, 70))


def _events(rng):
    def random_times():
        ts = _random_timestamp(rng)
        return {
            "ts": ts,
            "arrived_at": ts + timedelta(seconds=rng.choice(_ARRIVAL_LAG_SECONDS)),
        }

    def random_location():
        low_traffic_route = rng.randrange(100, 112)
        return {
            "route": rng.choice([*_ROUTES, low_traffic_route]),
            "loc": rng.randrange(8),
        }

    pings = [
        ping(seq, user_id=rng.choice(_USERS), **random_location(), **random_times())
        for seq in rng.sample(range(5000), 900)
    ]
    reports = [
        report(
            seq,
            occur_clear=rng.choice([0, 1] * 10 + [2]),
            duration=rng.randrange(15),
            **random_location(),
            **random_times(),
        )
        for seq in rng.sample(range(5000), 500)
    ]
    return [_maybe_inject_null(rng, row) for row in pings], [
        _maybe_inject_null(rng, row) for row in reports
    ]


def _generate_event_log(rng):
    pings, reports = (
        [row for row in rows if row["ts"] and row["route"] is not None]
        for rows in _events(rng)
    )
    ping_groups = defaultdict(list)
    for row in pings:
        ping_groups[
            row["route"], make_log_row(row)["batch_start"], rng.randrange(2)
        ].append({**row, "seq": row["seq"] + 5000})
    rows = [make_log_row(*group) for group in ping_groups.values()] + [
        make_log_row(row) for row in reports
    ]
    return [
        {**row, "pings": rng.choice([None, [], [None]])} if rng.random() < 0.03 else row
        for row in rows
    ]


def _maybe_inject_null(rng, row):
    nullable_columns = [name for name in row if name not in ("seq", "arrived_at")]
    return {**row, rng.choice(nullable_columns): None} if rng.random() < 0.05 else row


def _inject_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _maybe_corrupt(rng, row, column):
    text = row[column]
    corrupted_values = [
        text[: len(text) // 2],
        "",
        text + " x",
        f"[{text}]",
        text.replace("2025-03", "2025-13"),
    ]
    return {**row, column: rng.choice(corrupted_values)} if rng.random() < 0.05 else row


def _generate_queue(rng):
    def random_record():
        route = rng.choice([*_ROUTES, "007"])
        record_type = rng.choice("0122")
        if record_type != "2":
            return f"{record_type} {route}\t{rng.randrange(8)} {_random_timestamp(rng)} {record_type} {rng.randrange(15)}"
        pings = [
            f"{rng.randrange(8)} u{index} {_random_timestamp(rng)}"
            for index in range(rng.randrange(5))
        ]
        return f" 2  {route} {' '.join(pings)}"

    seqs = rng.sample(range(300), 200) + rng.sample(range(10**15), 200)
    return [
        _maybe_corrupt(rng, {"seq": seq, "record_text": random_record()}, "record_text")
        for seq in seqs
    ]


def _history(rng):
    def random_row():
        counts = {"users_total": rng.randrange(50), "users_affected": rng.randrange(4)}
        tod = _random_timestamp(rng).replace(second=0) - timedelta(
            days=rng.choice([0, 16, 60])
        )
        location = {
            "route": rng.choice([*_ROUTES, rng.randrange(30)]),
            "loc": rng.randrange(3),
        }
        return {"tod": tod, **location, **counts, "duration": rng.randrange(4)}

    return [_maybe_inject_null(rng, random_row()) for _ in range(400)]


def _generate_counters():
    counters = {
        "users_total": "999999999999999999",
        "users_affected": "n/a",
        "incidents_reported": "007",
        "users_total_on_route_42": "100",
        "users_affected_on_route_42": "12.0",
        "users_total_on_route_042": "5",
        "users_total_on_route_7": "0",
        "users_affected_on_route_72": "3",
        "users_affected_on_route_": "1",
        "incidents_reported_on_route_42": "3",
        "incidents_cleared_on_route_42": "2",
        "incidents_reported_on_route_5": "3",
        "incidents_cleared_on_route_5": "2",
        "incident_on_route_42": "0",
        "incident_on_route_5": "",
        "incident_on_route_0": "3",
        "Incident_on_route_6": "1",
        "note": "unrelated",
    }
    return [
        {"counter_key": key, "counter_value": value} for key, value in counters.items()
    ]


def _generate_lookups(rng, report_times):
    route_args = ["42"] * 6 + [
        "0",
        "7",
        "5",
        "101",
        "042",
        "42 ",
        "+42",
        "",
        "*",
        "4*",
        "?2",
        "[4-7]2",
        "4.",
        "x" * 600,
    ]
    lookup_ids = count()
    return [
        {
            "lookup_id": next(lookup_ids),
            "asked_at": rng.choice(report_times)
            + timedelta(microseconds=rng.choice([-1, 0, 0, 10**10])),
            "endpoint": endpoint,
            "route_arg": route_arg,
        }
        for endpoint in ["conditions"] * 8 + ["curr", "curr", "Curr"]
        for route_arg in route_args
    ]
