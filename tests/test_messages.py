"""Test decoding and encoding of topic messages. The malformed payloads are synthetic."""

import json
import random
import re
from datetime import datetime

import pytest

from tailback.operators.messages import decode_incidents, decode_positions
from tailback.plans.topics import ingest_incidents, ingest_positions, publish_events
from tailback.sources import kafka
from tailback.sources.store import load_table
from tailback.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, at, write_tables

PING_JSON = '{"user_route_num": "7", "user_loc": "103", "user_id": "u", "ts": "2025-03-05 13:00:04"}'
REPORT_JSON = (
    '{"incident_route_num": "7", "incident_loc": "105", "ts": "2025-03-05 13:00:05", '
    '"occur_clear": "1", "accident_duration": "0"}'
)

VALID_PINGS = {
    PING_JSON: (7, "u"),
    f" \n{PING_JSON}\t": (7, "u"),
    PING_JSON.replace(", ", ",").replace(": ", ":"): (7, "u"),
    json.dumps(dict(reversed(json.loads(PING_JSON).items()))): (7, "u"),
    PING_JSON.replace('"7"', '"007"'): (7, "u"),
    PING_JSON.replace('"7"', "7"): (7, "u"),
    PING_JSON.replace('"7"', r'"\u0037"'): (7, "u"),
    PING_JSON.replace('"7"', f'"{"9" * 18}"'): (10**18 - 1, "u"),
    PING_JSON.replace('"u"', '""'): (7, ""),
    PING_JSON.replace('"u"', '" \u00c9\U0001f697 "'): (7, " \u00c9\U0001f697 "),
    PING_JSON.replace('"u"', r'"a\": 1.50, \\"'): (7, 'a": 1.50, \\'),
    PING_JSON.replace('"u"', "1.50"): (7, "1.50"),
    PING_JSON.replace('"u"', "true"): (7, "true"),
    PING_JSON.replace(
        "}", ', "app": {"ts": "unset"}, "trace": "' + "x" * 50_000 + '"}'
    ): (7, "u"),
}
INVALID_PINGS = {
    "bad_json": [
        None,
        "",
        "null",
        "7",
        PING_JSON[:-1],
        PING_JSON + " x",
        PING_JSON + PING_JSON,
        f"{PING_JSON}, {PING_JSON}",
        f"[{PING_JSON}]",
        PING_JSON + "]",
        PING_JSON + "] {}",
        PING_JSON.replace('"', "'"),
        PING_JSON.replace("}", ",}"),
        PING_JSON.replace('"u"', "NaN"),
        PING_JSON.replace('"7"', "07"),
        PING_JSON.replace('"u"', '"a\tb"'),
    ],
    "missing_field": [
        "{}",
        PING_JSON.replace('"u"', "null"),
        PING_JSON.replace("user_loc", "USER_LOC"),
        PING_JSON.replace('"u"', "null").replace('"7"', '"x"'),
    ],
    "bad_value": [
        *[
            PING_JSON.replace('"7"', bad_route)
            for bad_route in ['""', '" 7"', '"+7"', '"7.0"', r'"7\n"', '"\u0667"']
        ],
        *[PING_JSON.replace('"7"', unquoted) for unquoted in ["-0", "7e0", "9" * 19]],
        *[
            PING_JSON.replace("2025-03-05", day)
            for day in ["2025-02-30", "2025-3-5", "0000-01-01"]
        ],
        *[
            PING_JSON.replace(" 13:00:04", time_str)
            for time_str in ["", "T13:00:04", " 24:00:00", " 13:00:60", " 13:00:04.0"]
        ],
    ],
}


def decoded(spark, source_dir, topic, decode, payloads):
    rows = [{"seq": seq, "payload": text} for seq, text in enumerate(payloads)]
    return (
        decode(read_table(spark, write_tables(source_dir, **{topic: rows}), topic))
        .orderBy("seq")
        .collect()
    )


def test_valid_pings_decode_regardless_of_json_formatting(spark, tmp_path):
    rows = decoded(spark, tmp_path, "user_pos", decode_positions, VALID_PINGS)
    assert [(row.reason, row.loc, (row.route, row.user_id)) for row in rows] == [
        (None, 103, expected) for expected in VALID_PINGS.values()
    ]


@pytest.mark.parametrize("reason", INVALID_PINGS)
def test_invalid_pings_retain_payload_and_first_rejection_reason(
    spark, tmp_path, reason
):
    rows = decoded(spark, tmp_path, "user_pos", decode_positions, INVALID_PINGS[reason])
    assert [(row.payload, row.reason) for row in rows] == [
        (payload, reason) for payload in INVALID_PINGS[reason]
    ]


def decode_ping_with_stdlib(payload):
    """Decode a ping with the standard library and return (route, loc, user_id) or the rejection reason."""
    try:
        body = json.loads(payload, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(body, dict):
        return "bad_json"
    values = [
        body.get(field) for field in ("user_route_num", "user_loc", "user_id", "ts")
    ]
    if None in values:
        return "missing_field"
    route, loc, user_id, ts = (
        value if isinstance(value, str) else json.dumps(value) for value in values
    )
    try:
        has_valid_timestamp = datetime.fromisoformat(ts).isoformat(" ")[:19] == ts
    except ValueError:
        return "bad_value"
    has_valid_numbers = all(
        re.fullmatch("[0-9]{1,18}", number) for number in (route, loc)
    )
    return (
        (int(route), int(loc), user_id)
        if has_valid_timestamp and has_valid_numbers
        else "bad_value"
    )


def test_fuzzed_pings_match_stdlib_decoder(spark, tmp_path):
    rng = random.Random(0)
    snippets = [*'{}[]",:\\ \t\n0179.e-', "", "null", "true", '"x": 1, ']

    def make_fuzzed_payload():
        text = rng.choice(
            [PING_JSON, PING_JSON.replace('"7"', "7").replace('"u"', "12")]
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(snippets)
                + text[index + rng.choice([0, 1, 3]) :]
            )
        return text

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    rows = decoded(spark, tmp_path, "user_pos", decode_positions, payloads)
    for payload, row in zip(payloads, rows, strict=True):
        assert (
            row.reason or (row.route, row.loc, row.user_id)
        ) == decode_ping_with_stdlib(payload), payload


def test_occur_clear_flag_must_be_exactly_zero_or_one(spark, tmp_path):
    payloads = [
        REPORT_JSON.replace('"1"', flag)
        for flag in ['"1"', '"0"', "0", '"01"', '"2"', "true"]
    ]
    rows = decoded(spark, tmp_path, "user_accident", decode_incidents, payloads)
    assert [row.kind or row.reason for row in rows] == [
        "incident",
        "clear",
        "clear",
        *["bad_value"] * 3,
    ]


def test_every_message_is_either_valid_or_quarantined(spark, rough, tmp_path):
    valid_df = ingest_positions(spark, rough, str(tmp_path)).select("seq")
    rejected_df = load_table(spark, str(tmp_path / "rejected_pings")).select("seq")
    assert_matches_sql(valid_df.union(rejected_df), "SELECT seq FROM user_pos", rough)


def test_archived_events_round_trip_through_publish_and_ingest(spark, rough, tmp_path):
    publish_events(spark, rough, str(tmp_path))
    assert_matches_sql(
        ingest_positions(spark, str(tmp_path)),
        "FROM pings WHERE COLUMNS(*) IS NOT NULL",
        rough,
    )
    reports_sql = """
        SELECT seq, route, loc, ts, ['clear', 'incident'][occur_clear + 1] AS kind, duration, arrived_at
        FROM incident_reports WHERE COLUMNS(*) IS NOT NULL AND occur_clear < 2"""
    assert_matches_sql(ingest_incidents(spark, str(tmp_path)), reports_sql, rough)


def test_converts_to_and_from_kafka_records(spark):
    records_df = spark.sql(
        "SELECT *, TIMESTAMP '2025-03-05 13:00:00' AS timestamp, binary('\u00e9') AS value "
        "FROM VALUES (0, 1L), (1, 1L), (1, 2L) AS records(partition, offset)"
    )
    messages_df = kafka.from_kafka_records(records_df)
    assert_rows_equal(
        messages_df,
        [
            (seq, partition, at("13:00"), "\u00e9")
            for seq, partition in [(4096, 0), (4097, 1), (8193, 1)]
        ],
    )
    assert_rows_equal(
        kafka.to_kafka_records(messages_df, "user_pos"),
        [(key, "\u00e9", int(key), "user_pos") for key in "011"],
    )
    with pytest.raises(Exception, match="at most 4096 partitions"):
        kafka.from_kafka_records(
            records_df.withColumn("partition", records_df.partition + 4096)
        ).collect()


def test_nested_user_id_preserves_raw_json_text(spark, tmp_path):
    nested_ids = [
        '{"a": 1.50}',
        "[1.50, 2]",
        '[ {"user_id": [-0, "],\\"}"]} ,\n1e3 ]',
        "{}",
    ]
    payloads = [
        PING_JSON.replace('"u"', f' {text} , "more": {{"user_id": [0]}}')
        for text in nested_ids
    ]
    payloads.append(PING_JSON.replace('"u"', '"[1.50,  \\u0032]"'))
    rows = [
        {"seq": seq, "arrived_at": at("13:00"), "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    pings_df = ingest_positions(spark, write_tables(tmp_path, user_pos=rows))
    assert_rows_equal(
        pings_df.select("seq", "user_id"), enumerate([*nested_ids, "[1.50,  2]"])
    )
