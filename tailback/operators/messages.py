"""Decode, validate and encode the JSON messages of the position and incident topics.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.barrier import evaluate_once
from tailback.functions.clock import TIME_FORMAT
from tailback.functions.text import NUMBER_PATTERN, TIMESTAMP_PATTERN
from tailback.sources.tables import INCIDENT_TOPIC, POSITION_TOPIC

# Number of partitions per topic.
TOPIC_PARTITIONS = 18

# Wire format: maps each column name to its JSON field name.
PING_FIELDS = {
    "route": "user_route_num",
    "loc": "user_loc",
    "user_id": "user_id",
    "ts": "ts",
}
REPORT_FIELDS = {
    "route": "incident_route_num",
    "loc": "incident_loc",
    "ts": "ts",
    "kind": "occur_clear",
    "duration": "accident_duration",
}

_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Unquoted numbers that the JSON reader would normalise: -0, and those with a fraction or exponent.
_NON_CANONICAL_NUMBER_PATTERN = r'"(?<=\w")\s*:\s*((?=-0|-?\d+[.eE])-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'


def report_kind(flag: Column) -> Column:
    """Map the ``occur_clear`` flag to a report kind: 1 to ``incident``, 0 to ``clear``, otherwise null."""
    flag_str = flag.cast("string")
    return F.when(flag_str == "1", "incident").when(flag_str == "0", "clear")


class _FieldParser(NamedTuple):
    """An optional validation regex for a field, and a function that converts its text to a typed value."""

    pattern: str | None
    convert: Callable[[Column], Column]


_NUMBER_PARSER = _FieldParser(NUMBER_PATTERN, lambda text: text.try_cast("bigint"))
_FIELD_PARSERS = {
    "route": _NUMBER_PARSER,
    "loc": _NUMBER_PARSER,
    "duration": _NUMBER_PARSER,
    "ts": _FieldParser(TIMESTAMP_PATTERN, lambda text: text.try_cast("timestamp")),
    "kind": _FieldParser("[01]", report_kind),
    "user_id": _FieldParser(None, lambda text: text),
}


def decode_positions(messages: DataFrame) -> DataFrame:
    """Decode the position topic into one row per message, setting ``reason`` on invalid messages."""
    return _decode(messages, POSITION_TOPIC, PING_FIELDS).withColumn(
        "kind", F.lit("positions")
    )


def decode_incidents(messages: DataFrame) -> DataFrame:
    """Decode the incident topic into one row per message, setting ``reason`` on invalid messages."""
    return _decode(messages, INCIDENT_TOPIC, REPORT_FIELDS)


def decode_topics(positions_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Decode and union both topics. The ``kind`` column distinguishes pings, incidents and clears."""
    return decode_positions(positions_df).unionByName(
        decode_incidents(incidents_df), allowMissingColumns=True
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the typed columns of successfully decoded messages."""
    return decoded.where("reason IS NULL").drop(
        "topic", "partition_num", "reason", "payload"
    )


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with a ``reason`` of ``bad_json``, ``missing_field`` or ``bad_value``."""
    return decoded.where("reason IS NOT NULL").select(
        "topic", "seq", "partition_num", "reason", "payload"
    )


def encode_positions(pings_df: DataFrame) -> DataFrame:
    """Serialise complete pings as messages for the position topic."""
    return _encode(pings_df, PING_FIELDS)


def encode_incidents(reports_df: DataFrame) -> DataFrame:
    """Serialise complete reports, classified by ``kind``, as messages for the incident topic."""
    return _encode(
        reports_df.withColumn("kind", F.expr("int(kind = 'incident')")), REPORT_FIELDS
    )


def _decode(messages: DataFrame, topic: str, fields: Mapping[str, str]) -> DataFrame:
    # Fast path: nearly all payloads have exactly these fields, in order, well formed and without
    # escapes. Splitting those on quotes is several times faster than parsing them as JSON.
    fast_path_pattern = ", ?".join(
        f'"{field}": ?"{_FIELD_PARSERS[name].pattern or _UNESCAPED_CHARS_PATTERN}"'
        for name, field in fields.items()
    )
    is_fast_path = F.col("usual")
    parsed_df = messages.withColumn(
        "usual",
        F.col("payload").rlike(rf"\A\{{{fast_path_pattern}\}}\z").eqNullSafe(True),
    )
    parsed_df = _parse_json_body(
        parsed_df, F.when(~is_fast_path, F.col("payload")), list(fields.values())
    )
    if "user_id" in fields:
        parsed_df = parsed_df.select(
            "*",
            evaluate_once(_extract_raw_nested_json(fields["user_id"]).alias("nested")),
        )

    def parse_field(index: int, name: str) -> Column:
        pattern, convert = _FIELD_PARSERS[name]
        fast_path_text = F.expr(
            f"""substring_index(substring_index(payload, '"', {4 * index + 4}), '"', -1)"""
        )
        json_text = F.col(f"body.{fields[name]}")
        validated_text = (
            F.when(json_text.rlike(rf"\A{pattern}\z"), json_text)
            if pattern
            else F.coalesce("nested", json_text)
        )
        return convert(F.when(is_fast_path, fast_path_text).otherwise(validated_text))

    typed_df = parsed_df.withColumns(
        {name: parse_field(index, name) for index, name in enumerate(fields)}
    )
    missing_field_sql = " OR ".join(
        f"body.{field} IS NULL" for field in fields.values()
    )
    reason = F.expr(f"""
        CASE WHEN NOT usual AND body IS NULL THEN 'bad_json'
             WHEN NOT usual AND ({missing_field_sql}) THEN 'missing_field'
             WHEN {" OR ".join(f"{name} IS NULL" for name in fields)} THEN 'bad_value'
        END""")
    validated_df = typed_df.select(
        *messages.columns, evaluate_once(*fields, reason.alias("reason"))
    )
    return validated_df.withColumns(
        {"topic": F.lit(topic), "payload": F.expr("IF(reason IS NULL, NULL, payload)")}
    )


def _parse_json_body(
    messages: DataFrame, payload: Column, fields: list[str]
) -> DataFrame:
    """Add a ``body`` struct with ``fields`` as strings, or null unless ``payload`` is exactly one JSON object.

    The JSON reader ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel derived from its hash. The payload is valid only
    if the reader reaches the sentinel without recovering from a parse error.
    """
    sentinel = F.xxhash64(payload).cast("string")
    quoted_payload = F.regexp_replace(payload, _NON_CANONICAL_NUMBER_PATTERN, '":"$1"')
    envelope = F.concat(
        F.lit('{"objects": ['),
        quoted_payload,
        F.lit(', {"seal": '),
        sentinel,
        F.lit("}]}"),
    )
    fields_ddl = ", ".join(f"{field}: STRING" for field in [*fields, "seal"])
    parsed_envelope = F.from_json(
        envelope,
        f"objects ARRAY<STRUCT<{fields_ddl}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = messages.select("*", evaluate_once(parsed_envelope.alias("envelope")))
    is_valid_json = F.isnull("envelope.corrupt") & (
        F.expr("get(envelope.objects, 1).seal") == sentinel
    )
    return parsed_df.withColumn(
        "body", F.when(is_valid_json, F.get("envelope.objects", 0))
    )


def _extract_raw_nested_json(field: str) -> Column:
    """Return the raw text of ``field`` if it is an object or array, since the JSON reader would normalise it."""

    def consume_token(state: Column, token: Column) -> Column:
        is_member_end = (state.depth == 0) | ((state.depth == 1) & token.isin(",", "}"))
        is_target_field = is_member_end & state.member.rlike(rf'\A\s*"{field}"')
        return F.struct(
            (
                state.depth
                + token.isin("[", "{").cast("int")
                - token.isin("]", "}").cast("int")
            ).alias("depth"),
            F.when(is_member_end, "")
            .otherwise(F.concat(state.member, token))
            .alias("member"),
            F.when(is_target_field, state.member).otherwise(state.found).alias("found"),
        )

    initial_state = F.expr("struct(0 AS depth, '' AS member, '' AS found)")
    member = F.aggregate(
        F.regexp_extract_all("payload", F.lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
    ).found
    raw_value = F.regexp_substr(
        F.regexp_replace(member, r"\A[^:]*:\s*", ""), F.lit(r"(?s)\A[\[{].*[\]}]")
    )
    return F.when(F.col(f"body.{field}").rlike(r"\A[\[{]"), raw_value)


def _encode(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    df = df.withColumn("ts", F.date_format("ts", TIME_FORMAT))
    body = F.struct(
        *[F.col(name).cast("string").alias(field) for name, field in fields.items()]
    )
    partition = F.pmod("route", F.lit(TOPIC_PARTITIONS)).cast("int")
    return df.select(
        "seq",
        partition.alias("partition_num"),
        "arrived_at",
        F.to_json(body).alias("payload"),
    )
