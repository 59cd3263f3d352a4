"""Parse the analyser's queue of text records, whose tokens are separated by ASCII whitespace.

======== =================================================
incident ``1 route loc date clock 1 duration``
clear    ``0 route loc date clock 0 duration``
pings    ``2 route``, then ``loc user_id date clock`` each
======== =================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.barrier import evaluate_once
from tailback.functions.text import NUMBER_PATTERN, TIMESTAMP_PATTERN
from tailback.operators.messages import report_kind
from tailback.operators.ordered import add_balanced_slices

_REPORT_PATTERN = (
    rf"([01]) {NUMBER_PATTERN} {NUMBER_PATTERN} {TIMESTAMP_PATTERN} \1 {NUMBER_PATTERN}"
)
# The quantifier is possessive so that a batch of any length is matched without recursion.
_BATCH_PATTERN = rf"2 {NUMBER_PATTERN}(?: {NUMBER_PATTERN} \S++ {TIMESTAMP_PATTERN})++"
# Each space in the patterns matches any run of whitespace.
_RECORD_PATTERN = rf"\A\s*+(?:{_REPORT_PATTERN}|{_BATCH_PATTERN})\s*+\z".replace(
    " ", r"\s++"
)

_SLICES_PER_CORE = 4
_MAX_SLICES = 4096


def parse_records(queue_df: DataFrame) -> DataFrame:
    """Parse each record into ``seq, kind, route, ts, loc, duration, pings, record_text``.

    A batch's ``ts`` is that of its earliest ping. A record with any malformed field gets the kind
    ``invalid`` and keeps its raw text, with the typed columns set to null.
    """

    def bigint_sql(index: int | str) -> str:
        return f"try_cast(get(tokens, {index}) AS BIGINT)"

    def timestamp_sql(index: int | str) -> str:
        return f"try_cast(get(tokens, {index}) || ' ' || get(tokens, {index} + 1) AS TIMESTAMP)"

    normalised_text = F.regexp_replace("record_text", r"[\t-\r]", " ")
    tokens = F.when(
        F.col("record_text").rlike(_RECORD_PATTERN),
        F.array_remove(F.split(normalised_text, " "), ""),
    )
    ping_sql = f"struct({bigint_sql('i')} AS loc, get(tokens, i + 1) AS user_id, {timestamp_sql('i + 2')} AS ts)"
    parsed_df = queue_df.withColumn("tokens", tokens).selectExpr(
        *queue_df.columns,
        "get(tokens, 0) AS tag",
        f"{bigint_sql(1)} AS route",
        f"IF(get(tokens, 0) = '2', NULL, {bigint_sql(2)}) AS loc",
        f"IF(get(tokens, 0) = '2', NULL, {timestamp_sql(3)}) AS ts",
        f"IF(get(tokens, 0) = '2', NULL, {bigint_sql(6)}) AS duration",
        f"IF(get(tokens, 0) = '2', transform(sequence(2, size(tokens) - 4, 4), i -> {ping_sql}), NULL) AS pings",
    )
    # The regex has validated everything except whether the timestamps are valid dates and times.
    kind = (
        F.when(F.isnotnull("ts"), report_kind(F.col("tag")))
        .when(F.expr("forall(pings.ts, ts -> ts IS NOT NULL)"), "positions")
        .otherwise("invalid")
    )
    classified_df = parsed_df.withColumns(
        {"kind": kind, "ts": F.expr("coalesce(ts, array_min(pings.ts))")}
    )
    typed_exprs = [
        f"IF(kind = 'invalid', NULL, {name}) AS {name}"
        for name in ("route", "ts", "loc", "duration", "pings")
    ]
    output_exprs = [
        "kind",
        *typed_exprs,
        "IF(kind = 'invalid', record_text, NULL) AS record_text",
    ]
    return classified_df.select("seq", evaluate_once(*map(F.expr, output_exprs)))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that are incidents, clears or ping batches."""
    return records.where("kind != 'invalid'").drop("record_text")


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw text of records that failed to parse, for quarantine."""
    return records.where("kind = 'invalid'").select("seq", "record_text")


def explode_record_pings(records: DataFrame) -> DataFrame:
    """Explode each valid batch into one row per ping, with its 1-based position in ``ping_num``."""
    pings_df = records.select("seq", "route", F.posexplode("pings"))
    return pings_df.selectExpr(
        "seq", "pos + 1 AS ping_num", "route", "col.loc", "col.user_id", "col.ts"
    )


def queue_log(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert parsed records into an event log and its pings, using queue order as log order.

    Each record is its own batch. Gaps in ``seq`` can be arbitrarily large, so slice boundaries are
    based on its quantiles.
    """
    log_df = (
        filter_valid_records(records)
        .drop("pings", "batch")
        .selectExpr("*", "seq AS batch", "ts AS clock", "1L AS copies")
    )
    num_slices = min(
        _SLICES_PER_CORE * records.sparkSession.sparkContext.defaultParallelism,
        _MAX_SLICES,
    )
    pings_df = records.selectExpr(
        "route", "seq AS batch", "explode(pings.loc) AS loc", "1L AS copies"
    )
    return add_balanced_slices(log_df, "seq", num_slices), pings_df
