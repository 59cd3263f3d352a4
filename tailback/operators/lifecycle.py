"""The incident lifecycle state machine, which accepts each log record or drops it as out of sequence.

A route accepts an incident, then a ping batch, then a clear, and the cycle repeats. Its only state is
``turns``, the number of records accepted so far: the next expected kind is ``KINDS[turns % 3]``.

The rule is sequential, but it is evaluated as a parallel scan so that no single task processes a whole route:

1. Evaluate each slice of a route's log independently, for each of the three possible entry states.
2. Scan one small summary row per slice to determine its actual entry state.
3. Select each slice's result for that state.

This needs only window functions. After a record of kind ``k``, accepted or not, the route cannot
be expecting ``k``. It expects ``k + 1`` or ``k + 2``, so the state fits in one bit. The next record keeps
that bit if it is of the same kind, resets it to zero if it is one step ahead in the cycle, and flips it if
it is one step behind. The bit is therefore the parity of the flips since the last reset. Step 2 uses the same
formula, because a whole slice's effect on the bit reduces to an optional reset followed by an optional flip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.operators.events import explode_copies
from tailback.operators.ordered import add_window_columns
from tailback.session import checkpoint

KINDS = ("incident", "positions", "clear")

# Within a batch, reports sort before the single record that represents its pings.
_LOG_ORDER = ("batch", "is_pings", "clock", "seq")
_OUTCOME = ("route", "batch", "kind", "seq", "copies", "accepted", "turns")
_STATES = range(len(KINDS))


def run_lifecycle(
    log: DataFrame, state: DataFrame | None = None, skip_repeats: bool = False
) -> DataFrame:
    """Add an ``accepted`` flag to each log record, along with the route's ``turns`` and ``episode`` after it.

    ``episode`` numbers a route's accepted incidents from 1. If a record has several ``copies``, only
    the first can be accepted. Routes resume from their ``turns`` in ``state``, if provided.
    ``skip_repeats`` saves work by dropping records of the same kind as the previous record in their slice,
    since those are never accepted.
    """
    evaluated_slices = checkpoint(_evaluate_slices(log, skip_repeats))
    records = evaluated_slices.join(
        _compute_slice_entry_states(evaluated_slices, state), ["route", "slice"]
    )
    turns_expr = "entry + gains[int(entry % 3)]"
    return records.selectExpr(
        *log.columns,
        "accepts[int(entry % 3)] AS accepted",
        f"{turns_expr} AS turns",
        f"({turns_expr} + 2) DIV 3 AS episode",
    )


def get_accepted_records(log: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Return only the records accepted by :func:`run_lifecycle`."""
    return run_lifecycle(log, state, skip_repeats=True).where("accepted")


def get_accepted_incidents(lifecycle: DataFrame) -> DataFrame:
    """Return the incident for each episode that starts in ``lifecycle``."""
    return lifecycle.where("accepted AND kind = 'incident'").selectExpr(
        "route",
        "episode",
        "seq AS incident_seq",
        "loc AS incident_loc",
        "ts AS opened_at",
        "batch AS opened_batch",
    )


def add_step_numbers(lifecycle: DataFrame) -> DataFrame:
    """Return one row per copy of each record, with its per-route ``step`` number and the states before and after."""
    numbered_records = add_window_columns(
        lifecycle.selectExpr(
            *_OUTCOME, "slice", "clock", "kind = 'positions' AS is_pings"
        ),
        ["route"],
        _LOG_ORDER,
        F.col("slice"),
        totals={"last_step": F.col("copies")},
    )
    return explode_copies(numbered_records.select(*_OUTCOME, "last_step")).selectExpr(
        "route",
        "last_step - copies + copy AS step",
        "batch AS batch_start",
        "kind",
        "seq",
        "int((turns - int(accepted AND copy = 1)) % 3) AS state_before",
        "int(turns % 3) AS state_after",
        "accepted AND copy = 1 AS accepted",
    )


def get_dropped_records(lifecycle: DataFrame) -> DataFrame:
    """Return one row per record copy dropped as out of sequence, with the ``reason``."""
    dropped_records = explode_copies(
        lifecycle.select(*_OUTCOME).withColumn(
            "copies", F.expr("copies - int(accepted)")
        )
    )
    reason_expr = """
        CASE WHEN kind = 'incident' THEN 'already_open'
             WHEN turns % 3 = 0 THEN 'nothing_open'
             WHEN kind = 'clear' THEN 'clear_before_positions'
             ELSE 'already_counted'
        END"""
    return dropped_records.selectExpr(
        "route", "batch AS batch_start", "kind", "seq", f"{reason_expr} AS reason"
    )


def find_masked_reports(lifecycle: DataFrame, segments: int) -> DataFrame:
    """Count the incident reports dropped due to each open incident, per location more than ``segments`` from it."""
    dropped_reports = lifecycle.where("kind = 'incident' AND NOT accepted")
    masked_reports = dropped_reports.join(
        get_accepted_incidents(lifecycle), ["route", "episode"]
    )
    masked_reports = masked_reports.where(f"abs(loc - incident_loc) > {segments:d}")
    return masked_reports.groupBy("route", "incident_seq", "incident_loc", "loc").agg(
        F.count("*").alias("reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _evaluate_slices(log: DataFrame, skip_repeats: bool) -> DataFrame:
    """Add two arrays indexed by entry state: ``accepts`` (accepted flag) and ``gains`` (running accepted count)."""
    # Put slice first: the leading sort key is cheap to compare, and slice is more selective than the skewed route.
    slice_window = Window.partitionBy("slice", "route").orderBy(*_LOG_ORDER)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {code}" for code, kind in enumerate(KINDS)
    )
    records = log.selectExpr(
        "*", f"CASE kind {when_clauses} END AS code", "kind = 'positions' AS is_pings"
    )
    records = records.withColumn("last_code", F.lag("code").over(slice_window))
    if skip_repeats:
        records = records.where("NOT code <=> last_code")

    records = records.withColumns(
        {
            "first_code": F.first("code").over(running_window),
            "flips": F.count_if(F.expr("code = (last_code + 2) % 3")).over(
                preceding_window
            ),
        }
    )
    flips_at_reset = F.expr("IF(code = (last_code + 1) % 3, flips, NULL)")
    records = records.withColumn(
        "flips_at_zero", F.max(flips_at_reset).over(preceding_window)
    )

    def build_expected_code_expr(entry_state: int) -> str:
        # Until the first reset, the bit's initial value depends on the entry state and the slice's first record.
        bit_expr = f"(flips - coalesce(flips_at_zero, -int((first_code + 2) % 3 = {entry_state}))) % 2"
        return f"coalesce((last_code + 1 + {bit_expr}) % 3, {entry_state})"

    records = records.withColumn(
        "accepts",
        F.array(
            *[
                F.expr(f"code = {build_expected_code_expr(entry_state)}")
                for entry_state in _STATES
            ]
        ),
    )
    accepted_counts = F.array(
        *[
            F.count_if(F.expr(f"accepts[{entry_state}]")).over(running_window)
            for entry_state in _STATES
        ]
    )
    is_last_in_slice = F.lead("code").over(slice_window).isNull()
    return records.select(
        *log.columns,
        "code",
        "accepts",
        accepted_counts.alias("gains"),
        is_last_in_slice.alias("ends_slice"),
    )


def _compute_slice_entry_states(
    evaluated_slices: DataFrame, state: DataFrame | None
) -> DataFrame:
    """Compute ``entry``, the route's ``turns`` at the start of each slice."""
    slices = evaluated_slices.where("ends_slice").select(
        "route", "slice", "code", "gains"
    )
    if state is None:
        slices = slices.withColumn("turns", F.expr("0L"))
    else:
        slices = slices.join(state.select("route", "turns"), "route", "left").fillna(
            0, ["turns"]
        )

    def build_exit_bit_expr(entry_bit: int) -> str:
        entry_state_expr = f"(last_code + 1 + {entry_bit}) % 3"
        return (
            f"pmod({entry_state_expr} + gains[int({entry_state_expr})] - code - 1, 3)"
        )

    route_window = Window.partitionBy("route").orderBy("slice")
    preceding_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    # For the first slice, the previous record is the last one accepted, or an implicit clear on a new route.
    slices = slices.withColumn(
        "last_code",
        F.coalesce(F.lag("code").over(route_window), F.expr("(turns + 2) % 3")),
    )
    slices = slices.withColumn(
        "flips",
        F.count_if(F.expr(f"{build_exit_bit_expr(0)} = 1")).over(preceding_window),
    )
    flips_at_reset = F.expr(
        f"IF({build_exit_bit_expr(0)} = {build_exit_bit_expr(1)}, flips, NULL)"
    )
    slices = slices.withColumn(
        "flips_at_zero", F.max(flips_at_reset).over(preceding_window)
    )
    accepted_count = F.expr(
        "gains[int((last_code + 1 + (flips - coalesce(flips_at_zero, 0)) % 2) % 3)]"
    )
    entry_turns = F.col("turns") + F.coalesce(
        F.sum(accepted_count).over(preceding_window), F.lit(0)
    )
    return slices.select("route", "slice", entry_turns.alias("entry"))
