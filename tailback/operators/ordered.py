"""Skew-resistant running totals and previous-value lookups over ordered rows.

A window partitioned by route would sort the busiest route in a single task. Instead, each key's rows
are split into slices, which must be consistent with the sort order (time ranges, for example). Each
slice is processed independently, and only its last row feeds a second, much smaller window that
computes the starting values for later slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.clock import time_slice
from tailback.session import checkpoint


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns computed over each key's rows in ascending ``order``. Keys must not be null.

    ``totals`` are running sums up to and including the current row. ``previous`` are the last
    non-null values among the preceding rows.
    """
    totals, previous = totals or {}, previous or {}
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_df = checkpoint(
        df.withColumn("_slice", slice_by).select(
            "*",
            F.lead("_slice").over(slice_window).isNull().alias("_ends_slice"),
            *[
                F.sum(value).over(running_window).alias(name)
                for name, value in totals.items()
            ],
            *[
                F.last(value, ignorenulls=True).over(preceding_window).alias(name)
                for name, value in previous.items()
            ],
        )
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_values = F.struct(
        *[F.sum(name).over(prior_slices_window).alias(name) for name in totals],
        *[
            F.last(F.coalesce(value, name), True).over(prior_slices_window).alias(name)
            for name, value in previous.items()
        ],
    )
    start_values_df = partial_df.where("_ends_slice").select(
        *keys, "_slice", start_values.alias("_start")
    )
    return partial_df.join(start_values_df, [*keys, "_slice"]).selectExpr(
        *df.columns,
        *[
            f"coalesce({name}, 0) + coalesce(_start.{name}, 0) AS {name}"
            for name in totals
        ],
        *[f"coalesce({name}, _start.{name}) AS {name}" for name in previous],
    )


def asof_join(
    left_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    time: str,
    order: str,
    value: str,
) -> DataFrame:
    """Add to each left row the ``value`` of its key's latest change at or before its ``time``, or null.

    ``order`` breaks ties between changes. The left side is first deduplicated on key and time, so
    neither a hot key nor a heavily repeated lookup overloads a single task.
    """
    lookup_keys_df = (
        left_df.select(key, time)
        .dropna()
        .distinct()
        .withColumn("_is_probe", F.lit(True))
    )
    changes_df = changes_df.select(key, time, order, value).dropna(subset=[key, time])
    timeline_df = lookup_keys_df.unionByName(
        changes_df.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    sort_cols = [time, "_is_probe", order]
    filled_df = add_window_columns(
        timeline_df,
        [key],
        sort_cols,
        time_slice(time),
        previous={"_held": F.col(value)},
    )
    lookup_df = filled_df.where("_is_probe").select(
        key, time, F.col("_held").alias(value)
    )
    return left_df.join(lookup_df, [key, time], "left")


def add_balanced_slices(df: DataFrame, position_col: str, num_slices: int) -> DataFrame:
    """Add ``slice``, which buckets ``position_col`` into up to ``num_slices`` ranges with similar row counts."""
    position_df = df.withColumn("_position", F.col(position_col).cast("double"))
    quantiles = position_df.approxQuantile(
        "_position",
        [index / num_slices for index in range(num_slices)],
        0.1 / num_slices,
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    sliced_df = Bucketizer(
        splits=splits, inputCol="_position", outputCol="slice"
    ).transform(position_df)
    return sliced_df.select(*df.columns, F.col("slice").cast("int"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their rank in ``place``.

    Spark also applies the limit on the map side, so only each task's top rows are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)
