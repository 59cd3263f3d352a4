"""Forecasts hourly ping counts per route.

Traffic is bursty, so a route's count in one past hour is a poor predictor of the same hour next
week. The forecast instead multiplies the route's overall volume by a daily profile, with separate
profiles for weekdays and weekends. Low-traffic routes use the network-wide profile, while busier
routes give increasing weight to their own history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import HOUR, is_weekend, start_of_day, floor_timestamp
from tailback.session import checkpoint

_SLOT_KEY = ["weekend", "hour"]
# Number of hours with traffic at which the route and network profiles are weighted equally.
_HALF_WEIGHT_HOURS = 600


def compute_hourly_load(pings: DataFrame, start: date, days: int) -> DataFrame:
    """Count ``pings`` per route and ``hour_start`` over ``days`` days from ``start``. Empty hours are omitted."""
    in_date_range = (F.col("ts") >= start_of_day(start)) & (
        F.col("ts") < start_of_day(start + timedelta(days))
    )
    hourly_groups = pings.where(in_date_range).groupBy(
        "route", floor_timestamp("ts", HOUR).alias("hour_start")
    )
    return hourly_groups.agg(F.count("*").alias("pings"))


def forecast_load(
    pings: DataFrame, start: date, training_days: int, forecast_days: int
) -> DataFrame:
    """Train on ``training_days`` from ``start``, then ``forecast`` each observed route hourly for ``forecast_days``."""
    weekend_days = sum(
        (start + timedelta(day)).weekday() >= 5 for day in range(training_days)
    )
    day_count_sql = (
        f"greatest(IF(weekend, {weekend_days}, {training_days - weekend_days}), 1)"
    )
    route_slots = _with_slot_columns(
        compute_hourly_load(pings, start, training_days)
    ).groupBy("route", *_SLOT_KEY)
    route_slots = checkpoint(
        route_slots.agg(F.sum("pings").alias("own"), F.count("*").alias("hours"))
    )

    route_stats = route_slots.groupBy("route").agg(
        F.sum("own").alias("volume"),
        F.expr(f"sum(hours) / (sum(hours) + {_HALF_WEIGHT_HOURS}) AS weight"),
    )
    network_profile = route_slots.groupBy(*_SLOT_KEY).agg(F.sum("own").alias("pings"))
    network_profile = network_profile.select(
        *_SLOT_KEY,
        (F.col("pings") / route_slots.selectExpr("sum(own)").scalar()).alias("share"),
    )

    forecast_start = F.unix_seconds(start_of_day(start + timedelta(training_days)))
    horizon = route_stats.withColumn(
        "ahead", F.expr(f"explode(sequence(0, {forecast_days * 24 - 1:d}, 1))")
    )
    horizon = _with_slot_columns(
        horizon.withColumn(
            "hour_start", F.timestamp_seconds(forecast_start + F.col("ahead") * HOUR)
        )
    )
    blended_load_sql = (
        "weight * coalesce(own, 0) + (1 - weight) * volume * coalesce(share, 0)"
    )
    joined = horizon.join(network_profile, _SLOT_KEY, "left").join(
        route_slots, ["route", *_SLOT_KEY], "left"
    )
    return joined.selectExpr(
        "route", "hour_start", f"({blended_load_sql}) / {day_count_sql} AS forecast"
    )


def _with_slot_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"weekend": is_weekend("hour_start"), "hour": F.hour("hour_start")}
    )
