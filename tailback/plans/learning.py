"""Machine learning jobs that train a model on earlier data and apply it to the rest."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.rules import ALERT_DISTANCE
from tailback.models.detection import build_cell_features, label_cells, score_cells
from tailback.models.duration import fit_duration_model
from tailback.models.forecast import forecast_load, compute_hourly_load
from tailback.models.profiles import cluster_profiles, build_hourly_profiles
from tailback.operators.events import complete_reports
from tailback.plans.inputs import read_archive_pings
from tailback.session import checkpoint
from tailback.sources.tables import read_table


def incident_duration_model(
    spark: SparkSession, source: str, *, split: date = date(2025, 2, 1)
) -> DataFrame:
    """Train a duration model on history before ``split`` and predict incident durations from that date onward."""
    history_df = (
        read_table(spark, source, "hist_traffic")
        .select("tod", "route", "loc", "duration")
        .dropna()
    )
    return fit_duration_model(history_df.where(F.col("tod") < split)).predict(
        history_df.where(F.col("tod") >= split)
    )


def incident_detection_model(
    spark: SparkSession,
    source: str,
    *,
    split: date = date(2025, 3, 24),
    distance: int = ALERT_DISTANCE,
) -> DataFrame:
    """Train an incident detector on pings before ``split`` and score each segment and minute from that date onward.

    Each ``score`` is returned with a ground-truth ``label`` indicating whether an incident was reported there.
    """
    incidents_df = complete_reports(
        read_table(spark, source, "incident_reports")
    ).where("kind = 'incident'")
    cells_df = checkpoint(
        label_cells(
            build_cell_features(read_archive_pings(spark, source)),
            incidents_df,
            distance,
        )
    )
    scored_df = score_cells(
        cells_df.where(F.col("minute_start") < split),
        cells_df.where(F.col("minute_start") >= split),
    )
    return scored_df.select("route", "loc", "minute_start", "label", "score")


def route_load_forecast(
    spark: SparkSession,
    source: str,
    *,
    start: date = date(2025, 3, 3),
    training_days: int = 21,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast hourly ping counts per route for the days after the training period and join the ``actual`` counts."""
    pings_df = read_archive_pings(spark, source)
    actual_df = compute_hourly_load(
        pings_df, start + timedelta(training_days), forecast_days
    )
    joined_df = forecast_load(pings_df, start, training_days, forecast_days).join(
        actual_df, ["route", "hour_start"], "left"
    )
    return joined_df.selectExpr(
        "route", "hour_start", "coalesce(pings, 0) AS actual", "forecast"
    )


def route_profile_clusters(
    spark: SparkSession, source: str, *, clusters: int = 4, min_pings: int = 24
) -> DataFrame:
    """Cluster routes by their hour-of-day traffic profile."""
    return cluster_profiles(
        build_hourly_profiles(read_archive_pings(spark, source), min_pings), clusters
    ).drop("profile")
