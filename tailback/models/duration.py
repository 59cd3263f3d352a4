"""Predicts incident duration from location and time.

The model is additive: a global mean plus effects for time of week, route and segment. Each effect
is the mean residual after applying the preceding effects, shrunk towards zero for groups with few
examples. Unseen routes and segments have an effect of zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import is_weekend
from tailback.operators.joins import broadcast_if_small
from tailback.session import checkpoint

# Maps each effect's grouping keys to its shrinkage: the sample count at which the group mean gets half weight.
_EFFECT_SHRINKAGE = {("weekend", "hour"): 3, ("route",): 2, ("route", "loc"): 200}
_OUTLIER_FRACTION = 0.01


@dataclass(frozen=True)
class DurationModel:
    """A fitted duration model. ``mean`` is ``None`` if the training data was empty."""

    mean: float | None
    effects: dict[tuple[str, ...], DataFrame]

    def predict(self, incidents: DataFrame) -> DataFrame:
        """Add a ``predicted`` duration column. Requires ``tod``, ``route`` and ``loc``."""
        predictions = _with_time_of_week(incidents).withColumn(
            "predicted", F.lit(self.mean).cast("double")
        )
        for keys, effect_df in self.effects.items():
            predictions = _add_effect(predictions, keys, effect_df)
        return predictions.selectExpr(
            *incidents.columns, "IF(predicted < 0, 0, round(predicted, 6)) AS predicted"
        )


def fit_duration_model(history: DataFrame) -> DurationModel:
    """Fit the model after clipping outlier durations. ``history`` must not contain nulls."""
    bounds = history.select(
        F.percentile_approx("duration", [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION])
    ).first()[0]
    if bounds is None:
        return DurationModel(None, {})
    clipped_duration = F.least(
        F.greatest("duration", F.lit(bounds[0])), F.lit(bounds[1])
    ).cast("double")
    groups = _with_time_of_week(history).groupBy("route", "loc", "weekend", "hour")
    groups = checkpoint(
        groups.agg(
            F.count("*").alias("examples"), F.sum(clipped_duration).alias("total")
        )
    )
    mean = groups.selectExpr("sum(total) / sum(examples)").first()[0]

    effects = {}
    groups = groups.withColumn("predicted", F.lit(mean))
    for keys, shrinkage in _EFFECT_SHRINKAGE.items():
        effect_expr = F.expr(
            f"sum(total - examples * predicted) / (sum(examples) + {shrinkage}) AS effect"
        )
        effects[keys] = broadcast_if_small(
            checkpoint(groups.groupBy(*keys).agg(effect_expr))
        )
        groups = _add_effect(groups, keys, effects[keys])
    return DurationModel(mean, effects)


def _with_time_of_week(df: DataFrame) -> DataFrame:
    return df.withColumns({"weekend": is_weekend("tod"), "hour": F.hour("tod")})


def _add_effect(
    df: DataFrame, keys: tuple[str, ...], effect_df: DataFrame
) -> DataFrame:
    joined = df.join(effect_df, list(keys), "left")
    return joined.withColumn(
        "predicted", F.expr("predicted + coalesce(effect, 0)")
    ).drop("effect")
