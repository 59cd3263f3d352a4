"""Detects incidents from commuter movement, so that unreported ones can be flagged.

The grain is a *cell*: a route, segment and minute with pings. Traffic slows and queues just upstream of
an incident and recovers downstream, so the features measure traffic volume and speed in the cell, on
either side of it and along the whole route. A logistic regression is trained on incident reports to
identify cells where an incident has just occurred. A cell can be scored as soon as its moves are available.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.clock import MINUTE, floor_timestamp, add_seconds
from tailback.functions.rules import ALERT_DISTANCE
from tailback.operators.movement import moves

_CELL_KEY = ["route", "loc", "minute_start"]
_METRIC_COLUMNS = ("pings", "moves", "stalls", "seconds", "segments")
# Window frames for the features, as segment offsets relative to the cell.
_WINDOW_RANGES = {
    "here": (0, 0),
    "behind": (-2, -1),
    "ahead": (1, 2),
    "road": (Window.unboundedPreceding, Window.unboundedFollowing),
}
# Volume, speed and stall rate per window, smoothed so that empty windows get neutral values.
_FEATURE_EXPRS = [
    feature
    for window_name in _WINDOW_RANGES
    for feature in (
        f"log1p({window_name}_pings)",
        f"ln(({window_name}_segments + 1) / ({window_name}_seconds + 8))",
        f"({window_name}_stalls + 1) / ({window_name}_moves + 2)",
    )
]


def build_cell_features(pings: DataFrame) -> DataFrame:
    """Return one row per cell, with a ``features`` array derived only from pings."""
    ping_metrics = pings.selectExpr("route", "loc", "ts", "1 AS pings")
    move_metrics = (
        moves(pings)
        .drop("user_id")
        .selectExpr("*", "1 AS moves", "int(segments = 0) AS stalls")
    )
    traffic = ping_metrics.unionByName(
        move_metrics, allowMissingColumns=True
    ).withColumn("minute_start", floor_timestamp("ts", MINUTE))
    cells = traffic.groupBy(*_CELL_KEY).agg(
        *[F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS]
    )

    route_window = Window.partitionBy("route", "minute_start").orderBy("loc")
    window_sums = {
        f"{window_name}_{metric}": F.coalesce(
            F.sum(metric).over(route_window.rangeBetween(*bounds)), F.lit(0)
        )
        for window_name, bounds in _WINDOW_RANGES.items()
        for metric in _METRIC_COLUMNS
    }
    return cells.withColumns(window_sums).selectExpr(
        *_CELL_KEY, f"array({', '.join(_FEATURE_EXPRS)}) AS features"
    )


def label_cells(
    cells: DataFrame, incidents: DataFrame, distance: int = ALERT_DISTANCE
) -> DataFrame:
    """Add ``label``: 1 if an incident was reported up to ``distance`` segments ahead in the same or previous minute."""
    affected_segments = incidents.selectExpr(
        "route", "ts", f"explode(sequence(loc - {distance:d}, loc, 1)) AS loc"
    )
    affected_segments = affected_segments.withColumn(
        "reported", floor_timestamp("ts", MINUTE)
    )
    minutes = F.explode(F.array("reported", add_seconds("reported", MINUTE)))
    positive_cells = affected_segments.select(
        "route", "loc", minutes.alias("minute_start"), F.lit(1).alias("label")
    ).distinct()
    return cells.join(positive_cells, _CELL_KEY, "left").fillna(0, ["label"])


def score_cells(training_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Fit a model on the labelled ``training_cells`` and add a ``score`` between 0 and 1 to ``cells``."""
    positive_rate = training_cells.selectExpr("coalesce(avg(label), 0)").first()[0]
    if positive_rate in (0, 1):
        return cells.withColumn("score", F.lit(float(positive_rate)))
    examples = training_cells.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LogisticRegression(regParam=0.002, tol=1e-4).fit(examples)
    dot_product_sql = " + ".join(
        f"{float(weight)!r}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return cells.selectExpr(
        "*",
        f"round(1 / (1 + exp(-({model.intercept!r}D + {dot_product_sql}))), 6) AS score",
    )
