"""Three strategies for joining incidents with pings, and the alerts derived from them.

* *Same batch*: join every incident report with the pings in the same batch.
* *First batch*: join every accepted incident with its counted ping batch.
* *While open*: join every accepted incident with all pings until it is cleared.

All three are equi-joins on route and batch, so a busy route is spread over one join key per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.clock import floor_timestamp, add_seconds
from tailback.functions.rules import ALERT_DISTANCE, is_behind
from tailback.operators.episodes import get_counted_batches
from tailback.operators.events import collect_sorted_pings
from tailback.operators.joins import broadcast_if_small
from tailback.operators.lifecycle import get_accepted_incidents
from tailback.operators.movement import get_positions_with_next
from tailback.session import checkpoint

POSITION_TTL_SECONDS = 60


def join_same_batch_pings(
    reports: DataFrame, pings: DataFrame, distance: int = ALERT_DISTANCE
) -> DataFrame:
    """Join incident reports with pings on route and batch, adding an ``affected`` flag."""
    incidents = reports.where("kind = 'incident'").selectExpr(
        "route",
        "batch",
        "seq AS incident_seq",
        "loc AS incident_loc",
        "ts AS incident_ts",
    )
    positions = pings.selectExpr(
        "route", "batch", "seq AS ping_seq", "user_id", "loc", "ts"
    )
    joined = incidents.join(positions, ["route", "batch"])
    return joined.withColumnRenamed("batch", "batch_start").withColumn(
        "affected", is_behind(distance)
    )


def collect_same_batch_pings(events: DataFrame) -> DataFrame:
    """Return each incident report with an array of the pings in its route and batch, omitting reports with none.

    Both sides share one aggregation, so each ping is shuffled once regardless of how many reports it matches.
    """
    incident_struct = (
        "struct(seq AS incident_seq, loc AS incident_loc, ts AS incident_ts)"
    )
    batches = events.groupBy("route", "batch").agg(
        collect_sorted_pings().alias("pings"),
        F.expr(
            f"collect_list(IF(kind = 'incident', {incident_struct}, NULL)) AS incidents"
        ),
    )
    joined = batches.where("size(pings) > 0").select(
        "route", "batch", "pings", F.inline("incidents")
    )
    return joined.selectExpr(
        "incident_seq",
        "route",
        "batch AS batch_start",
        "incident_loc",
        "incident_ts",
        "pings",
    )


def get_first_batch_pings(pings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the pings in each episode's counted batch, with its ``incident_seq`` and ``incident_loc``."""
    return pings.join(
        broadcast_if_small(checkpoint(get_counted_batches(episodes))),
        ["route", "batch"],
    )


def get_open_incident_batches(lifecycle: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the ping batches during which one of ``incidents`` was open. ``counted`` flags each episode's first.

    The lifecycle already labels every ping batch with its episode, so no range join is needed.
    """
    batches = lifecycle.where("kind = 'positions' AND turns % 3 != 0")
    return batches.selectExpr("route", "batch", "episode", "accepted AS counted").join(
        incidents.select("route", "episode", "incident_seq", "incident_loc"),
        ["route", "episode"],
    )


def with_open_incident(
    pings: DataFrame, lifecycle: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join pings with :func:`get_open_incident_batches`. Use ``how="left"`` to keep pings with no open incident."""
    batches = checkpoint(
        get_open_incident_batches(lifecycle, get_accepted_incidents(lifecycle))
    )
    return pings.join(broadcast_if_small(batches), ["route", "batch"], how)


def get_first_alerts(
    exposed_pings: DataFrame, distance: int = ALERT_DISTANCE
) -> DataFrame:
    """Return one alert per incident and affected commuter, with the ``ts`` and ``batch`` of the first affected ping."""
    grouped_pings = exposed_pings.where(is_behind(distance)).groupBy(
        "incident_seq", "user_id", "route", "incident_loc"
    )
    return grouped_pings.agg(
        F.expr("min_by(ts, struct(clock, seq)) AS ts"), F.min("batch").alias("batch")
    )


def get_last_position_alerts(
    pings: DataFrame,
    incidents: DataFrame,
    distance: int = ALERT_DISTANCE,
    ttl_seconds: int = POSITION_TTL_SECONDS,
) -> DataFrame:
    """Return one alert per incident and commuter last seen just behind it, at most ``ttl_seconds`` before it opened.

    A position is valid until the commuter's next ping on any route. The join key includes the segment and
    time bucket, so a position is compared only with the few nearby incidents accepted in its bucket or the next.
    """
    positions = get_positions_with_next(pings, ttl_seconds).withColumn(
        "period", floor_timestamp("ts", ttl_seconds)
    )
    alert_zones = incidents.withColumn(
        "earliest", add_seconds("opened_at", -ttl_seconds)
    )
    alert_zones = alert_zones.withColumn(
        "loc",
        F.expr(f"explode(sequence(incident_loc - {distance:d}, incident_loc, 1))"),
    )
    time_buckets = F.array(
        floor_timestamp("earliest", ttl_seconds),
        floor_timestamp("opened_at", ttl_seconds),
    )
    alert_zones = checkpoint(
        alert_zones.withColumn("period", F.explode(time_buckets)).drop(
            "episode", "opened_batch"
        )
    )
    candidates = positions.join(
        broadcast_if_small(alert_zones), ["route", "loc", "period"]
    )
    last_positions = candidates.where(
        "ts BETWEEN earliest AND opened_at AND (next_ts IS NULL OR next_ts > opened_at)"
    )
    return last_positions.selectExpr(
        "incident_seq",
        "user_id",
        "route",
        "incident_loc",
        "loc AS last_loc",
        "ts AS last_ts",
    )


def compute_join_coverage(
    exposed_pings: DataFrame, incidents: DataFrame, distance: int = ALERT_DISTANCE
) -> DataFrame:
    """Count each route's incidents and the (incident, affected commuter) pairs matched by each join strategy."""
    affected_commuters = exposed_pings.where(is_behind(distance)).groupBy(
        "route", "episode", "user_id"
    )
    affected_commuters = affected_commuters.agg(
        F.expr("max(IF(counted, batch, NULL)) AS counted_batch")
    )
    episode_coverage = affected_commuters.groupBy("route", "episode").agg(
        F.max("counted_batch").alias("counted_batch"),
        F.count("counted_batch").alias("first_batch"),
        F.count("*").alias("while_open"),
    )
    # If the batch containing the incident has any pings, it is also the counted batch.
    return (
        incidents.join(episode_coverage, ["route", "episode"], "left")
        .groupBy("route")
        .agg(
            F.count("*").alias("incidents"),
            F.expr(
                "sum(IF(counted_batch = opened_batch, first_batch, 0)) AS same_batch"
            ),
            F.expr("coalesce(sum(first_batch), 0) AS first_batch"),
            F.expr("coalesce(sum(while_open), 0) AS while_open"),
        )
    )


def compute_commuter_exposure(
    exposed_pings: DataFrame, distance: int = ALERT_DISTANCE
) -> DataFrame:
    """Compute each commuter's ping count, most frequent route, incidents encountered and alert count.

    Expects all pings, left-joined with their open incident.
    """
    episode_stats = exposed_pings.groupBy("user_id", "route", "episode").agg(
        F.count("*").alias("pings"), F.bool_or(is_behind(distance)).alias("alerted")
    )
    route_stats = episode_stats.groupBy("user_id", "route").agg(
        F.sum("pings").alias("pings"),
        F.count("episode").alias("met"),
        F.count_if("alerted").alias("alerts"),
    )
    return route_stats.groupBy("user_id").agg(
        F.sum("pings").alias("ping_count"),
        F.expr("min_by(route, struct(-pings, route)) AS usual_route"),
        F.sum("met").alias("incidents_met"),
        F.sum("alerts").alias("alerts"),
    )
