"""Business rules for identifying affected commuters and formatting road status messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of segments behind an incident at which a commuter counts as affected.
ALERT_DISTANCE = 2


def is_behind(distance: int = ALERT_DISTANCE) -> Column:
    """Check whether ``loc`` is 0 to ``distance`` segments before ``incident_loc``.

    Traffic moves towards higher ``loc`` values, so these commuters are approaching the incident.
    """
    if distance < 0:
        raise ValueError(f"The distance cannot be negative, got {distance}.")
    return F.expr(f"loc BETWEEN incident_loc - {distance:d} AND incident_loc")


def is_past() -> Column:
    """Check whether ``loc`` is past ``incident_loc``, at any distance.

    This is the legacy rule that the counter store and stored history use to count affected users.
    """
    return F.expr("loc > incident_loc")


def format_road_status(route: str, loc: str) -> Column:
    """Format the status message for a route. A null ``loc`` means that there are no incidents."""
    return F.when(
        F.isnull(loc), F.format_string("No incidents on Route %s", route)
    ).otherwise(F.format_string("Incident(s) on Route %s at location %s", route, loc))
