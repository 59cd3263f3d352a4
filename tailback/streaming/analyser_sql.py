"""DuckDB reference queries for the output of the streaming analyser jobs once all input is processed."""

from tailback.plans.incidents_sql import SELECT_DAILY_HISTORY
from tailback.plans.inputs_sql import EVENT_LOG, QUEUE, over

STREAM_QUEUE_ANALYSER = over(
    QUEUE,
    """
    SELECT route, expects, open_loc, coalesce(incidents_reported, 0) AS incidents_reported,
           coalesce(incidents_cleared, 0) AS incidents_cleared, coalesce(users_total, 0) AS users_total,
           coalesce(users_past, 0) AS users_affected, dropped
    FROM (SELECT route, ['incident', 'positions', 'clear'][max(turns) % 3 + 1] AS expects,
                 count(*) FILTER (NOT accepted) AS dropped
          FROM lifecycle GROUP BY route)
    LEFT JOIN routes USING (route)""",
)

EVENT_LOG_TO_DAILY_HISTORY = over(EVENT_LOG, SELECT_DAILY_HISTORY)
