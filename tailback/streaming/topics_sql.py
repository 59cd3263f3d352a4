"""DuckDB reference SQL for the output of the raw-topic streaming jobs once all input has been processed."""

from tailback.plans.inputs_sql import IS_BEHIND_INCIDENT, PING_LIST, TOPICS, over

STREAM_TOPICS_TO_EVENT_LOG = f"""
    WITH {TOPICS}
    SELECT kind, seq, route, batch AS batch_start, ts, loc, duration, NULL AS pings FROM r
    UNION ALL
    SELECT 'positions', min(seq), route, batch, min(ts), NULL, NULL, {PING_LIST} FROM p GROUP BY route, batch"""

STREAM_LOG_HANDOVER = over(
    TOPICS,
    """
    SELECT route, records_logged, (SELECT count(*) FROM p WHERE p.route = logged.route) AS pings_logged, dropped,
           coalesce(incidents_cleared, 0) AS history_rows, expects, open_loc,
           coalesce(users_total, 0) AS users_total, coalesce(users_affected, 0) AS users_affected
    FROM (SELECT route, count(*) AS records_logged, count(*) FILTER (NOT accepted) AS dropped,
                 ['incident', 'positions', 'clear'][max(turns) % 3 + 1] AS expects
          FROM lifecycle GROUP BY route) logged
    LEFT JOIN routes USING (route)""",
)

STREAM_TOPIC_JOIN = f"""
    WITH {TOPICS}
    SELECT seq AS incident_seq, route, batch AS batch_start, loc AS incident_loc, ts AS incident_ts, pings
    FROM r JOIN (SELECT route, batch, {PING_LIST} AS pings FROM p GROUP BY ALL) USING (route, batch)
    WHERE kind = 'incident'"""

STREAM_ROUTE_COUNTERS = over(
    TOPICS,
    """
    SELECT 'route' AS scope, * EXCLUDE (users_past) FROM routes
    UNION ALL BY NAME SELECT 'all' AS scope, * FROM network""",
)

STREAM_INCIDENT_HISTORY = over(
    TOPICS,
    """
    SELECT clear_seq, cleared_at AS tod, route, incident_loc AS loc, users_total, users_affected, duration
    FROM episodes WHERE clear_seq IS NOT NULL""",
)

STREAM_USER_ALERTS = over(
    TOPICS,
    f"""
    SELECT incident_seq, user_id, route, incident_loc, first(ts ORDER BY arrived_at, seq) AS ts
    FROM exposed WHERE {IS_BEHIND_INCIDENT} GROUP BY ALL""",
)
