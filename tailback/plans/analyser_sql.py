"""DuckDB reference queries for the batch jobs that read the analyser's queue."""

from tailback.plans.inputs_sql import QUEUE, number, over

QUEUE_TO_EVENT_LOG = f"""
    WITH {QUEUE}
    SELECT seq, coalesce(kind, 'invalid') AS kind, route, ts, loc, duration, ping_count
    FROM raw_input LEFT JOIN (
        SELECT seq, kind, route, ts, loc, duration FROM r
        UNION ALL BY NAME
        SELECT seq, 'positions' AS kind, route, min(ts) AS ts, count(*) AS ping_count FROM p GROUP BY seq, route
    ) USING (seq)"""

UNNEST_QUEUE_POSITIONS = (
    f"WITH {QUEUE} SELECT seq, ping_num, route, loc, user_id, ts FROM p"
)

_APPENDED_HISTORY = over(
    QUEUE,
    f"""
    SELECT cleared_at, route, incident_loc, lifetime_total + coalesce({number("total.counter_value")}, 0),
           lifetime_past + coalesce({number("affected.counter_value")}, 0), duration
    FROM episodes
    LEFT JOIN counter_store total ON total.counter_key = 'users_total_on_route_' || route
    LEFT JOIN counter_store affected ON affected.counter_key = 'users_affected_on_route_' || route
    WHERE clear_seq IS NOT NULL""",
)

ANALYSE_QUEUE_TO_HISTORY = f"FROM hist_traffic UNION ALL ({_APPENDED_HISTORY})"

HISTORY_REPORT_REFRESH = f"""
    SELECT tod::DATE::TEXT AS idate, count(*) AS incidents, count(*) FILTER (is_appended) AS appended,
           sum(users_total)::BIGINT AS users_total, sum(users_affected)::BIGINT AS users_affected
    FROM (SELECT *, false AS is_appended FROM hist_traffic UNION ALL SELECT *, true FROM ({_APPENDED_HISTORY}))
    GROUP BY idate"""

ANALYSE_QUEUE_TO_COUNTERS = over(
    QUEUE,
    f"""
    WITH amounts AS (
        SELECT route, 'incidents_reported' AS counter, 1 AS amount FROM incidents
        UNION ALL SELECT route, 'incidents_cleared', 1 FROM clears
        UNION ALL SELECT route, 'users_total', users_total FROM counts
        UNION ALL SELECT route, 'users_affected', users_past FROM counts),
    added AS (
        SELECT counter_key, sum(amount) AS amount
        FROM (SELECT unnest([counter, counter || '_on_route_' || route]) AS counter_key, amount FROM amounts
              UNION ALL SELECT 'routes_affected', 1 FROM incidents)
        GROUP BY ALL),
    written AS (
        SELECT counter_key, (amount + coalesce({number("counter_value")}, 0))::TEXT AS counter_value
        FROM added LEFT JOIN counter_store USING (counter_key)
        UNION ALL SELECT 'incident_on_route_' || route, open_loc::TEXT FROM routes)
    FROM written WHERE counter_value IS NOT NULL
    UNION ALL FROM counter_store ANTI JOIN written USING (counter_key)""",
)
