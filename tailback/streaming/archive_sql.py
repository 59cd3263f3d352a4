"""DuckDB reference queries for the output of the ping and report streaming jobs once all input is processed."""

from tailback.plans.alerts_sql import SELECT_SAME_BATCH_PAIRS
from tailback.plans.inputs_sql import ARCHIVE, ARCHIVE_BY_ARRIVAL, TIMELY_ARCHIVE, over
from tailback.plans.traffic_sql import SELECT_BATCHES

STREAM_POSITION_BATCHES = f"WITH {TIMELY_ARCHIVE} {SELECT_BATCHES}"

STREAM_BATCH_JOIN = f"WITH {TIMELY_ARCHIVE} SELECT * EXCLUDE (incident_ts) FROM ({SELECT_SAME_BATCH_PAIRS})"

STREAM_LIFECYCLE = over(
    TIMELY_ARCHIVE,
    """
    SELECT route, episode, kind, seq, incident_loc, IF(kind = 'positions', users_total, NULL) AS users_total,
           IF(kind = 'positions', users_affected, NULL) AS users_affected
    FROM lifecycle JOIN episodes USING (route, episode) WHERE accepted""",
)

STREAM_OVERDUE_INCIDENTS = over(
    TIMELY_ARCHIVE,
    """
    SELECT incident_seq, route, incident_loc AS loc, opened_at, opened_at + INTERVAL 15 MINUTE AS due_at
    FROM episodes WHERE cleared_at IS NULL OR cleared_at > due_at""",
)

# Deduplication may keep the seq of any duplicate, so only the other columns are deterministic.
DISTINCT_TIMELY_PINGS = (
    f"WITH {TIMELY_ARCHIVE} SELECT DISTINCT user_id, ts, route, loc FROM p"
)

STREAM_LAST_POSITION = f"""
    WITH {ARCHIVE}
    SELECT user_id, route, loc, ts, seq FROM p
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) = 1"""

STREAM_ROUTE_LOAD = f"""
    WITH {TIMELY_ARCHIVE}
    SELECT route, window_start, count(*) AS ping_count, count(DISTINCT user_id) AS commuters
    FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM p)
    GROUP BY ALL"""

# GLOB is equivalent to route pattern matching as long as patterns have no backslashes and only digits in brackets.
STREAM_LOOKUP_ANSWERS = over(
    ARCHIVE_BY_ARRIVAL,
    """
    WITH seen AS (
        SELECT route, route::TEXT AS name, batch + INTERVAL 4 SECOND AS ended, turns, kind, incident_loc,
               IF(kind = 'positions', users_total, 0) AS total, IF(kind = 'positions', users_affected, 0) AS affected
        FROM lifecycle JOIN episodes USING (route, episode) WHERE accepted),
    matches AS (
        FROM (SELECT DISTINCT route_arg FROM route_lookups)
        JOIN (SELECT DISTINCT name FROM seen) ON name GLOB route_arg)
    SELECT lookup_id, NULL::BIGINT AS route,
           IF(arg_max(kind, turns) != 'clear',
              'Incident(s) on Route ' || route_arg || ' at location ' || arg_max(incident_loc, turns),
              'No incidents on Route ' || route_arg) AS roadtext,
           NULL::BIGINT AS users_total, NULL::BIGINT AS users_affected
    FROM route_lookups LEFT JOIN seen ON name = route_arg AND ended <= asked_at
    WHERE endpoint = 'conditions' GROUP BY lookup_id, route_arg
    UNION ALL
    SELECT lookup_id, route, NULL, sum(total)::BIGINT, sum(affected)::BIGINT
    FROM route_lookups JOIN matches USING (route_arg) JOIN seen USING (name)
    WHERE endpoint = 'curr' AND ended <= asked_at GROUP BY lookup_id, route HAVING sum(total) > 0""",
)
