"""DuckDB reference queries for the jobs that report on archived incidents."""

from tailback.plans.inputs_sql import ARCHIVE, over

INCIDENT_LIFECYCLE = over(
    ARCHIVE,
    """
    SELECT route, step, batch AS batch_start, kind, seq, ((turns - accepted::INTEGER) % 3)::INTEGER AS state_before,
           (turns % 3)::INTEGER AS state_after, accepted
    FROM lifecycle""",
)

DISCARDED_EVENTS = over(
    ARCHIVE,
    """
    SELECT route, batch AS batch_start, kind, seq,
           IF(kind = 'incident', 'already_open',
              ['nothing_open', 'clear_before_positions', 'already_counted'][turns % 3 + 1]) AS reason
    FROM lifecycle WHERE NOT accepted""",
)

MASKED_INCIDENTS = over(
    ARCHIVE,
    """
    SELECT route, incident_seq, incident_loc, loc, count(DISTINCT seq) AS reports, min(ts) AS first_ts,
           max(ts) AS last_ts
    FROM lifecycle JOIN incidents USING (route, episode)
    WHERE kind = 'incident' AND abs(loc - incident_loc) > 2 GROUP BY ALL""",
)

INCIDENT_EPISODES = over(
    ARCHIVE,
    """
    SELECT route, episode, incident_seq, incident_loc AS loc, opened_at, cleared_at, duration,
           date_diff('second', opened_at, cleared_at) AS elapsed_seconds
    FROM episodes""",
)

OPEN_INCIDENTS = over(
    ARCHIVE,
    """
    SELECT route, incident_seq, incident_loc AS loc, opened_at, IF(first_ts IS NULL, 'positions', 'clear') AS awaiting
    FROM episodes WHERE clear_seq IS NULL""",
)

INCIDENT_IMPACT = over(
    ARCHIVE,
    """
    SELECT route, episode, incident_loc, users_total, users_affected, users_past AS users_affected_as_coded, first_ts
    FROM incidents JOIN counts USING (route, episode)""",
)

INCIDENT_HISTORY = over(
    ARCHIVE,
    """
    SELECT route, episode, cleared_at AS tod, incident_loc AS loc, duration, users_total, users_affected,
           lifetime_total AS users_total_as_coded, lifetime_past AS users_affected_as_coded
    FROM episodes WHERE clear_seq IS NOT NULL""",
)

SELECT_DAILY_HISTORY = """
    SELECT cleared_at::DATE::TEXT AS idate, count(*) AS incidents, sum(users_total)::BIGINT AS users_total,
           sum(users_affected)::BIGINT AS users_affected, sum(lifetime_total)::BIGINT AS users_total_as_coded,
           sum(lifetime_past)::BIGINT AS users_affected_as_coded
    FROM episodes WHERE clear_seq IS NOT NULL GROUP BY idate"""

DAILY_HISTORY = over(ARCHIVE, SELECT_DAILY_HISTORY)

ROUTE_TOTALS_ROLLUP = over(
    ARCHIVE,
    """
    SELECT 'route' AS scope, * EXCLUDE (users_past, open_loc) FROM routes
    UNION ALL BY NAME SELECT 'all' AS scope, * FROM network""",
)

GLOBAL_SUMMARY = over(
    ARCHIVE,
    """
    SELECT incidents_reported AS routes_affected, (SELECT count(*) FROM routes) AS routes_distinct,
           (SELECT count(open_loc) FROM routes) AS routes_open, users_affected, incidents_reported, incidents_cleared,
           to_json(struct_pack(routes_affected := incidents_reported, users_affected, incidents_reported,
                               incidents_cleared))::TEXT AS summary_json
    FROM network""",
)

ROUTE_SUMMARY = over(
    ARCHIVE,
    """
    SELECT route, incidents_reported AS incidents, incident_locs, users_total, users_affected
    FROM routes
    JOIN (SELECT route, list_sort(list(DISTINCT incident_loc)) AS incident_locs FROM incidents GROUP BY route)
    USING (route)""",
)

INCIDENT_HOTSPOTS = over(
    ARCHIVE,
    """
    SELECT route,
           (row_number() OVER (PARTITION BY route ORDER BY incidents DESC, users_affected DESC, loc))::INTEGER AS place,
           loc, incidents, users_affected, incidents / sum(incidents) OVER (PARTITION BY route) AS incident_share
    FROM (SELECT route, incident_loc AS loc, count(*) AS incidents,
                 coalesce(sum(users_affected), 0)::BIGINT AS users_affected
          FROM episodes GROUP BY ALL)
    QUALIFY place <= 3""",
)

ROUTE_BLOCKED_TIME = over(
    ARCHIVE,
    """
    WITH spans AS (
        SELECT route, opened_at,
               coalesce(cleared_at, (SELECT max(ts) FROM lifecycle WHERE accepted AND kind != 'positions')) AS ended_at
        FROM episodes),
    days AS (SELECT *, unnest(range(opened_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight FROM spans)
    SELECT route, midnight::DATE AS idate,
           sum(date_diff('second', greatest(opened_at, midnight), least(ended_at, midnight + INTERVAL 1 DAY)))::BIGINT
               AS blocked_seconds,
           count(*) AS incidents
    FROM days WHERE opened_at < ended_at GROUP BY ALL""",
)

OPEN_INCIDENT_TIMELINE = over(
    ARCHIVE,
    """
    SELECT *, (sum(opened - cleared) OVER (ORDER BY minute_start))::BIGINT AS routes_open
    FROM (SELECT date_trunc('minute', ts) AS minute_start, count(*) FILTER (kind = 'incident') AS opened,
                 count(*) FILTER (kind = 'clear') AS cleared
          FROM lifecycle WHERE accepted AND kind != 'positions' GROUP BY ALL)""",
)

INCIDENT_REPORT_CLUSTERS = f"""
    WITH RECURSIVE {ARCHIVE},
    reports AS (SELECT DISTINCT seq, route, loc, ts FROM r WHERE kind = 'incident'),
    links AS MATERIALIZED (
        SELECT a.seq AS member, b.seq AS neighbour FROM reports a JOIN reports b USING (route)
        WHERE abs(a.loc - b.loc) <= 2 AND abs(date_diff('second', a.ts, b.ts)) <= 60),
    reach(origin, member) AS (
        SELECT seq, seq FROM reports UNION SELECT origin, neighbour FROM reach JOIN links USING (member))
    SELECT origin AS seq, route, min(member) AS cluster_id, count(*) AS cluster_size, min(ts) AS first_ts
    FROM reach JOIN reports ON member = reports.seq GROUP BY origin, route"""
