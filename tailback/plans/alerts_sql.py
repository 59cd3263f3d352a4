"""DuckDB reference queries for the jobs that join archived incidents and pings."""

from tailback.plans.inputs_sql import ARCHIVE, IS_BEHIND_INCIDENT, over

SELECT_SAME_BATCH_PAIRS = """
    SELECT route, batch AS batch_start, r.seq AS incident_seq, r.loc AS incident_loc, r.ts AS incident_ts,
           p.seq AS ping_seq, user_id, p.loc, p.ts, r.loc - p.loc BETWEEN 0 AND 2 AS affected
    FROM r JOIN p USING (route, batch) WHERE kind = 'incident'"""

BATCH_JOIN = f"WITH {ARCHIVE} {SELECT_SAME_BATCH_PAIRS}"

INCIDENT_POSITIONS = over(
    ARCHIVE,
    f"""
    SELECT route, episode, incident_seq, incident_loc, batch AS batch_start, seq AS ping_seq, user_id, loc, ts,
           {IS_BEHIND_INCIDENT} AS is_behind, loc > incident_loc AS is_past
    FROM exposed WHERE accepted""",
)

POSITIONS_ASOF_INCIDENT = over(
    ARCHIVE,
    """
    SELECT route, episode, incident_seq, incident_loc, seq AS ping_seq, user_id, loc, ts, incident_loc - loc AS distance
    FROM exposed""",
)

USER_ALERTS = over(
    ARCHIVE,
    f"SELECT incident_seq, user_id, route, incident_loc, min(ts) AS ts FROM exposed WHERE {IS_BEHIND_INCIDENT} GROUP BY ALL",
)

ALERTS_FROM_LAST_POSITION = over(
    ARCHIVE,
    f"""
    SELECT incident_seq, user_id, route, incident_loc, loc AS last_loc, ts AS last_ts
    FROM (SELECT incidents.*, user_id, p.route AS last_route, loc, ts
          FROM incidents JOIN p ON ts BETWEEN opened_at - INTERVAL 60 SECOND AND opened_at
          QUALIFY row_number() OVER (PARTITION BY incident_seq, user_id ORDER BY ts DESC, seq DESC) = 1)
    WHERE last_route = route AND {IS_BEHIND_INCIDENT}""",
)

JOIN_DESIGN_COVERAGE = over(
    ARCHIVE,
    f"""
    SELECT route, incidents_reported AS incidents,
           count(DISTINCT (episode, user_id)) FILTER (batch = opened_batch) AS same_batch,
           count(DISTINCT (episode, user_id)) FILTER (accepted) AS first_batch,
           count(DISTINCT (episode, user_id)) FILTER (episode IS NOT NULL) AS while_open
    FROM routes LEFT JOIN (FROM exposed WHERE {IS_BEHIND_INCIDENT}) USING (route) GROUP BY ALL""",
)

COMMUTER_EXPOSURE = over(
    ARCHIVE,
    f"""
    SELECT user_id, ping_count, usual_route, count(DISTINCT incident_seq) AS incidents_met,
           count(DISTINCT incident_seq) FILTER ({IS_BEHIND_INCIDENT}) AS alerts
    FROM (SELECT user_id, sum(sent)::BIGINT AS ping_count, first(route ORDER BY sent DESC, route) AS usual_route
          FROM (SELECT user_id, route, count(*) AS sent FROM p GROUP BY ALL) GROUP BY ALL)
    LEFT JOIN exposed USING (user_id) GROUP BY ALL""",
)

INCIDENT_SLOWDOWN = over(
    ARCHIVE,
    f"""
    WITH steps AS (
        SELECT route, batch, loc, lead(route) OVER sent AS next_route, lead(loc) OVER sent - loc AS segments,
               date_diff('second', ts, lead(ts) OVER sent) AS seconds
        FROM p WINDOW sent AS (PARTITION BY user_id ORDER BY ts, seq))
    SELECT route, coalesce({IS_BEHIND_INCIDENT}, false) AS affected, count(*) AS moves, sum(segments) / sum(seconds) AS speed
    FROM steps LEFT JOIN (SELECT DISTINCT route, batch, incident_loc FROM exposed) USING (route, batch)
    WHERE next_route = route AND seconds BETWEEN 1 AND 60 AND segments BETWEEN 0 AND 5
    GROUP BY ALL""",
)
