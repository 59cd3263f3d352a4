"""Building blocks for the DuckDB reference queries that define each job's expected output with default settings.

Each set of input CTEs defines pings as ``p`` and reports as ``r``. :func:`over` appends the incident lifecycle CTEs.
These recursively traverse each route's log from one accepted record to the next, an algorithm that is
independent of the library's implementation.
"""

from __future__ import annotations


def batch_start_sql(column: str) -> str:
    """Return SQL that truncates a timestamp to the start of its 4-second batch."""
    return f"time_bucket(INTERVAL 4 SECOND, {column}, TIMESTAMP '1970-01-01')"


def number(expr: str) -> str:
    """Return SQL that parses a string of 1 to 18 digits as BIGINT, or yields null for any other value."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


def time(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or yields null if the value does not round-trip."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def _build_archive_ctes(condition: str, time_col: str = "ts") -> str:
    return f"""
        p AS (
            SELECT *, {time_col} AS clock, {batch_start_sql(time_col)} AS batch
            FROM pings WHERE COLUMNS(*) IS NOT NULL AND {condition}),
        r AS (
            SELECT *, {time_col} AS clock, {batch_start_sql(time_col)} AS batch, IF(occur_clear = 1, 'incident', 'clear') AS kind
            FROM incident_reports WHERE COLUMNS(*) IS NOT NULL AND occur_clear IN (0, 1) AND {condition})"""


def _extract_fields_sql(topic: str, field_names: str) -> str:
    body = "CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END"
    values = ", ".join(f"body ->> '{name}'" for name in field_names.split())
    return f"(SELECT *, [{values}] AS f FROM (SELECT *, {body} AS body FROM {topic}))"


ARCHIVE = _build_archive_ctes("true")
ARCHIVE_BY_ARRIVAL = _build_archive_ctes("true", "arrived_at")
TIMELY_ARCHIVE = _build_archive_ctes(
    "ts BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE"
)

TOPICS = f"""
    position_messages AS (
        SELECT *, {number("f[1]")} AS route, {number("f[2]")} AS loc, f[3] AS user_id, {time("f[4]")} AS ts,
               route + loc IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AS valid
        FROM {_extract_fields_sql("user_pos", "user_route_num user_loc user_id ts")}),
    incident_messages AS (
        SELECT *, {number("f[1]")} AS route, {number("f[2]")} AS loc, {time("f[3]")} AS ts,
               CASE f[4] WHEN '1' THEN 'incident' WHEN '0' THEN 'clear' END AS kind, {number("f[5]")} AS duration,
               route + loc + duration IS NOT NULL AND ts IS NOT NULL AND kind IS NOT NULL AS valid
        FROM {_extract_fields_sql("user_accident", "incident_route_num incident_loc ts occur_clear accident_duration")}),
    p AS (SELECT *, arrived_at AS clock, {batch_start_sql("arrived_at")} AS batch FROM position_messages WHERE valid),
    r AS (SELECT *, arrived_at AS clock, {batch_start_sql("arrived_at")} AS batch FROM incident_messages WHERE valid)"""

QUEUE = rf"""
    tokens AS (SELECT seq, regexp_extract_all(record_text, '[^ \t\n\v\f\r]+') AS t FROM raw_input),
    written_pings AS (
        SELECT seq, seq AS batch, ((i + 1) // 4)::INTEGER AS ping_num, {number("t[2]")} AS route,
               {number("t[i]")} AS loc, t[i + 1] AS user_id, {time("(t[i + 2] || ' ' || t[i + 3])")} AS ts
        FROM (SELECT *, unnest(range(3, len(t), 4)) AS i FROM tokens WHERE t[1] = '2' AND len(t) % 4 = 2)),
    p AS (FROM written_pings QUALIFY bool_and(route + loc IS NOT NULL AND ts IS NOT NULL) OVER (PARTITION BY seq)),
    written_reports AS (
        SELECT seq, seq AS batch, seq AS clock, IF(t[1] = '1', 'incident', 'clear') AS kind, {number("t[2]")} AS route,
               {number("t[3]")} AS loc, {time("(t[4] || ' ' || t[5])")} AS ts, {number("t[7]")} AS duration
        FROM tokens WHERE len(t) = 7 AND t[1] IN ('0', '1') AND t[1] = t[6]),
    r AS (FROM written_reports WHERE COLUMNS(*) IS NOT NULL)"""

EVENT_LOG = """
    valid AS (
        FROM event_log
        WHERE kind IN ('incident', 'clear') AND loc + duration IS NOT NULL
           OR kind = 'positions' AND len(pings) > 0 AND len(pings) = len(
               [1 FOR p IN pings IF p.ts IS NOT NULL AND p.seq + p.loc IS NOT NULL AND p.user_id IS NOT NULL])),
    p AS (SELECT route, batch_start AS batch, unnest(pings, recursive := true) FROM valid WHERE kind = 'positions'),
    r AS (SELECT *, batch_start AS batch, arrived_at AS clock FROM valid WHERE kind != 'positions')"""

IS_BEHIND_INCIDENT = "incident_loc - loc BETWEEN 0 AND 2"
PING_LIST = "list(struct_pack(ts, seq, loc, user_id) ORDER BY ts, seq)"

_LIFECYCLE = f"""
    log AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY route ORDER BY batch, kind = 'positions', clock, seq) AS step
        FROM (SELECT route, batch, kind, clock, seq, ts, loc, duration FROM r
              UNION ALL BY NAME
              SELECT route, batch, 'positions' AS kind, min(seq) AS seq, min(ts) AS ts FROM p GROUP BY route, batch)),
    links AS MATERIALIZED (
        SELECT route, step, CASE kind WHEN 'incident' THEN min(step) FILTER (kind = 'positions') OVER later
                                      WHEN 'positions' THEN min(step) FILTER (kind = 'clear') OVER later
                                      ELSE min(step) FILTER (kind = 'incident') OVER later END AS next_step
        FROM log WINDOW later AS (PARTITION BY route ORDER BY step DESC)),
    walk(route, step, turn) AS (
        SELECT route, min(step), 1::BIGINT FROM log WHERE kind = 'incident' GROUP BY route
        UNION ALL
        SELECT route, next_step, turn + 1 FROM walk JOIN links USING (route, step) WHERE next_step IS NOT NULL),
    lifecycle AS MATERIALIZED (
        SELECT *, (turns + 2) // 3 AS episode
        FROM (SELECT *, turn IS NOT NULL AS accepted, count(turn) OVER (PARTITION BY route ORDER BY step) AS turns
              FROM log LEFT JOIN walk USING (route, step))),
    incidents AS (
        SELECT route, episode, seq AS incident_seq, loc AS incident_loc, ts AS opened_at, batch AS opened_batch
        FROM lifecycle WHERE accepted AND kind = 'incident'),
    clears AS (
        SELECT route, episode, seq AS clear_seq, ts AS cleared_at, duration
        FROM lifecycle WHERE accepted AND kind = 'clear'),
    exposed AS (
        FROM p JOIN (SELECT route, batch, episode, accepted FROM lifecycle WHERE kind = 'positions' AND turns % 3 > 0)
        USING (route, batch) JOIN incidents USING (route, episode)),
    counts AS (
        SELECT route, episode, min(ts) AS first_ts, count(*) AS users_total,
               count(*) FILTER ({IS_BEHIND_INCIDENT}) AS users_affected, count(*) FILTER (loc > incident_loc) AS users_past
        FROM exposed WHERE accepted GROUP BY ALL),
    episodes AS (
        SELECT *, (sum(users_total) OVER so_far)::BIGINT AS lifetime_total,
               (sum(users_past) OVER so_far)::BIGINT AS lifetime_past
        FROM incidents LEFT JOIN counts USING (route, episode) LEFT JOIN clears USING (route, episode)
        WINDOW so_far AS (PARTITION BY route ORDER BY episode)),
    routes AS (
        SELECT route, count(*) AS incidents_reported, count(clear_seq) AS incidents_cleared,
               coalesce(sum(users_total), 0)::BIGINT AS users_total,
               coalesce(sum(users_affected), 0)::BIGINT AS users_affected,
               coalesce(sum(users_past), 0)::BIGINT AS users_past,
               max(incident_loc) FILTER (clear_seq IS NULL) AS open_loc
        FROM episodes GROUP BY route),
    network AS (
        SELECT count(*) AS incidents_reported, count(clear_seq) AS incidents_cleared,
               coalesce(sum(users_total), 0)::BIGINT AS users_total,
               coalesce(sum(users_affected), 0)::BIGINT AS users_affected
        FROM episodes)"""


def over(input_ctes: str, query: str) -> str:
    """Build a complete SQL statement in which ``query`` can reference ``input_ctes`` and the lifecycle CTEs."""
    return f"WITH RECURSIVE {input_ctes}, {_LIFECYCLE} FROM ({query})"
