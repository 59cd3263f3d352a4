"""DuckDB reference queries for the history reports."""

HISTORY_DAY_TIME = "SELECT tod::DATE::TEXT AS idate, tod::TIME::TEXT AS itime, * EXCLUDE (tod) FROM hist_traffic"

HISTORY_DAILY_REPORT = """
    SELECT tod::DATE::TEXT AS idate, sum(users_total)::BIGINT AS users_total,
           sum(users_affected)::BIGINT AS users_affected
    FROM hist_traffic GROUP BY idate"""

HISTORY_CHART_SERIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS name, coalesce(list(idate ORDER BY idate), []) AS categories,
           coalesce(list(coalesce({name}, 0) ORDER BY idate), []) AS data
    FROM ({HISTORY_DAILY_REPORT}) WHERE idate IS NOT NULL"""
    for name in ("users_total", "users_affected")
)

_PER_INCIDENT_COUNTS = """
    SELECT route, row_number() OVER stored AS step, tod, loc, duration, users_total, users_affected,
           coalesce(users_total < lag(users_total) OVER stored
                    OR users_affected < lag(users_affected) OVER stored, true) AS restarted,
           users_total - IF(restarted, 0, lag(users_total) OVER stored) AS own_total,
           users_affected - IF(restarted, 0, lag(users_affected) OVER stored) AS own_affected
    FROM (SELECT DISTINCT * FROM hist_traffic WHERE COLUMNS(* EXCLUDE (loc, duration)) IS NOT NULL)
    WINDOW stored AS (
        PARTITION BY route ORDER BY tod, users_total, users_affected, loc NULLS FIRST, duration NULLS FIRST)"""

HISTORY_PER_INCIDENT = (
    f"SELECT * EXCLUDE (users_total, users_affected) FROM ({_PER_INCIDENT_COUNTS})"
)

HISTORY_DAILY_CORRECTED = f"""
    SELECT idate, count(tod) AS incidents, sum(own_total)::BIGINT AS users_total,
           sum(own_affected)::BIGINT AS users_affected, stored.users_total AS users_total_as_coded,
           stored.users_affected AS users_affected_as_coded
    FROM ({HISTORY_DAILY_REPORT}) stored LEFT JOIN ({_PER_INCIDENT_COUNTS}) ON idate = tod::DATE::TEXT GROUP BY ALL"""

HISTORY_WORST_ROUTES = """
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY total_duration DESC, incidents DESC, route))::INTEGER
               AS place,
           route, incidents, total_duration,
           total_duration / nullif(sum(total_duration) OVER (PARTITION BY month_start), 0) AS duration_share
    FROM (SELECT date_trunc('month', tod)::DATE AS month_start, route, count(*) AS incidents,
                 coalesce(sum(duration), 0)::BIGINT AS total_duration
          FROM hist_traffic WHERE tod IS NOT NULL AND route IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""
