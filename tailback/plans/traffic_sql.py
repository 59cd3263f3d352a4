"""DuckDB reference queries for the archived traffic jobs."""

from tailback.plans.inputs_sql import ARCHIVE, PING_LIST, batch_start_sql

SELECT_BATCHES = f"SELECT route, batch AS batch_start, count(*) AS ping_count, {PING_LIST} AS pings FROM p GROUP BY ALL"

POSITION_BATCHES = f"WITH {ARCHIVE} {SELECT_BATCHES}"

COMMUTER_TRIPS = f"""
    WITH {ARCHIVE},
    marked AS (
        SELECT *,
               coalesce(route != lag(route) OVER sent OR ts > lag(ts) OVER sent + INTERVAL 300 SECOND, true) AS starts
        FROM p WINDOW sent AS (PARTITION BY user_id ORDER BY ts, seq)),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS trip_num FROM marked)
    SELECT user_id, trip_num, route, min(ts) AS started_at, max(ts) AS ended_at,
           first(loc ORDER BY ts, seq) AS first_loc, last(loc ORDER BY ts, seq) AS last_loc, count(*) AS ping_count
    FROM numbered GROUP BY ALL"""

_FEEDS = """
    feeds AS (
        SELECT 'pings' AS source_table, seq, route, loc, ts, arrived_at,
               route IS NULL OR loc IS NULL OR ts IS NULL OR user_id IS NULL AS has_null
        FROM pings
        UNION ALL
        SELECT 'incident_reports', seq, route, loc, ts, arrived_at,
               route IS NULL OR loc IS NULL OR ts IS NULL OR occur_clear IS NULL OR duration IS NULL
        FROM incident_reports)"""

OFF_ROAD_EVENTS = f"""
    WITH {_FEEDS}
    SELECT DISTINCT source_table, seq, route, loc,
           IF(route IN (SELECT route FROM roads), 'off_road', 'unknown_route') AS reason,
           (SELECT min(roads.route) FROM roads WHERE loc >= loc_start AND loc < loc_end) AS owner_route
    FROM feeds
    WHERE route IS NOT NULL AND loc IS NOT NULL
      AND NOT EXISTS (FROM roads WHERE roads.route = feeds.route AND loc >= loc_start AND loc < loc_end)"""

FEED_QUALITY_REPORT = f"""
    WITH {_FEEDS}
    SELECT source_table, date_trunc('hour', arrived_at) AS hour_start, count(*) AS row_count,
           count(*) FILTER (has_null) AS incomplete, count(*) - count(DISTINCT seq) AS replayed,
           count(*) FILTER (arrived_at > ts + INTERVAL 10 MINUTE) AS late,
           count(*) FILTER (arrived_at < ts) AS future_dated,
           count(*) FILTER ({batch_start_sql("ts")} != {batch_start_sql("arrived_at")}) AS other_batch,
           floor(max(epoch_us(arrived_at) - epoch_us(ts)) / 1e6)::BIGINT AS max_lag_seconds
    FROM feeds GROUP BY ALL"""
