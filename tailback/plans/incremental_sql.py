"""DuckDB reference queries for the incremental jobs."""

from tailback.plans.inputs_sql import ARCHIVE, EVENT_LOG, TIMELY_ARCHIVE, over

ROUTE_STATE_UPSERT = over(
    ARCHIVE,
    """
    SELECT * EXCLUDE (users_past) FROM routes JOIN (
        SELECT route, CASE WHEN min(ts) >= DATE '2025-03-17' THEN 'inserted'
                           WHEN max(ts) < DATE '2025-03-17' THEN 'unchanged' ELSE 'updated' END AS outcome
        FROM lifecycle WHERE accepted GROUP BY route
    ) USING (route)""",
)

_SELECT_HISTORY = """
    SELECT clear_seq, cleared_at AS tod, route, incident_loc AS loc, users_total, users_affected
    FROM episodes WHERE clear_seq IS NOT NULL"""

LATE_HISTORY_REPAIR = f"""
    WITH timely AS ({over(TIMELY_ARCHIVE, _SELECT_HISTORY)}), whole AS ({over(ARCHIVE, _SELECT_HISTORY)})
    SELECT clear_seq, IF(clear_seq IN (SELECT clear_seq FROM timely), 'updated', 'inserted') AS outcome,
           * EXCLUDE (clear_seq)
    FROM (FROM whole EXCEPT FROM timely)
    UNION ALL
    SELECT clear_seq, 'deleted', * EXCLUDE (clear_seq) FROM timely ANTI JOIN whole USING (clear_seq)"""

EVENT_LOG_COMPACTION = over(
    EVENT_LOG,
    """
    WITH records AS (
        FROM valid WHERE kind != 'positions'
        UNION ALL
        SELECT min(seq), kind, route, batch_start, min(ts), min(arrived_at), NULL, NULL, list_sort(flatten(list(pings)))
        FROM valid WHERE kind = 'positions' GROUP BY kind, route, batch_start),
    closed AS (FROM lifecycle WHERE accepted AND kind = 'clear' AND batch < DATE '2025-04-21'),
    needed AS (SELECT seq FROM lifecycle ANTI JOIN closed USING (route, episode) WHERE accepted)
    FROM records WHERE batch_start >= DATE '2025-04-21' OR seq IN (FROM needed)""",
)
