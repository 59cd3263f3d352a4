"""DuckDB reference queries for the batch jobs on the raw topics."""

from tailback.plans.incidents_sql import SELECT_DAILY_HISTORY
from tailback.plans.inputs_sql import ARCHIVE, TOPICS, over

PUBLISH_EVENTS = f"""
    WITH {ARCHIVE}
    SELECT 'user_pos' AS topic, seq, ((route % 18 + 18) % 18)::INTEGER AS msg_key,
           json_object('user_route_num', route::TEXT, 'user_loc', loc::TEXT, 'user_id', user_id,
                       'ts', ts::TEXT)::TEXT AS payload
    FROM p
    UNION ALL
    SELECT 'user_accident', seq, ((route % 18 + 18) % 18)::INTEGER,
           json_object('incident_route_num', route::TEXT, 'incident_loc', loc::TEXT, 'ts', ts::TEXT,
                       'occur_clear', occur_clear::TEXT, 'accident_duration', duration::TEXT)::TEXT
    FROM r"""

INGEST_POSITIONS = (
    f"WITH {TOPICS} SELECT seq, route, loc, user_id, ts, arrived_at FROM p"
)

INGEST_INCIDENTS = (
    f"WITH {TOPICS} SELECT seq, route, loc, ts, kind, duration, arrived_at FROM r"
)

REJECTED_MESSAGES = f"""
    WITH {TOPICS}
    SELECT topic, seq, partition_num,
           CASE WHEN body IS NULL THEN 'bad_json' WHEN list_count(f) < len(f) THEN 'missing_field' ELSE 'bad_value'
           END AS reason,
           payload
    FROM (SELECT 'user_pos' AS topic, * FROM position_messages
          UNION ALL BY NAME SELECT 'user_accident' AS topic, * FROM incident_messages)
    WHERE NOT valid"""

CURRENT_COUNTER_SERIES = over(
    TOPICS, "SELECT name, [value] AS data FROM (UNPIVOT network ON COLUMNS(*))"
)

TOPICS_TO_DAILY_HISTORY = over(TOPICS, SELECT_DAILY_HISTORY)
