"""DuckDB reference queries for the lookup and counter store jobs."""

from tailback.plans.inputs_sql import ARCHIVE, number, over

_ROAD_TEXT = """
    coalesce('Incident(s) on Route ' || route_arg || ' at location ' || loc, 'No incidents on Route ' || route_arg)"""

# GLOB is equivalent to route pattern matching as long as patterns have no backslashes and only digits in brackets.
ROUTE_COUNTER_LOOKUP = f"""
    WITH asked AS (FROM route_lookups WHERE endpoint = 'curr'),
    patterns AS (
        SELECT route_arg, unnest(['users_total_on_route_', 'users_affected_on_route_']) || route_arg AS pattern
        FROM (SELECT DISTINCT route_arg FROM asked)),
    counters AS (SELECT counter_key AS name, {number("counter_value")} AS value FROM counter_store)
    SELECT lookup_id, name, [value] AS data
    FROM patterns JOIN counters ON name GLOB pattern JOIN asked USING (route_arg) WHERE value IS NOT NULL"""

ROAD_CONDITIONS = f"""
    SELECT lookup_id, route_arg, counter_value AS loc, {_ROAD_TEXT} AS roadtext
    FROM route_lookups LEFT JOIN counter_store ON counter_key = 'incident_on_route_' || route_arg
    WHERE endpoint = 'conditions'"""

ROAD_CONDITIONS_ASOF = over(
    ARCHIVE,
    f"""
    SELECT lookup_id, incident_loc AS loc, opened_at, {_ROAD_TEXT} AS roadtext
    FROM route_lookups LEFT JOIN episodes
        ON route_arg = route::TEXT AND asked_at >= opened_at AND asked_at < coalesce(cleared_at, 'infinity')
    WHERE endpoint = 'conditions'""",
)

STORED_COUNTER_SERIES = f"""
    SELECT counter_key AS name, [{number("counter_value")}] AS data FROM counter_store
    WHERE name IN ('users_total', 'users_affected', 'incidents_reported', 'incidents_cleared')
      AND data[1] IS NOT NULL"""

COUNTERS_TO_ROUTE_STATE = f"""
    SELECT split_part(counter_key, '_', -1)::BIGINT AS route,
           max(value) FILTER (starts_with(counter_key, 'incidents_reported')) AS incidents_reported,
           max(value) FILTER (starts_with(counter_key, 'incidents_cleared')) AS incidents_cleared,
           max(value) FILTER (starts_with(counter_key, 'users_total')) AS users_total,
           max(value) FILTER (starts_with(counter_key, 'users_affected')) AS users_affected,
           max(value) FILTER (starts_with(counter_key, 'incident_on')) AS open_loc,
           incidents_reported - incidents_cleared = IF(open_loc IS NULL, 0, 1) AS consistent
    FROM (SELECT counter_key, {number("counter_value")} AS value FROM counter_store)
    WHERE regexp_full_match(
        counter_key, '(incidents_(reported|cleared)|users_(total|affected)|incident)_on_route_(0|[1-9][0-9]{{0,17}})')
    GROUP BY route"""

COUNTER_STORE_AUDIT = f"""
    WITH latest AS (
        SELECT route, tod AS last_cleared, users_total AS history_total, users_affected AS history_affected
        FROM hist_traffic WHERE COLUMNS(* EXCLUDE (loc, duration)) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY route ORDER BY tod DESC, users_total DESC, users_affected DESC) = 1)
    SELECT route, users_total, users_affected, last_cleared, history_total, history_affected,
           CASE WHEN users_total + users_affected IS NULL THEN 'no_counters'
                WHEN last_cleared IS NULL THEN 'no_history'
                WHEN least(users_total - history_total, users_affected - history_affected) < 0 THEN 'behind_history'
                WHEN users_total + users_affected > history_total + history_affected
                    THEN IF(open_loc IS NULL, 'ahead_of_history', 'ahead_with_incident_open')
                ELSE 'agrees'
           END AS verdict
    FROM ({COUNTERS_TO_ROUTE_STATE}) FULL JOIN latest USING (route)"""
