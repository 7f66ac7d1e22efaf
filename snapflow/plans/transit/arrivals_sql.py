"""DuckDB SQL queries for the predicted and observed arrival reports."""

from snapflow.plans.common_sql import CALLS, LEGS, instant, local, stops, trips

_CALL = "data_id, service_day, trip_id, stop_sequence"

OBSERVED_ARRIVALS = f"""
WITH {CALLS}
SELECT {_CALL}, c.route_id, c.stop_id, {instant("c.arrival")} AS arrival_ts,
       count(DISTINCT l.version) AS predictions,
       first(c.arrival - l.arrival ORDER BY l.version, l.entity_index, l.stop_index) AS drift_s
FROM calls c JOIN listings l USING ({_CALL}) GROUP BY ALL"""

PREDICTION_ACCURACY = f"""
WITH {CALLS},
errors AS (
    SELECT data_id, c.route_id, (c.arrival - l.version) // 300 * 5 AS horizon_min,
           l.arrival - c.arrival AS error_s
    FROM calls c JOIN listings l USING ({_CALL})
    WHERE l.version < c.version AND l.version <= c.arrival)
SELECT data_id, route_id, horizon_min, count(*) AS predictions,
       count(*) FILTER (abs(error_s) <= 60) AS within_60s,
       list_sort(list(error_s))[(count(*) + 1) // 2] AS median_error_s,
       list_sort(list(abs(error_s)))[(count(*) + 1) // 2] AS median_abs_error_s
FROM errors GROUP BY ALL"""

STOP_HEADWAYS = f"""
WITH {CALLS},
gaps AS (
    SELECT *, arrival - lag(arrival) OVER (PARTITION BY data_id, service_day, route_id, stop_id
                                           ORDER BY arrival) AS gap
    FROM calls WHERE route_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT data_id, service_day, route_id, stop_id, count(*) AS headways,
       count(*) FILTER (gap < 120) AS bunched,
       avg(gap) AS mean_headway_s, max(gap) AS max_headway_s,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM gaps WHERE gap <= 3600 GROUP BY ALL"""

SEGMENT_TRAVEL_TIMES = f"""
WITH {LEGS}
SELECT data_id, from_stop_id, to_stop_id, hour({local("departs")})::INT AS hour_of_day,
       count(*) AS legs, list_sort(list(duration))[(count(*) + 1) // 2] AS median_s,
       list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_s
FROM legs GROUP BY ALL"""

CANCELLATIONS_AND_SKIPS = f"""
WITH last_trips AS (
    SELECT DISTINCT ON (data_id, trip_id, service_day) * EXCLUDE (stops) FROM {trips()}
    WHERE trip_id IS NOT NULL ORDER BY version DESC, entity_index DESC),
last_stops AS (
    SELECT DISTINCT ON ({_CALL}) {_CALL}, stop_relationship FROM {stops()}
    WHERE stop_sequence IS NOT NULL ORDER BY version DESC, entity_index DESC, stop_index DESC)
SELECT data_id, service_day, route_id, count(DISTINCT trip_id) AS trips,
       count(DISTINCT trip_id) FILTER (trip_relationship = 'CANCELED') AS canceled_trips,
       count(DISTINCT trip_id) FILTER (trip_relationship = 'ADDED') AS added_trips,
       count(*) FILTER (stop_relationship = 'SKIPPED') AS skipped_stops
FROM last_trips LEFT JOIN last_stops USING (data_id, service_day, trip_id) GROUP BY ALL"""

DEPARTURE_BOARDS = f"""
WITH candidates AS (
    SELECT DISTINCT ON (data_id, version, stop_id, trip_id) * FROM {stops()}
    WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL AND departure >= version
      AND trip_relationship IS DISTINCT FROM 'CANCELED'
      AND stop_relationship IS DISTINCT FROM 'SKIPPED'
    ORDER BY departure, entity_index, stop_index)
SELECT data_id, version, stop_id,
       rank() OVER (PARTITION BY data_id, version, stop_id ORDER BY departure, trip_id)::INT
           AS board_rank,
       trip_id, route_id, departure - version AS wait_s
FROM candidates QUALIFY board_rank <= 3"""
