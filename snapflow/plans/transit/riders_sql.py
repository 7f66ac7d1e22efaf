"""DuckDB SQL queries for route punctuality and transfer wait times."""

from snapflow.plans.common_sql import CALLS, epoch, json_object, local


def _json_integer_sql(path: str, data_type: str) -> str:
    return f"""CASE WHEN json_type(s, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(s, '{path}') AS {data_type}) END"""


ROUTE_PUNCTUALITY = f"""
WITH entities AS (
    SELECT data_id, blob_id, update_ts, unnest(listed) AS e, generate_subscripts(listed, 1) AS i
    FROM (SELECT *, json_extract({json_object("payload")}, '$.entity[*]') AS listed
          FROM bronze_envelopes)),
listings AS (
    SELECT data_id, blob_id, update_ts, i, j,
           {local("floor(epoch(update_ts))")}::DATE AS service_day,
           json_extract_string(e, '$.tripUpdate.trip.tripId') AS trip_id,
           json_extract_string(e, '$.tripUpdate.trip.routeId') AS route_id,
           {_json_integer_sql("$.stopSequence", "BIGINT")} AS stop_sequence,
           {epoch("json_extract_string(s, '$.arrival.time')")} AS arrival,
           {_json_integer_sql("$.arrival.delay", "INT")}::BIGINT AS delay
    FROM (SELECT * EXCLUDE (stops), unnest(stops) AS s, generate_subscripts(stops, 1) AS j
          FROM (SELECT *, json_extract(e, '$.tripUpdate.stopTimeUpdate[*]') AS stops
                FROM entities))),
calls AS (
    SELECT DISTINCT ON (data_id, trip_id, stop_sequence, service_day) * FROM listings
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND arrival IS NOT NULL
    ORDER BY update_ts DESC, blob_id DESC, i DESC, j DESC)
SELECT data_id, service_day, route_id, count(*) AS calls,
       count(*) FILTER (delay < 0) AS early_calls,
       count(*) FILTER (delay BETWEEN 0 AND 180) AS on_time_calls,
       count(*) FILTER (delay > 180) AS late_calls,
       count(*) - count(delay) AS unknown_calls,
       list_sort(list(delay), 'ASC', 'NULLS LAST')[(count(delay) + 1) // 2] AS median_delay_s,
       list_sort(list(delay), 'ASC', 'NULLS LAST')[(9 * count(delay) + 9) // 10] AS p90_delay_s
FROM calls WHERE abs(arrival - epoch(update_ts)) <= 120 GROUP BY ALL"""

TRANSFER_WAITS = f"""
WITH {CALLS},
waits AS (
    SELECT data_id, stop_id, a.service_day, a.trip_id, a.stop_sequence,
           a.route_id AS from_route_id, b.route_id AS to_route_id,
           min(b.arrival - a.arrival) AS wait
    FROM calls a JOIN calls b USING (data_id, stop_id)
    WHERE a.route_id != b.route_id AND b.arrival - a.arrival BETWEEN 0 AND 3600 GROUP BY ALL)
SELECT data_id, stop_id, from_route_id, to_route_id, count(*) AS connections,
       list_sort(list(wait))[(count(*) + 1) // 2] AS median_wait_s,
       list_sort(list(wait))[(9 * count(*) + 9) // 10] AS p90_wait_s
FROM waits GROUP BY ALL"""
