"""Recursive DuckDB SQL queries that traverse the stop network."""

from snapflow.plans.common_sql import LEGS, instant, stops

STOP_NETWORK_COMPONENTS = f"""
WITH RECURSIVE listed AS (SELECT * FROM {stops()} WHERE stop_id IS NOT NULL),
links AS (
    SELECT DISTINCT data_id, a.stop_id AS one, b.stop_id AS other
    FROM listed a JOIN listed b USING (data_id, version, entity_index)),
reach AS (
    FROM links
    UNION
    SELECT r.data_id, r.one, l.other
    FROM reach r JOIN links l ON l.data_id = r.data_id AND l.one = r.other)
SELECT data_id, one AS stop_id, min(other) AS component_id, count(*) AS component_size
FROM reach GROUP BY ALL"""

FASTEST_TIMES_FROM_HUB = f"""
WITH RECURSIVE {LEGS},
edges AS (
    SELECT data_id, from_stop_id, to_stop_id, list_sort(list(duration))[(count(*) + 1) // 2] AS cost
    FROM legs GROUP BY ALL),
hubs AS (
    SELECT DISTINCT ON (data_id) data_id, from_stop_id AS hub_stop_id FROM legs
    GROUP BY data_id, from_stop_id ORDER BY count(*) DESC, from_stop_id),
best(data_id, stop_id, travel_s, hops) USING KEY (data_id, stop_id) AS (
    SELECT data_id, hub_stop_id, 0::BIGINT, 0::BIGINT FROM hubs
    UNION ALL
    (SELECT DISTINCT ON (b.data_id, to_stop_id)
            b.data_id, to_stop_id, b.travel_s + cost AS total, b.hops + 1 AS steps
     FROM best b JOIN edges e ON e.data_id = b.data_id AND from_stop_id = b.stop_id
     LEFT JOIN recurring.best known ON known.data_id = b.data_id AND known.stop_id = to_stop_id
     WHERE known.hops IS NULL OR (total, steps) < (known.travel_s, known.hops)
     ORDER BY total, steps))
SELECT data_id, stop_id, hub_stop_id, travel_s, hops FROM best JOIN hubs USING (data_id)"""

EARLIEST_ARRIVALS_FROM_HUB = f"""
WITH RECURSIVE {LEGS},
hubs AS (
    SELECT DISTINCT ON (data_id, service_day)
           data_id, service_day, from_stop_id AS hub_stop_id, min(departs) AS starts
    FROM legs GROUP BY data_id, service_day, from_stop_id ORDER BY count(*) DESC, from_stop_id),
visits AS (
    SELECT data_id, service_day, hub_stop_id AS stop_id, hub_stop_id, starts AS moment FROM hubs
    UNION
    SELECT data_id, service_day, to_stop_id, hub_stop_id, departs + duration
    FROM visits JOIN legs USING (data_id, service_day)
    WHERE from_stop_id = stop_id AND moment <= departs)
SELECT data_id, service_day, stop_id, hub_stop_id, {instant("min(moment)")} AS earliest_ts
FROM visits GROUP BY ALL"""
