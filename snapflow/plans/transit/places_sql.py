"""DuckDB SQL queries for stop locations, layover sites and vehicle bunches."""

from snapflow.plans.common_sql import (
    CALLS,
    FIXES,
    IS_VALID_POSITION,
    distance,
    vehicles,
)

STOP_LOCATIONS = f"""
WITH {CALLS},
reports AS (
    SELECT DISTINCT agency_id, trip_id, report_time, vehicle_latitude, vehicle_longitude
    FROM {vehicles()} JOIN feeds USING (data_id) WHERE {IS_VALID_POSITION})
SELECT agency_id, stop_id, count(*) AS matches,
       list_sort(list(vehicle_latitude))[(count(*) + 1) // 2] AS latitude,
       list_sort(list(vehicle_longitude))[(count(*) + 1) // 2] AS longitude
FROM calls JOIN feeds USING (data_id) JOIN reports USING (agency_id, trip_id)
WHERE stop_id IS NOT NULL AND report_time - arrival BETWEEN 0 AND 20 GROUP BY ALL"""

LAYOVER_SITES = f"""
WITH RECURSIVE {FIXES},
standing AS (
    SELECT *, floor(vehicle_latitude * 8192)::INT AS y, floor(vehicle_longitude * 8192)::INT AS x
    FROM steps WHERE elapsed_s <= 300 AND earlier.vehicle_latitude = vehicle_latitude
                 AND earlier.vehicle_longitude = vehicle_longitude),
dense AS (SELECT data_id, y, x FROM standing GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT data_id, y, x, y AS to_y, x AS to_x FROM dense
    UNION
    SELECT r.data_id, r.y, r.x, d.y, d.x FROM reach r JOIN dense d
      ON d.data_id = r.data_id AND abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1),
sites AS (SELECT data_id, y, x, min([to_y, to_x]) AS site FROM reach GROUP BY ALL)
SELECT data_id, site[1] AS cell_y, site[2] AS cell_x, count(DISTINCT (y, x)) AS cells,
       count(*) AS fixes, avg(vehicle_latitude) AS latitude, avg(vehicle_longitude) AS longitude
FROM standing JOIN sites USING (data_id, y, x) GROUP BY ALL"""

VEHICLE_BUNCHES = f"""
WITH RECURSIVE located AS (
    SELECT DISTINCT ON (data_id, version, vehicle_id)
           data_id, version, vehicle_id, vehicle_latitude, vehicle_longitude
    FROM {vehicles()} WHERE vehicle_id IS NOT NULL AND {IS_VALID_POSITION} ORDER BY entity_index DESC),
links AS (
    SELECT data_id, version, a.vehicle_id AS one, b.vehicle_id AS other
    FROM located a JOIN located b USING (data_id, version) WHERE {distance("a", "b")} <= 150),
reach AS (
    FROM links
    UNION
    SELECT data_id, version, r.one, l.other
    FROM reach r JOIN links l USING (data_id, version) WHERE l.one = r.other)
SELECT data_id, version, one AS first_vehicle_id, count(*) AS vehicles,
       list(other ORDER BY other) AS vehicle_ids
FROM reach GROUP BY data_id, version, one HAVING one = min(other) AND count(*) > 1"""
