"""DuckDB SQL queries for the vehicle movement reports."""

from snapflow.plans.common_sql import FIXES, instant, local

_VEHICLE = "(PARTITION BY data_id, vehicle_id ORDER BY n)"

VEHICLE_SPEEDS = f"""
WITH {FIXES}
SELECT data_id, vehicle_id, {instant("report_time")} AS position_update_ts, trip_id, elapsed_s,
       distance_m, distance_m / elapsed_s AS speed_mps, speed_mps > 40 AS is_jump
FROM steps WHERE elapsed_s <= 300"""

TRACKS = f"""{FIXES},
tracks AS (
    SELECT *, count(*) FILTER (NOT continues) OVER {_VEHICLE} AS run
    FROM (SELECT *, coalesce(elapsed_s <= 600 AND earlier.trip_id IS NOT DISTINCT FROM trip_id,
                             false) AS continues FROM steps))"""

TRIP_RUNS = f"""
WITH {TRACKS}
SELECT data_id, vehicle_id, {instant("min(report_time)")} AS start_ts,
       {instant("max(report_time)")} AS end_ts, trip_id, count(*) AS fixes,
       coalesce(sum(distance_m) FILTER (continues AND distance_m / elapsed_s <= 40), 0)
           AS distance_m,
       lead(min(report_time)) OVER (PARTITION BY data_id, vehicle_id ORDER BY run)
           - max(report_time) AS next_run_after_s
FROM tracks GROUP BY data_id, vehicle_id, trip_id, run"""

VEHICLE_STANDSTILLS = f"""
WITH {FIXES},
runs AS (
    SELECT *, n - count(*) FILTER (elapsed_s <= 300 AND distance_m <= 25) OVER {_VEHICLE} AS run
    FROM steps)
SELECT data_id, vehicle_id, {instant("min(report_time)")} AS start_ts,
       {instant("max(report_time)")} AS end_ts, count(*) AS fixes,
       arg_min(vehicle_latitude, n) AS vehicle_latitude,
       arg_min(vehicle_longitude, n) AS vehicle_longitude
FROM runs GROUP BY data_id, vehicle_id, run HAVING max(report_time) - min(report_time) >= 120"""

SPEED_GRID = f"""
WITH {FIXES}
SELECT data_id, floor(vehicle_latitude * 256)::INT AS cell_y,
       floor(vehicle_longitude * 256)::INT AS cell_x,
       hour({local("report_time")})::INT AS hour_of_day, count(*) AS steps,
       count(DISTINCT vehicle_id) AS vehicles, sum(distance_m) / sum(elapsed_s) AS mean_speed_mps
FROM steps WHERE elapsed_s <= 300 AND distance_m / elapsed_s <= 40 GROUP BY ALL"""
