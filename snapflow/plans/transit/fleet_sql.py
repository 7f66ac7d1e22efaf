"""DuckDB SQL queries for the fleet reports."""

from snapflow.plans.common_sql import local, distinct_snapshots, trips, vehicles

FLEET_BY_LOCAL_HOUR = f"""
WITH listed AS (
    SELECT data_id, version, vehicle_id, trip_id,
           count(DISTINCT vehicle_id) OVER (PARTITION BY data_id, version) AS size
    FROM {distinct_snapshots("vehicle_snapshots")} LEFT JOIN {vehicles()} USING (data_id, version))
SELECT data_id, date_trunc('hour', {local("version")}) AS local_hour,
       ((epoch({local("version")}) - version) / 60)::INT AS utc_offset_minutes,
       count(DISTINCT version) AS snapshots, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT trip_id) AS trips, max(size) AS peak_vehicles
FROM listed GROUP BY ALL"""

TRIP_VEHICLE_SWAPS = f"""
WITH sightings AS (
    SELECT data_id, trip_id, version, min(vehicle_id) AS vehicle_id FROM {vehicles()}
    WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY ALL)
SELECT b.data_id, b.trip_id, b.version, a.version AS previous_version,
       a.vehicle_id AS from_vehicle_id, b.vehicle_id AS to_vehicle_id
FROM sightings b ASOF JOIN sightings a
  ON a.data_id = b.data_id AND a.trip_id = b.trip_id AND b.version > a.version
WHERE b.version - a.version <= 600 AND a.vehicle_id != b.vehicle_id"""

POSITIONS_WITH_ROUTE = f"""
SELECT DISTINCT ON (v.data_id, v.version, v.entity_index)
       v.data_id, v.version, v.entity_index, v.trip_id, v.vehicle_id, t.version AS trip_version,
       t.route_id, t.next_stop_id
FROM (FROM {vehicles()} LEFT JOIN feeds USING (data_id)) v
LEFT JOIN (SELECT *, stops[1].stopId AS next_stop_id FROM {trips()} JOIN feeds USING (data_id)) t
  ON t.agency_id = v.agency_id AND t.trip_id = v.trip_id
 AND t.version <= v.version AND t.version >= v.version - 300
ORDER BY t.version DESC, t.entity_index DESC"""
