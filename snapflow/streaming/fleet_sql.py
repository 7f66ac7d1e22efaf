"""DuckDB SQL equivalents of the tables produced by the fleet streaming jobs."""

from snapflow.plans.common_sql import instant, distinct_snapshots, stops, vehicles


def _on_time_snapshots_sql(table: str) -> str:
    return f"(FROM {distinct_snapshots(table)} WHERE epoch_us(landed_at) - version * 1000000 <= 600000000)"


_ON_TIME_VEHICLE_SNAPSHOTS = _on_time_snapshots_sql("vehicle_snapshots")

STREAM_FLEET_WINDOWS = f"""
SELECT data_id, {instant("floor(version / 300) * 300")} AS window_start,
       count(DISTINCT version) AS snapshots, count(entity_index) AS entities,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT trip_id) AS trips
FROM {_ON_TIME_VEHICLE_SNAPSHOTS} LEFT JOIN {vehicles(_ON_TIME_VEHICLE_SNAPSHOTS)} USING (data_id, version) GROUP BY ALL"""

STREAM_VEHICLE_SESSIONS = f"""
WITH listed AS (FROM {vehicles(_ON_TIME_VEHICLE_SNAPSHOTS)} WHERE vehicle_id IS NOT NULL),
openings AS (
    SELECT * FROM (SELECT DISTINCT data_id, vehicle_id, version FROM listed)
    QUALIFY coalesce(
        version - lag(version) OVER (PARTITION BY data_id, vehicle_id ORDER BY version) > 300,
        true))
SELECT l.data_id, l.vehicle_id, {instant("o.version")} AS start_ts,
       {instant("max(l.version)")} AS end_ts, count(DISTINCT l.version) AS sightings,
       count(DISTINCT trip_id) AS trips
FROM listed l ASOF JOIN openings o
  ON o.data_id = l.data_id AND o.vehicle_id = l.vehicle_id AND l.version >= o.version
GROUP BY l.data_id, l.vehicle_id, o.version"""

STREAM_UNTRACKED_TRIPS = f"""
WITH seen AS (FROM {vehicles(_ON_TIME_VEHICLE_SNAPSHOTS)} JOIN feeds USING (data_id))
SELECT DISTINCT data_id, version, trip_id, agency_id
FROM (FROM {stops(_on_time_snapshots_sql("trip_snapshots"))} JOIN feeds USING (data_id)) due
WHERE trip_id IS NOT NULL AND trip_relationship IS DISTINCT FROM 'CANCELED'
  AND abs(arrival - version) <= 60
  AND NOT EXISTS (FROM seen WHERE seen.agency_id = due.agency_id AND seen.trip_id = due.trip_id
                              AND abs(seen.version - due.version) <= 90)"""
