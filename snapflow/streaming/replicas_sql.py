"""DuckDB SQL equivalents of the latest-state tables, with one row per key."""

from snapflow.plans.common_sql import IS_VALID_POSITION, VEHICLE_VALUES, vehicles

STREAM_APPLY_CHANGES = f"""
SELECT data_id, version, change_id, {VEHICLE_VALUES}
FROM (SELECT DISTINCT ON (data_id, trip_id, vehicle_id) * FROM vehicle_changes
      WHERE change_type IN ('insert', 'update', 'delete') ORDER BY version DESC, change_id DESC)
WHERE change_type != 'delete'"""

STREAM_LAST_KNOWN_POSITIONS = f"""
SELECT DISTINCT ON (data_id, vehicle_id) data_id, vehicle_id,
       min(version) OVER (PARTITION BY data_id, vehicle_id) AS first_version,
       version AS last_version, trip_id, position_update_ts, vehicle_latitude, vehicle_longitude
FROM {vehicles()} WHERE vehicle_id IS NOT NULL AND {IS_VALID_POSITION}
ORDER BY version DESC, entity_index DESC"""
