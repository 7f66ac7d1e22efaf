"""DuckDB SQL equivalents of the tables produced by the landing folder streaming jobs."""

from snapflow.plans.common_sql import (
    LOADED_FILES,
    detail_count,
    entity_count,
    instant,
    json_vehicles,
    local,
    vehicle_history,
)

STREAM_FILES_TO_BRONZE = f"""
WITH {LOADED_FILES}
SELECT file_path, data_id, feed_kind, version,
       json_extract_string(document, '$.header.timestamp') AS header_timestamp,
       {entity_count("document")} AS entity_count, {detail_count("document")} AS detail_count
FROM loaded_files"""

STREAM_FILES_TO_FLAT_POSITIONS = f"""
WITH {LOADED_FILES}
SELECT file_path, entity_index, data_id, entity_id, trip_id, vehicle_id,
       {instant("published")} AS snapshot_ts, position_update_ts,
       {local("published")} AS snapshot_local, {local("report_time")} AS position_update_local,
       vehicle_latitude, vehicle_longitude
FROM {json_vehicles("loaded_files")} WHERE feed_kind = 'vehicle_positions'"""

STREAM_FILES_TO_VEHICLE_HISTORY = f"""
WITH {LOADED_FILES},
accepted AS (
    SELECT data_id, version, document FROM loaded_files JOIN snapshot_files USING (file_path)
    WHERE feed_kind = 'vehicle_positions'
    QUALIFY version > coalesce(max(version) OVER (
        PARTITION BY data_id ORDER BY modified_at, file_path
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1))
SELECT * FROM {vehicle_history(json_vehicles("accepted"), "accepted")}"""
