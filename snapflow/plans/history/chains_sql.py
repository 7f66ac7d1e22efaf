"""DuckDB SQL for the vehicle histories produced by the file and poll pipelines."""

from snapflow.plans.common_sql import (
    LOADED_FILES,
    POLLS,
    json_vehicles,
    vehicle_history,
)

VEHICLE_HISTORY_FROM_FILES = f"""
WITH {LOADED_FILES},
snapshots AS (
    SELECT DISTINCT ON (data_id, version) data_id, version, document FROM loaded_files
    WHERE feed_kind = 'vehicle_positions' ORDER BY file_path DESC)
SELECT * FROM {vehicle_history(json_vehicles("snapshots"), "snapshots")}"""

POLLS_TO_VEHICLE_HISTORY = f"""
WITH {POLLS},
snapshots AS (
    SELECT DISTINCT ON (data_id, version) data_id, version, document
    FROM good_polls JOIN feeds USING (data_id)
    WHERE feed_kind = 'vehicle_positions' ORDER BY polled_at, poll_id)
SELECT * FROM {vehicle_history(json_vehicles("snapshots"), "snapshots")}"""
