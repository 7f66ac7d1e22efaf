"""DuckDB SQL equivalent of the table produced by the history streaming job."""

from snapflow.plans.common_sql import IN_ORDER_SNAPSHOTS, vehicle_history, vehicles

VEHICLE_HISTORY_STREAM = f"""
WITH {IN_ORDER_SNAPSHOTS}
SELECT * FROM {vehicle_history(vehicles("in_order"), "in_order")}"""
