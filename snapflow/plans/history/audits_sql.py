"""DuckDB SQL for the history and change record audits."""

from snapflow.plans.common_sql import (
    IN_ORDER_SNAPSHOTS,
    VEHICLE_VALUES,
    instant,
    kept,
    vehicle_history,
    vehicles,
)

HISTORY_RECONCILIATION = f"""
WITH {IN_ORDER_SNAPSHOTS},
versions AS (SELECT DISTINCT data_id, version FROM vehicle_snapshots),
listed AS (SELECT data_id, version, {VEHICLE_VALUES} FROM {kept(vehicles())}),
read_back AS (
    SELECT data_id, version, {VEHICLE_VALUES}
    FROM versions JOIN {vehicle_history(vehicles("in_order"), "in_order")} USING (data_id)
    WHERE epoch(__START_AT) <= version AND coalesce(version < epoch(__END_AT), true)),
compared AS (
    SELECT data_id, version, sum(is_listed) AS listed, sum(1 - is_listed) AS read_back
    FROM (SELECT *, 1 AS is_listed FROM listed UNION ALL SELECT *, 0 FROM read_back)
    GROUP BY data_id, version, {VEHICLE_VALUES})
SELECT data_id, version,
       sum(listed)::BIGINT AS snapshot_rows, sum(read_back)::BIGINT AS history_rows
FROM compared GROUP BY ALL HAVING bool_or(listed != read_back)"""

UPSTREAM_CHANGE_GAPS = f"""
WITH records AS (
    SELECT DISTINCT ON (data_id, trip_id, vehicle_id, version) * FROM vehicle_changes
    WHERE change_type IN ('insert', 'update', 'delete') ORDER BY change_id DESC),
judged AS (
    SELECT *, lag(change_type, 1, 'delete') OVER same_key != 'delete' AS has_row
    FROM records WINDOW same_key AS (PARTITION BY data_id, trip_id, vehicle_id ORDER BY version))
SELECT data_id, timezone('UTC', {instant("version")})::DATE AS utc_day, count(*) AS records,
       count(*) FILTER (change_type = 'update' AND NOT has_row) AS updates_without_row,
       count(*) FILTER (change_type = 'delete' AND NOT has_row) AS deletes_without_row,
       count(*) FILTER (change_type = 'insert' AND has_row) AS inserts_over_row
FROM judged GROUP BY ALL"""
