"""DuckDB SQL for comparing versioning before and after flattening."""

from snapflow.plans.common_sql import (
    VEHICLE_VALUES,
    history,
    distinct_snapshots,
    vehicle_history,
    vehicles,
)

_STATES = f"""
listed AS {vehicles()},
states AS (
    SELECT data_id, version, coalesce(state, []) AS state
    FROM {distinct_snapshots("vehicle_snapshots")} LEFT JOIN (
        SELECT data_id, version, list_sort(list(struct_pack({VEHICLE_VALUES}))) AS state
        FROM listed GROUP BY ALL) USING (data_id, version)),
whole AS {history("states", "states", [], ["state"], "state")}"""

HISTORY_THEN_FLATTEN = f"""
WITH {_STATES}
SELECT data_id, unnest(state, recursive := true), __START_AT, __END_AT FROM whole"""

HISTORY_ORDER_COMPARISON = f"""
WITH {_STATES}, keyed AS {vehicle_history("listed", "states")}
SELECT data_id, count(*) AS snapshots, sum(len(state))::BIGINT AS flat_rows,
       (SELECT count(*) FROM keyed k WHERE k.data_id = s.data_id) AS keyed_rows,
       (SELECT count(*) FROM whole w WHERE w.data_id = s.data_id) AS whole_versions,
       (SELECT sum(len(w.state)) FROM whole w WHERE w.data_id = s.data_id)::BIGINT AS whole_rows
FROM states s GROUP BY data_id"""
