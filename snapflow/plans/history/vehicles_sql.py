"""DuckDB SQL equivalents of the vehicle history queries."""

from snapflow.plans.common_sql import (
    IN_ORDER_SNAPSHOTS,
    VEHICLE_ATTRIBUTES,
    VEHICLE_VALUES,
    instant,
    kept,
    vehicle_history,
    vehicles,
)

_HISTORY = vehicle_history(vehicles(), "vehicle_snapshots")


def _any_column_differs_sql(one: str, other: str) -> str:
    predicates = (
        f"{one}.{name} IS DISTINCT FROM {other}.{name}" for name in VEHICLE_ATTRIBUTES
    )
    return " OR ".join(predicates)


VEHICLE_HISTORY_BACKFILL = f"SELECT * FROM {_HISTORY}"

VEHICLE_HISTORY_TRACKED = f"""
SELECT * FROM {vehicle_history(vehicles(), "vehicle_snapshots", VEHICLE_ATTRIBUTES[2:])}"""

CURRENT_VEHICLE_POSITIONS = (
    f"SELECT * EXCLUDE (__END_AT) FROM {_HISTORY} WHERE __END_AT IS NULL"
)

VEHICLE_HISTORY_CATCH_UP = f"""
SELECT h.*, if(epoch(__START_AT) <= latest_version, 'closed', 'inserted') AS action
FROM {_HISTORY} h LEFT JOIN feed_cursors USING (data_id)
WHERE action = 'inserted' OR epoch(__END_AT) > latest_version"""


def _late_repair_sql(tracked_columns: list[str]) -> str:
    return f"""
WITH {IN_ORDER_SNAPSHOTS},
stored AS {vehicle_history(vehicles("in_order"), "in_order", tracked_columns)},
repaired AS {vehicle_history(vehicles(), "vehicle_snapshots", tracked_columns)}
SELECT *, 'removed' AS action FROM (FROM stored EXCEPT FROM repaired)
UNION ALL SELECT *, 'added' FROM (FROM repaired EXCEPT FROM stored)"""


HISTORY_LATE_REPAIR = _late_repair_sql(VEHICLE_ATTRIBUTES)

TRACKED_HISTORY_LATE_REPAIR = _late_repair_sql(VEHICLE_ATTRIBUTES[2:])

POSITIONS_AS_OF = f"""
SELECT lookup_id, __START_AT IS NOT NULL AS found, trip_id, position_update_ts, vehicle_latitude,
       vehicle_longitude, __START_AT, __END_AT
FROM position_lookups l LEFT JOIN {_HISTORY} h
  ON h.data_id = l.data_id AND h.vehicle_id = l.vehicle_id
 AND __START_AT <= asked_at AND asked_at < coalesce(__END_AT, 'infinity')"""

DUPLICATE_KEY_QUARANTINE = f"""
WITH listed AS {vehicles()}
SELECT e.data_id, e.version, e.entity_index, e.trip_id, e.vehicle_id, k.entity_index AS kept_index,
       {_any_column_differs_sql("e", "k")} AS conflicting
FROM listed e JOIN {kept("listed")} k
  ON k.data_id = e.data_id AND k.version = e.version AND k.entity_index != e.entity_index
 AND k.trip_id IS NOT DISTINCT FROM e.trip_id AND k.vehicle_id IS NOT DISTINCT FROM e.vehicle_id"""

VEHICLE_CHANGE_FEED = f"""
WITH newer AS (SELECT data_id, version, {VEHICLE_VALUES} FROM {kept(vehicles())}),
older AS (
    SELECT data_id, next_version AS version, {VEHICLE_VALUES}
    FROM newer JOIN (
        SELECT *, lead(version) OVER (PARTITION BY data_id ORDER BY version) AS next_version
        FROM (SELECT DISTINCT data_id, version FROM vehicle_snapshots)) USING (data_id, version)
    WHERE next_version IS NOT NULL),
pairs AS (
    SELECT o AS was, n AS now, o.version IS NOT NULL AS had, n.version IS NOT NULL AS has
    FROM older o FULL JOIN newer n ON o.data_id = n.data_id AND o.version = n.version
     AND o.trip_id IS NOT DISTINCT FROM n.trip_id AND o.vehicle_id IS NOT DISTINCT FROM n.vehicle_id
    WHERE o.version IS NULL OR n.version IS NULL OR {_any_column_differs_sql("o", "n")})
SELECT data_id, version, change_type, {VEHICLE_VALUES} FROM (
    SELECT was.*, if(has, 'update_preimage', 'delete') AS change_type FROM pairs WHERE had
    UNION ALL SELECT now.*, if(had, 'update_postimage', 'insert') FROM pairs WHERE has)"""

APPLY_CHANGES_HISTORY = f"""
WITH records AS (
    SELECT DISTINCT ON (data_id, trip_id, vehicle_id, version) *,
           CASE WHEN change_type != 'delete' THEN struct_pack({", ".join(VEHICLE_ATTRIBUTES)})
           END AS state
    FROM vehicle_changes WHERE change_type IN ('insert', 'update', 'delete')
    ORDER BY change_id DESC),
effective AS (
    SELECT * FROM records QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY data_id, trip_id, vehicle_id ORDER BY version))
SELECT data_id, {VEHICLE_VALUES}, {instant("version")} AS __START_AT,
       {instant("lead(version) OVER (PARTITION BY data_id, trip_id, vehicle_id ORDER BY version)")}
           AS __END_AT
FROM effective QUALIFY change_type != 'delete'"""
