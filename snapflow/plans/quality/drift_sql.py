"""DuckDB SQL for the payload schema drift report."""

from snapflow.plans.common_sql import json_object

_DECLARED_TEXT = "|".join(
    [
        r"header\.(gtfsRealtimeVersion|incrementality|timestamp)",
        r"entity\[\]\.id",
        r"entity\[\]\.vehicle\.(timestamp|trip\.tripId|vehicle\.id)",
        r"entity\[\]\.tripUpdate\.trip\.(routeId|scheduleRelationship|tripId)",
        r"entity\[\]\.tripUpdate\.stopTimeUpdate\[\]\.(arrival\.time|departure\.time)",
        r"entity\[\]\.tripUpdate\.stopTimeUpdate\[\]\.(scheduleRelationship|stopId)",
        r"entity\[\]\.alert\.activePeriod\[\]\.(start|end)",
        r"entity\[\]\.alert\.informedEntity\[\]\.(agencyId|routeId|stopId)",
        r"entity\[\]\.alert\.(headerText|descriptionText)\.translation\[\]\.(language|text)",
    ]
)
_DECLARED_NUMBER = "|".join(
    [
        r"entity\[\]\.vehicle\.position\.(latitude|longitude)",
        r"entity\[\]\.tripUpdate\.stopTimeUpdate\[\]\.stopSequence",
    ]
)

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE nodes AS (
    SELECT data_id, blob_id, update_ts, member.key AS json_path, member.value AS node
    FROM (SELECT DISTINCT * FROM bronze_envelopes), json_each({json_object("payload")}) member
    WHERE member.key NOT IN ('blob_id', 'data_id')
    UNION ALL
    SELECT data_id, blob_id, update_ts,
           json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
leaves AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                   ELSE 'number' END AS leaf_type
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL'))
SELECT data_id, json_path, leaf_type AS json_type,
       (leaf_type = 'string' AND regexp_full_match(json_path, '{_DECLARED_TEXT}'))
       OR (leaf_type = 'number' AND regexp_full_match(json_path, '{_DECLARED_NUMBER}')) AS declared,
       count(*) AS occurrences, count(DISTINCT blob_id) AS envelopes,
       min(update_ts) AS first_seen, max(update_ts) AS last_seen
FROM leaves GROUP BY data_id, json_path, leaf_type"""
