"""DuckDB SQL for routing envelopes to typed tables."""

from snapflow.plans.common_sql import (
    FEED_KINDS,
    detail_count,
    entity_count,
    json_object,
)

BRONZE_TO_TYPED_TABLES = f"""
WITH routed AS (
    SELECT *, CASE WHEN feed_kind IN {FEED_KINDS} THEN {json_object("payload")} END AS document
    FROM (SELECT DISTINCT * FROM bronze_envelopes) LEFT JOIN feeds USING (data_id))
SELECT data_id, blob_id, update_ts,
       CASE WHEN document IS NOT NULL THEN feed_kind WHEN feed_kind IN {FEED_KINDS} THEN 'bad_json'
            ELSE 'unknown_feed' END AS target,
       json_extract_string(document, '$.header.gtfsRealtimeVersion') AS gtfs_version,
       json_extract_string(document, '$.header.incrementality') AS incrementality,
       CASE WHEN document IS NOT NULL THEN {entity_count("document")} END AS entity_count,
       {detail_count("document")} AS detail_count
FROM routed"""
