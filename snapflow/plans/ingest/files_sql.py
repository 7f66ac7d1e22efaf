"""DuckDB SQL equivalents of the snapshot file reports."""

from snapflow.plans.common_sql import entity_count, epoch, json_object

_FILES = f"""
files AS (
    SELECT *, regexp_replace(file_path, '^dbfs:', '') AS clean_path,
           string_split(clean_path, '/')[-2] AS data_id,
           string_split(clean_path, '/')[-1] AS file_name,
           string_split(file_name, '.')[1] AS stem, {epoch("stem")} AS version
    FROM snapshot_files),
pending AS (
    SELECT * FROM files LEFT JOIN feed_cursors USING (data_id)
    WHERE version > coalesce(latest_version, -1))"""

LIST_SNAPSHOT_FILES = f"""
WITH {_FILES}
SELECT file_path, clean_path, data_id, file_name, stem, version,
       regexp_replace(clean_path, '[^/]*$', version || '.json') AS load_path,
       CASE WHEN version IS NULL THEN 'bad_file_name' WHEN load_path = clean_path THEN 'snapshot'
            ELSE 'sibling' END AS status
FROM files"""

PENDING_VERSIONS = f"""
WITH {_FILES}
SELECT data_id, version,
       row_number() OVER (PARTITION BY data_id ORDER BY version) AS queue_position,
       count(*) AS file_count, min(modified_at) AS first_modified_at
FROM pending WHERE data_id IS NOT NULL GROUP BY data_id, version"""

NEXT_SNAPSHOT = f"""
WITH {_FILES},
chosen AS (
    SELECT data_id, (SELECT min(version) FROM pending p WHERE p.data_id = f.data_id) AS next_version
    FROM feeds f),
texts AS (
    SELECT *, (SELECT arg_max(file_text, file_path) FROM files f
               WHERE f.data_id = c.data_id AND file_name = next_version || '.json') AS file_text
    FROM chosen c)
SELECT data_id, next_version,
       CASE WHEN next_version IS NULL THEN 'none' WHEN document IS NULL THEN 'unreadable'
            ELSE 'loaded' END AS status,
       json_extract_string(document, '$.header.timestamp') AS header_timestamp,
       CASE WHEN document IS NOT NULL THEN {entity_count("document")} END AS entity_count
FROM (SELECT *, {json_object("file_text")} AS document FROM texts)"""

EXPORT_SNAPSHOT_FILES = f"""
SELECT data_id, version, data_id || '/' || version || '.json' AS relative_path,
       max(blob_id) AS blob_id, count(DISTINCT blob_id) - 1 AS superseded,
       arg_max({entity_count("document")}, blob_id) AS entity_count
FROM (SELECT *, floor(epoch(update_ts))::BIGINT AS version, {json_object("payload")} AS document
      FROM bronze_envelopes)
WHERE document IS NOT NULL GROUP BY data_id, version"""
