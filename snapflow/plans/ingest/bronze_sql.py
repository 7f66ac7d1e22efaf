"""DuckDB SQL for the expected contents of the bronze table after each load."""

from snapflow.plans.common_sql import POLLS, entity_count, json_object

INGEST_POLLS_TO_BRONZE = f"""
WITH {POLLS},
changed AS (
    SELECT * FROM polls WHERE reason IS NULL OR reason = 'missing_header_ts'
    QUALIFY blob_id IS DISTINCT FROM
        lag(blob_id) OVER (PARTITION BY data_id ORDER BY polled_at, poll_id))
SELECT poll_id, data_id, blob_id, update_ts, {entity_count("document")} AS entity_count
FROM changed WHERE reason IS NULL"""

INGEST_RESUME_INTO_BRONZE = f"""
WITH {POLLS}
SELECT DISTINCT data_id, blob_id, 'stored' AS origin, NULL::BIGINT AS poll_id, update_ts,
       {entity_count(json_object("payload"))} AS entity_count
FROM bronze_envelopes
UNION ALL
(SELECT DISTINCT ON (data_id, blob_id)
        data_id, blob_id, 'added', poll_id, update_ts, {entity_count("document")}
 FROM good_polls ANTI JOIN bronze_envelopes USING (data_id, blob_id) ORDER BY polled_at, poll_id)"""

BRONZE_COMPACTION = f"""
SELECT data_id, timezone('UTC', update_ts)::DATE AS update_day, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, min(update_ts) AS first_update_ts, max(update_ts) AS last_update_ts,
       sum({entity_count(json_object("payload"))})::BIGINT AS entities
FROM (SELECT *, count(*) AS copies FROM bronze_envelopes GROUP BY ALL) GROUP BY ALL"""
