"""DuckDB SQL for the failed poll quarantine."""

from snapflow.plans.common_sql import POLLS

POLL_QUARANTINE = f"""
WITH {POLLS}
SELECT poll_id, data_id, polled_at, reason,
       left(CASE WHEN reason IN ('meta_fetch_failed', 'missing_blob_id') THEN meta_body
                 ELSE feed_body END, 500) AS "sample"
FROM polls WHERE reason IS NOT NULL"""
