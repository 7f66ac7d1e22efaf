"""DuckDB SQL equivalents of the tables produced by the poll log streaming jobs."""

from snapflow.plans.common_sql import POLLS, entity_count

INGEST_POLL_STREAM = f"""
WITH {POLLS}
SELECT DISTINCT ON (data_id, blob_id, update_ts)
       data_id, blob_id, update_ts, {entity_count("document")} AS entity_count
FROM good_polls ORDER BY polled_at, poll_id"""

STREAM_STALE_FEED_PERIODS = f"""
WITH {POLLS}
SELECT data_id, update_ts, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       count(*) AS polls, count(DISTINCT blob_id) AS blobs
FROM good_polls GROUP BY ALL
HAVING epoch_us(last_polled_at) - epoch_us(first_polled_at) > 60000000"""
