"""DuckDB SQL for the polling quality reports."""

from snapflow.plans.common_sql import POLLS, instant

POLL_HEALTH_HOURLY = f"""
WITH {POLLS},
aged AS (SELECT *, (epoch_us(polled_at) - version * 1000000) / 1e6 AS age FROM polls)
SELECT data_id, {instant("floor(epoch(polled_at) / 3600) * 3600")} AS hour_start, count(*) AS polls,
       count(*) FILTER (reason IS NULL) AS good_polls,
       count(DISTINCT blob_id) FILTER (reason IS NULL) AS publications,
       avg(age) FILTER (reason IS NULL) AS mean_age_s, max(age) FILTER (reason IS NULL) AS max_age_s
FROM aged GROUP BY ALL"""

FEED_OUTAGES = f"""
WITH {POLLS},
counted AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER feed AS good_so_far,
           lead(polled_at) OVER feed AS next_at
    FROM polls WINDOW feed AS (PARTITION BY data_id ORDER BY polled_at, poll_id))
SELECT data_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM counted WHERE reason IS NOT NULL GROUP BY data_id, good_so_far HAVING count(*) >= 2"""

COLLECTION_DELAY_DAILY = f"""
WITH {POLLS},
ranked AS (
    SELECT *, (epoch_us(polled_at) - version * 1000000) / 1e6 AS age,
           row_number() OVER (PARTITION BY data_id, blob_id, version ORDER BY polled_at) AS n
    FROM good_polls)
SELECT data_id, timezone('UTC', update_ts)::DATE AS update_day,
       count(*) FILTER (n = 1) AS publications, count(*) FILTER (n > 1) AS repeat_polls,
       avg(age) FILTER (n = 1) AS mean_delay_s, max(age) FILTER (n = 1) AS max_delay_s
FROM ranked GROUP BY ALL"""

BLOB_CONTENT_CONFLICTS = """
SELECT data_id, blob_id, count(*) AS downloads, count(DISTINCT feed_bytes) AS contents,
       min(octet_length(feed_bytes))::INT AS min_bytes,
       max(octet_length(feed_bytes))::INT AS max_bytes,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM feed_downloads WHERE feed_bytes IS NOT NULL GROUP BY ALL HAVING contents > 1"""
