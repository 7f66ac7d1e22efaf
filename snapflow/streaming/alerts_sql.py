"""DuckDB reference query for the final `notices` table."""

from snapflow.plans.common_sql import ALERTS

STREAM_ALERT_NOTICES = f"""
SELECT DISTINCT ON (data_id, alert_id, headline) data_id, alert_id, headline,
       CASE WHEN n = 1 THEN 'new' ELSE 'reworded' END AS notice, version, landed_at
FROM (SELECT *, headers[1].text AS headline,
             row_number() OVER (PARTITION BY data_id, alert_id
                                ORDER BY landed_at, version, entity_index) AS n
      FROM {ALERTS} WHERE alert_id IS NOT NULL)
ORDER BY n"""
