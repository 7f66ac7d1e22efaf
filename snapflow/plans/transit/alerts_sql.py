"""DuckDB SQL for the service alert reports."""

from snapflow.plans.common_sql import ALERTS, epoch, instant, trips

_STARTS = epoch("p['start']")
_ENDS = epoch("p['end']")

ALERTED_TRIPS = f"""
WITH paired AS (
    SELECT t.*, a.data_id AS alert_feed, a.version AS alert_version,
           [s.stopId FOR s IN t.stops] AS stop_ids
    FROM (FROM {trips()} JOIN feeds USING (data_id) WHERE trip_id IS NOT NULL) t
    ASOF JOIN (SELECT DISTINCT agency_id, data_id, version
               FROM alert_snapshots JOIN feeds USING (data_id)) a
      ON a.agency_id = t.agency_id AND t.version >= a.version
    WHERE t.version - a.version <= 600),
targeted AS (SELECT *, unnest(targets) AS target FROM {ALERTS} WHERE alert_id IS NOT NULL),
timed AS (
    SELECT data_id, version, alert_id, target,
           unnest(CASE WHEN len(periods) = 0 THEN [NULL] ELSE periods END) AS p
    FROM targeted)
SELECT agency_id, alert_id, trip_id, service_day, count(DISTINCT t.version) AS snapshots,
       min(t.version) AS first_version, max(t.version) AS last_version
FROM paired t JOIN timed a ON a.data_id = alert_feed AND a.version = alert_version
WHERE (p['start'] IS NULL OR {_STARTS} <= t.version) AND (p['end'] IS NULL OR t.version < {_ENDS})
  AND (target.routeId IS NULL OR target.routeId = route_id)
  AND (target.stopId IS NULL OR list_contains(stop_ids, target.stopId))
GROUP BY ALL"""

ROUTE_DISRUPTION_SPANS = f"""
WITH last_listed AS (
    SELECT DISTINCT ON (data_id, alert_id) *,
           min(version) OVER (PARTITION BY data_id, alert_id) AS first_version
    FROM {ALERTS} WHERE alert_id IS NOT NULL ORDER BY version DESC, entity_index DESC),
covered AS (
    SELECT data_id, alert_id, route_id,
           CASE WHEN p['start'] IS NULL THEN first_version ELSE {_STARTS} END AS starts,
           CASE WHEN p['end'] IS NULL THEN version ELSE {_ENDS} END AS ends
    FROM (SELECT *, unnest(CASE WHEN len(periods) = 0 THEN [NULL] ELSE periods END) AS p
          FROM (SELECT *, unnest([t.routeId FOR t IN targets]) AS route_id FROM last_listed))
    WHERE route_id IS NOT NULL AND starts < ends),
openings AS (
    SELECT DISTINCT data_id, route_id, starts FROM covered c WHERE NOT EXISTS (
        FROM covered o WHERE o.data_id = c.data_id AND o.route_id = c.route_id
                         AND o.starts < c.starts AND o.ends >= c.starts))
SELECT c.data_id, c.route_id, {instant("o.starts")} AS start_ts, {instant("max(ends)")} AS end_ts,
       count(DISTINCT alert_id) AS alerts
FROM covered c ASOF JOIN openings o
  ON o.data_id = c.data_id AND o.route_id = c.route_id AND c.starts >= o.starts
GROUP BY c.data_id, c.route_id, o.starts"""
