"""DuckDB SQL equivalents of the flattened snapshot views."""

from snapflow.plans.common_sql import (
    ALERTS,
    epoch,
    instant,
    local,
    stops,
    trips,
    vehicles,
)

FLATTEN_VEHICLE_POSITIONS = f"""
SELECT data_id, version, entity_id, trip_id, vehicle_id,
       {instant(epoch("header.timestamp"))} AS snapshot_ts, position_update_ts,
       {local(epoch("header.timestamp"))} AS snapshot_local,
       {local("report_time")} AS position_update_local, vehicle_latitude, vehicle_longitude
FROM {vehicles("vehicle_snapshots")}"""

FLATTEN_TRIP_UPDATES = f"""
SELECT data_id, version, entity_index, stop_index, t.entity_id, t.trip_id, t.route_id,
       t.trip_relationship, stop_id, stop_sequence, stop_relationship,
       {instant("arrival")} AS arrival_ts, {instant("departure")} AS departure_ts
FROM {trips()} t LEFT JOIN {stops()} USING (data_id, version, entity_index)"""

FLATTEN_ALERT_TARGETS = f"""
WITH listed AS (
    SELECT *, unnest(CASE WHEN len(targets) = 0 THEN [NULL] ELSE range(len(targets)) END) AS j
    FROM {ALERTS})
SELECT data_id, version, entity_index, j::INT AS target_index, alert_id,
       targets[j + 1].agencyId AS agency_id, targets[j + 1].routeId AS route_id,
       targets[j + 1].stopId AS stop_id,
       CASE WHEN route_id IS NOT NULL AND stop_id IS NOT NULL THEN 'route_stop'
            WHEN stop_id IS NOT NULL THEN 'stop' WHEN route_id IS NOT NULL THEN 'route'
            WHEN agency_id IS NOT NULL THEN 'agency' ELSE 'none' END AS scope
FROM listed"""

ALERT_TEXTS = f"""
WITH translations AS (
    SELECT data_id, version, entity_index, alert_id, len(headers) AS header_count,
           unnest(headers || descriptions) AS t,
           generate_subscripts(headers || descriptions, 1) AS j
    FROM {ALERTS})
SELECT data_id, version, entity_index, coalesce(nullif(lower(t.language), ''), 'und') AS language,
       alert_id, first(t.text ORDER BY j) FILTER (j <= header_count) AS header_text,
       first(t.text ORDER BY j) FILTER (j > header_count) AS description_text
FROM translations GROUP BY ALL"""

ALERT_PERIODS = f"""
WITH listed AS (
    SELECT *, unnest(CASE WHEN len(periods) = 0 THEN [NULL] ELSE range(len(periods)) END) AS j
    FROM {ALERTS}),
bounds AS (
    SELECT *, periods[j + 1]['start'] AS start_text, periods[j + 1]['end'] AS end_text,
           {epoch("start_text")} AS starts, {epoch("end_text")} AS ends
    FROM listed)
SELECT data_id, version, entity_index, j::INT AS period_index, alert_id,
       {instant("starts")} AS start_ts, {instant("ends")} AS end_ts,
       CASE WHEN (start_text IS NULL) != (starts IS NULL) OR (end_text IS NULL) != (ends IS NULL)
              OR ends < starts THEN 'invalid'
            WHEN version < starts THEN 'upcoming' WHEN version >= ends THEN 'expired'
            ELSE 'active' END AS state
FROM bounds"""
