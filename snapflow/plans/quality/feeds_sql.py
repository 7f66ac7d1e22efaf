"""DuckDB SQL for the feed quality reports."""

from snapflow.plans.common_sql import IS_VALID_POSITION, instant, local, trips, vehicles

FEED_REGISTRY_AUDIT = """
SELECT data_id, agency_id, feed_kind,
       CASE WHEN agency_id IS NULL THEN 'unregistered' WHEN count(blob_id) = 0 THEN 'silent'
            ELSE 'present' END AS status,
       count(DISTINCT blob_id) AS publications, max(update_ts) AS last_update_ts,
       ((SELECT max(epoch_us(update_ts)) FROM bronze_envelopes) - max(epoch_us(update_ts)))
           // 1000000 AS behind_s
FROM feeds FULL JOIN bronze_envelopes USING (data_id) GROUP BY data_id, agency_id, feed_kind"""

SNAPSHOT_DELIVERY_DAILY = f"""
WITH versions AS (
    SELECT *, timezone('UTC', {instant("version")})::DATE AS utc_day, count(*) AS copies FROM (
        SELECT 'vehicle_positions' AS feed_kind, data_id, version, landed_at, len(entity) AS size
        FROM vehicle_snapshots
        UNION ALL
        SELECT 'trip_updates', data_id, version, landed_at, len(entity) FROM trip_snapshots
        UNION ALL
        SELECT 'service_alerts', data_id, version, landed_at, len(entity) FROM alert_snapshots)
    GROUP BY ALL),
judged AS (
    SELECT *,
           min(landed_at) OVER (PARTITION BY feed_kind, data_id ORDER BY version DESC) < landed_at
               AS is_late,
           version - lag(version) OVER (PARTITION BY feed_kind, data_id, utc_day ORDER BY version)
               AS gap
    FROM versions)
SELECT feed_kind, data_id, utc_day, sum(copies)::BIGINT AS deliveries, count(*) AS snapshots,
       count(*) FILTER (coalesce(size, 0) = 0) AS empty_snapshots,
       count(*) FILTER (is_late) AS late_snapshots,
       list_sort(list(gap))[(count(gap) + 1) // 2] AS median_gap_s, max(gap) AS max_gap_s
FROM judged GROUP BY ALL"""

VEHICLE_FIELD_QUALITY = f"""
SELECT data_id, {local("version")}::DATE AS service_day, count(*) AS entities,
       count(*) - count(trip_id) AS no_trip, count(*) - count(vehicle_id) AS no_vehicle,
       count(*) FILTER (entity_id != trip_id) AS id_differs,
       count(*) - count(report_time) AS bad_time,
       count(*) FILTER (report_time > version + 60) AS future_time,
       count(*) - count(vehicle_latitude + vehicle_longitude) AS no_position,
       count(vehicle_latitude + vehicle_longitude) FILTER (NOT {IS_VALID_POSITION}) AS bad_position
FROM {vehicles()} GROUP BY ALL"""

STALE_VEHICLE_REPORTS = f"""
SELECT data_id, vehicle_id, position_update_ts, count(DISTINCT version) AS stale_snapshots,
       min(version) AS first_stale_version, max(version) - min(report_time) AS max_age_s
FROM {vehicles()} WHERE vehicle_id IS NOT NULL AND version > report_time + 90 GROUP BY ALL"""

TRIP_COVERAGE_ACROSS_FEEDS = f"""
WITH located AS (
    SELECT DISTINCT agency_id, {local("version")}::DATE AS service_day, trip_id, 1 AS v
    FROM {vehicles()} JOIN feeds USING (data_id) WHERE trip_id IS NOT NULL),
predicted AS (
    SELECT DISTINCT agency_id, service_day, trip_id, 1 AS t
    FROM {trips()} JOIN feeds USING (data_id) WHERE trip_id IS NOT NULL)
SELECT agency_id, service_day, count(v + t) AS in_both, count(*) - count(t) AS positions_only,
       count(*) - count(v) AS updates_only, count(v + t) / nullif(count(t), 0) AS tracked_share
FROM located FULL JOIN predicted USING (agency_id, service_day, trip_id) GROUP BY ALL"""
