"""DuckDB SQL for the trip, stop prediction and alert histories."""

from snapflow.plans.common_sql import ALERTS, history, instant, stops, trips

_STOP_PREDICTION_KEYS = ["trip_id", "stop_sequence", "stop_id"]
_PREDICTION_COLUMNS = ["route_id", "stop_relationship", "arrival_ts", "departure_ts"]
_PROGRESS_COLUMNS = ["route_id", "trip_relationship", "next_stop_id", "stops_ahead"]
_ALERT_CONTENT_COLUMNS = ["periods", "targets", "headers", "descriptions"]

STOP_PREDICTION_HISTORY = f"""
WITH kept AS (
    SELECT DISTINCT ON (data_id, version, trip_id, stop_sequence, stop_id) *,
           {instant("arrival")} AS arrival_ts, {instant("departure")} AS departure_ts
    FROM {stops()} ORDER BY entity_index DESC, stop_index DESC)
FROM {history("kept", "trip_snapshots", _STOP_PREDICTION_KEYS, _PREDICTION_COLUMNS)}"""

TRIP_PROGRESS_HISTORY = f"""
WITH kept AS (
    SELECT DISTINCT ON (data_id, version, trip_id) *,
           stops[1].stopId AS next_stop_id, coalesce(len(stops), 0) AS stops_ahead
    FROM {trips()} ORDER BY entity_index DESC)
FROM {history("kept", "trip_snapshots", ["trip_id"], _PROGRESS_COLUMNS)}"""

ALERT_HISTORY = f"""
WITH kept AS (
    SELECT DISTINCT ON (data_id, version, alert_id) * FROM {ALERTS} ORDER BY entity_index DESC)
SELECT data_id, alert_id,
       row_number() OVER (PARTITION BY data_id, alert_id ORDER BY __START_AT) AS revision,
       headers[1].text AS header_text, len(periods) AS period_count, len(targets) AS target_count,
       __START_AT, __END_AT
FROM {history("kept", "alert_snapshots", ["alert_id"], _ALERT_CONTENT_COLUMNS)}"""
