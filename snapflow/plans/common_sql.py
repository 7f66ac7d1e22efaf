"""Shared SQL fragments for the DuckDB queries.

The queries favour simplicity over scalability: windows over entire keys, self-joins and recursion.
This makes them an independent check on the time-sliced, pre-aggregated Spark plans.
"""


def epoch(text: str) -> str:
    """Parse a string of 1 to 10 digits as epoch seconds, or null if it does not match."""
    return f"if(regexp_full_match({text}, '[0-9]{{1,10}}'), try_cast({text} AS BIGINT), NULL)"


def instant(seconds: str) -> str:
    """Convert epoch seconds to a timezone-aware timestamp."""
    return f"make_timestamptz(({seconds})::BIGINT * 1000000)"


def local(seconds: str) -> str:
    """Convert epoch seconds to a local (America/Edmonton) timestamp."""
    return f"timezone('America/Edmonton', {instant(seconds)})"


def json_object(text: str) -> str:
    """Parse a string as JSON, or null if it is not a single JSON object."""
    return f"if(json_type(try_cast({text} AS JSON)) = 'OBJECT', try_cast({text} AS JSON), NULL)"


def json_number(document: str, path: str) -> str:
    """Extract the number at a JSON path, or null if it is missing or not numeric."""
    return f"""(CASE WHEN json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '{path}') AS DOUBLE) END)"""


def entity_count(document: str) -> str:
    """Count the entities in a JSON document."""
    return f"coalesce(json_array_length({document}, '$.entity'), 0)::BIGINT"


def detail_count(document: str) -> str:
    """Count a document's vehicle positions, sequenced stops or alert targets, by `feed_kind`."""

    def count_numeric(path: str) -> str:
        is_number = "t IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        return f"len([t FOR t IN json_type({document}, '$.entity[*].{path}') IF {is_number}])"

    return f"""CASE feed_kind
        WHEN 'vehicle_positions' THEN {count_numeric("vehicle.position.latitude")}
        WHEN 'trip_updates' THEN {count_numeric("tripUpdate.stopTimeUpdate[*].stopSequence")}
        ELSE len(json_type({document}, '$.entity[*].alert.informedEntity[*]')) END"""


def distance(left: str, right: str) -> str:
    """Compute the great-circle distance in metres between the positions of two rows."""
    return f"""2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({right}.vehicle_latitude - {left}.vehicle_latitude) / 2), 2)
        + cos(radians({left}.vehicle_latitude)) * cos(radians({right}.vehicle_latitude))
        * pow(sin(radians({right}.vehicle_longitude - {left}.vehicle_longitude) / 2), 2))))"""


def distinct_snapshots(table: str) -> str:
    """Deduplicate a snapshot table by feed and version."""
    return f"(SELECT DISTINCT ON (data_id, version) * FROM {table})"


def vehicles(snapshots: str = distinct_snapshots("vehicle_snapshots")) -> str:
    """Flatten snapshots to one row per vehicle entity."""
    return f"""(
    SELECT s.* EXCLUDE (entity), (i - 1)::INT AS entity_index, e.id AS entity_id,
           e.vehicle.trip.tripId AS trip_id, e.vehicle.vehicle.id AS vehicle_id,
           {epoch("e.vehicle.timestamp")} AS report_time,
           {instant("report_time")} AS position_update_ts,
           e.vehicle.position.latitude AS vehicle_latitude,
           e.vehicle.position.longitude AS vehicle_longitude
    FROM (SELECT *, unnest(entity) AS e, generate_subscripts(entity, 1) AS i FROM {snapshots}) s)"""


def trips(snapshots: str = distinct_snapshots("trip_snapshots")) -> str:
    """Flatten snapshots to one row per trip entity."""
    return f"""(
    SELECT data_id, version, {local("version")}::DATE AS service_day, (i - 1)::INT AS entity_index,
           e.id AS entity_id, e.tripUpdate.trip.tripId AS trip_id,
           e.tripUpdate.trip.routeId AS route_id,
           e.tripUpdate.trip.scheduleRelationship AS trip_relationship,
           e.tripUpdate.stopTimeUpdate AS stops
    FROM (SELECT data_id, version, unnest(entity) AS e, generate_subscripts(entity, 1) AS i
          FROM {snapshots}))"""


def stops(snapshots: str = distinct_snapshots("trip_snapshots")) -> str:
    """Flatten snapshots to one row per trip and stop time update."""
    return f"""(
    SELECT * EXCLUDE (s, j), (j - 1)::INT AS stop_index, s.stopId AS stop_id,
           s.stopSequence AS stop_sequence, s.scheduleRelationship AS stop_relationship,
           {epoch("s.arrival.time")} AS arrival, {epoch("s.departure.time")} AS departure
    FROM (SELECT * EXCLUDE (stops), unnest(stops) AS s, generate_subscripts(stops, 1) AS j
          FROM {trips(snapshots)}))"""


ALERTS = f"""(
    SELECT data_id, version, landed_at, (i - 1)::INT AS entity_index, e.id AS alert_id,
           coalesce(e.alert.activePeriod, []) AS periods,
           coalesce(e.alert.informedEntity, []) AS targets,
           coalesce(e.alert.headerText.translation, []) AS headers,
           coalesce(e.alert.descriptionText.translation, []) AS descriptions
    FROM (SELECT data_id, version, landed_at, unnest(entity) AS e,
                 generate_subscripts(entity, 1) AS i
          FROM {distinct_snapshots("alert_snapshots")}))"""

IS_VALID_POSITION = """(vehicle_latitude BETWEEN -90 AND 90 AND vehicle_longitude BETWEEN -180 AND 180
    AND (vehicle_latitude != 0 OR vehicle_longitude != 0))"""

FEED_KINDS = "('vehicle_positions', 'trip_updates', 'service_alerts')"

POLLS = f"""
polls AS (
    SELECT *, CASE
        WHEN meta_status IS NULL OR meta_status >= 400 THEN 'meta_fetch_failed'
        WHEN json_type(meta, '$.blobId') IS DISTINCT FROM 'VARCHAR' OR blob_id = ''
            THEN 'missing_blob_id'
        WHEN feed_status IS NULL OR feed_status >= 400 THEN 'feed_fetch_failed'
        WHEN document IS NULL THEN 'bad_json'
        WHEN header_time IS NULL THEN 'missing_header_ts'
        WHEN version IS NULL THEN 'bad_header_ts' END AS reason
    FROM (SELECT *, {json_object("meta_body")} AS meta, {json_object("feed_body")} AS document,
                 json_extract_string(meta, '$.blobId') AS blob_id,
                 json_extract_string(document, '$.header.timestamp') AS header_time,
                 {epoch("header_time")} AS version, {instant("version")} AS update_ts
          FROM (SELECT DISTINCT ON (poll_id) * FROM feed_polls))),
good_polls AS (SELECT * FROM polls WHERE reason IS NULL)"""

LOADED_FILES = rf"""
loaded_files AS (
    SELECT * FROM (
        SELECT file_path, string_split(file_path, '/')[-2] AS data_id,
               try_cast(regexp_extract(file_path, '([0-9]+)\.json$', 1) AS BIGINT) AS version,
               {json_object("file_text")} AS document
        FROM snapshot_files WHERE regexp_matches(file_path, '/[^/]*/[0-9]{{1,10}}\.json$'))
    JOIN feeds USING (data_id) WHERE document IS NOT NULL AND feed_kind IN {FEED_KINDS})"""


def json_vehicles(documents: str) -> str:
    """Flatten a table's JSON `document` column to one row per vehicle."""
    return f"""(
    SELECT * EXCLUDE (e, i), (i - 1)::INT AS entity_index,
           json_extract_string(e, '$.id') AS entity_id,
           json_extract_string(e, '$.vehicle.trip.tripId') AS trip_id,
           json_extract_string(e, '$.vehicle.vehicle.id') AS vehicle_id,
           {epoch("json_extract_string(e, '$.vehicle.timestamp')")} AS report_time,
           {instant("report_time")} AS position_update_ts,
           {json_number("e", "$.vehicle.position.latitude")} AS vehicle_latitude,
           {json_number("e", "$.vehicle.position.longitude")} AS vehicle_longitude
    FROM (SELECT * EXCLUDE (listed), unnest(listed) AS e, generate_subscripts(listed, 1) AS i
          FROM (SELECT * EXCLUDE (document), json_extract(document, '$.entity[*]') AS listed,
                       {epoch("json_extract_string(document, '$.header.timestamp')")} AS published
                FROM {documents})))"""


FIXES = f"""
fixes AS (
    SELECT *, row_number() OVER (PARTITION BY data_id, vehicle_id ORDER BY report_time) AS n
    FROM (SELECT DISTINCT ON (data_id, vehicle_id, report_time)
                 data_id, vehicle_id, trip_id, report_time, vehicle_latitude, vehicle_longitude
          FROM {vehicles()}
          WHERE vehicle_id IS NOT NULL AND report_time IS NOT NULL AND {IS_VALID_POSITION}
          ORDER BY version, entity_index)),
steps AS (
    SELECT b.*, a AS earlier, b.report_time - a.report_time AS elapsed_s,
           {distance("a", "b")} AS distance_m
    FROM fixes b LEFT JOIN fixes a
      ON a.data_id = b.data_id AND a.vehicle_id = b.vehicle_id AND a.n = b.n - 1)"""

CALLS = f"""
listings AS (
    SELECT * FROM {stops()}
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND arrival IS NOT NULL),
calls AS (
    SELECT * FROM (SELECT DISTINCT ON (data_id, trip_id, stop_sequence, service_day) * FROM listings
                   ORDER BY version DESC, entity_index DESC, stop_index DESC)
    WHERE abs(arrival - version) <= 120)"""

LEGS = f"""{CALLS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY data_id, service_day, trip_id
                                 ORDER BY stop_sequence) AS n
    FROM calls),
legs AS (
    SELECT data_id, service_day, trip_id, a.stop_sequence, a.stop_id AS from_stop_id,
           b.stop_id AS to_stop_id, a.arrival AS departs, b.arrival - a.arrival AS duration
    FROM numbered a JOIN numbered b USING (data_id, service_day, trip_id)
    WHERE b.n = a.n + 1 AND a.stop_id IS NOT NULL AND b.stop_id IS NOT NULL
      AND b.arrival - a.arrival BETWEEN 1 AND 3600)"""


def history(
    entities: str,
    versions: str,
    keys: list[str],
    tracked_columns: list[str],
    projection: str = "",
) -> str:
    """Build the SCD Type 2 history of rows that are unique by feed, version and keys.

    Uses gaps and islands: within a run of identical rows, the feed's version index and the row
    number increase together, so their difference identifies the run. `projection` selects from the
    run's last row and defaults to the keys and tracked columns.
    """
    partition_by = ", ".join(["data_id", *keys, *tracked_columns])
    projection = projection or ", ".join([*keys, *tracked_columns])
    return f"""(
    WITH numbered_versions AS (
        SELECT *, row_number() OVER feed AS n, lead(version) OVER feed AS next_version
        FROM (SELECT DISTINCT data_id, version FROM {versions})
        WINDOW feed AS (PARTITION BY data_id ORDER BY version)),
    runs AS (
        SELECT *, n - row_number() OVER (PARTITION BY {partition_by} ORDER BY n) AS run
        FROM {entities} JOIN numbered_versions USING (data_id, version))
    SELECT data_id, {projection}, {instant("min(version) OVER whole_run")} AS __START_AT,
           {instant("next_version")} AS __END_AT
    FROM runs WINDOW whole_run AS (PARTITION BY {partition_by}, run)
    QUALIFY version = max(version) OVER whole_run)"""


VEHICLE_ATTRIBUTES = [
    "entity_id",
    "position_update_ts",
    "vehicle_latitude",
    "vehicle_longitude",
]
VEHICLE_VALUES = "entity_id, trip_id, vehicle_id, position_update_ts, vehicle_latitude, vehicle_longitude"


def kept(entities: str) -> str:
    """Deduplicate vehicles by snapshot, trip and vehicle id, keeping the latest report."""
    return f"""(
    SELECT DISTINCT ON (data_id, version, trip_id, vehicle_id) * FROM {entities}
    ORDER BY report_time DESC NULLS LAST, entity_id DESC NULLS LAST, entity_index DESC)"""


def vehicle_history(
    entities: str, versions: str, tracked_columns: list[str] = VEHICLE_ATTRIBUTES
) -> str:
    """Build the SCD Type 2 vehicle history from flattened vehicle entities."""
    return history(
        kept(entities),
        versions,
        ["trip_id", "vehicle_id"],
        tracked_columns,
        VEHICLE_VALUES,
    )


IN_ORDER_SNAPSHOTS = f"""
in_order AS (
    SELECT * FROM {distinct_snapshots("vehicle_snapshots")} s WHERE NOT EXISTS (
        FROM vehicle_snapshots o
        WHERE o.data_id = s.data_id AND o.version > s.version AND o.landed_at < s.landed_at))"""
