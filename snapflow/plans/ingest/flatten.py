"""Flatten nested snapshots into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import (
    LOCAL_ZONE,
    epoch_instant,
    epoch_seconds,
    wall_clock,
)
from snapflow.operators.entities import alert_entities, stop_updates, vehicle_entities
from snapflow.operators.rows import columns_with_comments, deduplicate_by_key
from snapflow.sources.recordings import read_table
from snapflow.sources.views import create_view, sql_text

SNAPSHOT_COMMENTS = {
    "file_path": "The file in which the snapshot landed.",
    "data_id": "The feed that published the snapshot.",
    "version": "The snapshot's time in epoch seconds, which orders a feed's snapshots.",
    "landed_at": "The instant at which the snapshot arrived.",
    "commit_number": "The commit that stored the snapshot. Later ones have greater numbers.",
    "header": "The document's header, as published.",
    "entity": "All that the document lists, as published.",
    "entity_index": "The entity's place in its snapshot, from 0.",
}
POSITION_COMMENTS = {
    "entity_id": "The feed's own id for the listed entity, usually the trip id.",
    "trip_id": "The trip that the vehicle serves. Trip ids recur from day to day.",
    "vehicle_id": "The vehicle, within its agency.",
    "snapshot_ts": "The instant at which the feed published the snapshot.",
    "position_update_ts": "The instant at which the vehicle reported.",
    "snapshot_local": "snapshot_ts on the local wall clock. Ambiguous when clocks go back.",
    "position_update_local": "position_update_ts on the local wall clock.",
    "vehicle_latitude": "Degrees north, as reported.",
    "vehicle_longitude": "Degrees east, as reported.",
}

_ENTITY_KEY = ("data_id", "version", "entity_index")


def flatten_positions(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per vehicle entity, with absolute timestamps and local times in `zone`.

    Does not filter, deduplicate or shuffle rows. Also supports streaming DataFrames.
    """
    snapshot_seconds = epoch_seconds(F.col("header.timestamp"))
    with_timestamps = snapshots.withColumns(
        {
            "snapshot_ts": F.timestamp_seconds(snapshot_seconds),
            "snapshot_local": wall_clock(snapshot_seconds, zone),
        }
    )
    update_local = wall_clock(F.unix_seconds("position_update_ts"), zone)
    vehicles = vehicle_entities(with_timestamps).withColumn(
        "position_update_local", update_local
    )
    passthrough_columns = [
        column for column in vehicles.columns if column not in POSITION_COMMENTS
    ]
    return vehicles.select(
        *passthrough_columns, *columns_with_comments(POSITION_COMMENTS)
    )


def create_positions_view(
    spark: SparkSession, table: str, view: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Create a view equivalent to `flatten_positions` over the vehicle snapshots in `table`.

    The view is defined in SQL, so each read reflects the table's current contents. It is temporary
    only if the source table is temporary.
    """

    def epoch_to_timestamp_sql(expr: str) -> str:
        return rf"timestamp_seconds(if({expr} RLIKE r'\A[0-9]{{1,10}}\z', bigint({expr}), NULL))"

    def to_local_time_sql(expr: str) -> str:
        seconds = f"unix_seconds(from_utc_timestamp({expr}, {sql_text(zone)}))"
        return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"

    passthrough_columns = [
        f"`{name}`" for name in spark.read.table(table).drop("header", "entity").columns
    ]
    query = f"""
        SELECT {", ".join([*passthrough_columns, "entity_index"])},
               listed.id AS entity_id,
               listed.vehicle.trip.tripId AS trip_id,
               listed.vehicle.vehicle.id AS vehicle_id,
               {epoch_to_timestamp_sql("header.timestamp")} AS snapshot_ts,
               {epoch_to_timestamp_sql("listed.vehicle.timestamp")} AS position_update_ts,
               {to_local_time_sql("snapshot_ts")} AS snapshot_local,
               {to_local_time_sql("position_update_ts")} AS position_update_local,
               listed.vehicle.position.latitude AS vehicle_latitude,
               listed.vehicle.position.longitude AS vehicle_longitude
        FROM {table} LATERAL VIEW posexplode(entity) AS entity_index, listed"""
    is_temporary = spark.catalog.getTable(table).isTemporary
    description = "One row per vehicle that a snapshot lists."
    create_view(
        spark,
        view,
        query,
        description,
        SNAPSHOT_COMMENTS | POSITION_COMMENTS,
        is_temporary,
    )
    return spark.read.table(view)


def flatten_trip_stops(snapshots: DataFrame) -> DataFrame:
    """Return one row per trip entity and stop, or one row if it has no stops (e.g. canceled)."""
    trip_columns = ("entity_id", "trip_id", "route_id", "trip_relationship")
    stop_columns = (
        "stop_id",
        "stop_sequence",
        "stop_relationship",
        "arrival_ts",
        "departure_ts",
    )
    stops = stop_updates(
        deduplicate_by_key(snapshots), *trip_columns, *stop_columns, keep_stopless=True
    )
    return stops.select(*_ENTITY_KEY, "stop_index", *trip_columns, *stop_columns)


def explode_alert_targets(snapshots: DataFrame) -> DataFrame:
    """Return one row per alert entity and target with its `scope`, or one row if it has none."""
    has_agency, has_route, has_stop = map(
        F.isnotnull, ("agency_id", "route_id", "stop_id")
    )
    scope = (
        F.when(has_route & has_stop, "route_stop")
        .when(has_stop, "stop")
        .when(has_route, "route")
        .when(has_agency, "agency")
        .otherwise("none")
    )
    return (
        alert_entities(deduplicate_by_key(snapshots), "alert_id", "targets")
        .select("*", F.posexplode_outer("targets").alias("target_index", "target"))
        .select(
            *_ENTITY_KEY,
            "target_index",
            "alert_id",
            F.col("target.agencyId").alias("agency_id"),
            F.col("target.routeId").alias("route_id"),
            F.col("target.stopId").alias("stop_id"),
        )
        .withColumn("scope", scope)
    )


def flatten_alert_texts(snapshots: DataFrame) -> DataFrame:
    """Return one row per alert entity and language, with the first matching header and description.

    Language tags are lowercased, and missing tags default to 'und' (undetermined).
    """

    def normalize_language_tags(translations: Column) -> Column:
        tags = translations.language
        normalized = F.transform(
            tags, lambda tag: F.when(tag != "", F.lower(tag)).otherwise("und")
        )
        return F.coalesce(normalized, F.array())

    def get_first_translation(translations: Column, tags_column: str) -> Column:
        position = F.array_position(tags_column, F.col("language")).cast("int")
        return F.get(translations, position - 1).text

    headers = F.col("headers")
    descriptions = F.col("descriptions")
    return (
        alert_entities(
            deduplicate_by_key(snapshots), "alert_id", "headers", "descriptions"
        )
        .withColumn("header_tags", normalize_language_tags(headers))
        .withColumn("description_tags", normalize_language_tags(descriptions))
        .withColumn(
            "language", F.explode(F.array_union("header_tags", "description_tags"))
        )
        .select(
            *_ENTITY_KEY,
            "language",
            "alert_id",
            get_first_translation(headers, "header_tags").alias("header_text"),
            get_first_translation(descriptions, "description_tags").alias(
                "description_text"
            ),
        )
    )


def flatten_alert_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per alert entity and period, with its `state` as of the snapshot version.

    A missing start or end is unbounded, so an alert without periods produces one active row.
    """
    period = F.col("period")
    start = F.col("start_ts")
    end = F.col("end_ts")
    snapshot_ts = F.timestamp_seconds("version")
    state = (
        F.when(period.start.isNotNull() & start.isNull(), "invalid")
        .when(period.end.isNotNull() & end.isNull(), "invalid")
        .when(end < start, "invalid")
        .when(snapshot_ts < start, "upcoming")
        .when(snapshot_ts >= end, "expired")
        .otherwise("active")
    )
    return (
        alert_entities(deduplicate_by_key(snapshots), "alert_id", "periods")
        .select("*", F.posexplode_outer("periods").alias("period_index", "period"))
        .withColumns(
            {
                "start_ts": epoch_instant(period.start),
                "end_ts": epoch_instant(period.end),
            }
        )
        .select(
            *_ENTITY_KEY, "period_index", "alert_id", start, end, state.alias("state")
        )
    )


def flatten_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a view with one row per vehicle report in the recorded snapshots."""
    snapshots = read_table(spark, data_dir, "vehicle_snapshots")
    snapshots.createOrReplaceTempView("bronze_vehicle_snapshots")
    view = create_positions_view(
        spark, "bronze_vehicle_snapshots", "flat_vehicle_positions"
    )
    return view.drop("landed_at", "entity_index")


def flatten_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip and predicted stop in the recorded snapshots."""
    return flatten_trip_stops(read_table(spark, data_dir, "trip_snapshots"))


def flatten_alert_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recorded alert and affected agency, route or stop."""
    return explode_alert_targets(read_table(spark, data_dir, "alert_snapshots"))


def alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded alert's header and description, paired by language."""
    return flatten_alert_texts(read_table(spark, data_dir, "alert_snapshots"))


def alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded alert's periods and their state at snapshot time."""
    return flatten_alert_periods(read_table(spark, data_dir, "alert_snapshots"))
