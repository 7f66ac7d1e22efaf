"""Fleet reports: active vehicle counts and their trip and route assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length
from snapflow.functions.times import (
    HOUR,
    LOCAL_ZONE,
    local_seconds,
    time_slice,
    wall_clock,
)
from snapflow.operators.entities import trip_entities, vehicle_entities
from snapflow.operators.ordered import with_previous
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    deduplicate_by_key,
    keep_first,
    keep_last,
)
from snapflow.operators.time_joins import as_of_join
from snapflow.sources.recordings import read_table, read_trips
from snapflow.sources.registry import with_agency


def summarize_fleet_snapshots(snapshots: DataFrame) -> DataFrame:
    """Summarize each snapshot as an `entities` count and distinct `vehicle_ids` and `trip_ids`."""
    summary_cols = {
        "entities": list_length("entity.vehicle.vehicle.id"),
        "vehicle_ids": F.array_compact(F.array_distinct("entity.vehicle.vehicle.id")),
        "trip_ids": F.array_compact(F.array_distinct("entity.vehicle.trip.tripId")),
    }
    return snapshots.withColumns(summary_cols).drop("header", "entity")


def summarize_hourly_fleet(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count distinct vehicles and trips per feed and local hour.

    The UTC offset disambiguates the repeated hour when DST ends. Versions, vehicles and trips are
    deduplicated together in a single shuffle with partial aggregation.
    """
    version, kind = F.col("version"), F.col("kind")
    local_time_s = local_seconds(version, zone)
    hour_cols = {
        "local_hour": wall_clock(time_slice(local_time_s, HOUR) * HOUR, "UTC"),
        "utc_offset_minutes": ((local_time_s - version) / 60).cast("int"),
    }
    ids_by_kind = {
        "snapshots": F.array(version.cast("string")),
        "vehicles": F.col("vehicle_ids"),
        "trips": F.col("trip_ids"),
    }
    ids_map = F.map_from_arrays(
        F.lit(list(ids_by_kind)), F.array(*ids_by_kind.values())
    )
    fleet_size = F.when(kind == "snapshots", list_length("vehicle_ids")).alias(
        "fleet_size"
    )
    return (
        summarize_fleet_snapshots(snapshots)
        .withColumns(hour_cols)
        .select("*", F.explode(ids_map).alias("kind", "ids"))
        .select("data_id", *hour_cols, kind, F.explode("ids"), fleet_size)
        .distinct()
        .groupBy("data_id", *hour_cols)
        .agg(
            *(F.count_if(kind == name).alias(name) for name in ids_by_kind),
            F.max("fleet_size").alias("peak_vehicles"),
        )
    )


def find_vehicle_swaps(snapshots: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Find vehicle changes between consecutive records of a trip at most `max_gap_s` apart.

    If a trip has multiple vehicles in one snapshot, the lowest vehicle ID is used.
    """
    id_cols = ["trip_id", "vehicle_id"]
    vehicles = vehicle_entities(snapshots, *id_cols).dropna(subset=id_cols)
    assignments = keep_first(vehicles, [*SNAPSHOT_KEY, "trip_id"], "vehicle_id")
    return (
        with_previous(
            assignments, ["trip_id", "data_id"], "version", max_gap_s, ["vehicle_id"]
        )
        .where("previous.vehicle_id != vehicle_id")
        .select(
            "data_id",
            "trip_id",
            "version",
            F.col("previous.version").alias("previous_version"),
            F.col("previous.vehicle_id").alias("from_vehicle_id"),
            F.col("vehicle_id").alias("to_vehicle_id"),
        )
    )


def add_routes(
    vehicle_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    feeds: DataFrame,
    max_age_s: int = 300,
) -> DataFrame:
    """Add route and next stop to each vehicle record via an as-of join to its agency's trip feed."""
    join_keys = ["trip_id", "agency_id"]
    vehicles = vehicle_entities(
        with_agency(deduplicate_by_key(vehicle_snapshots), feeds, "left"),
        "trip_id",
        "vehicle_id",
    )
    trips = trip_entities(
        with_agency(trip_snapshots, feeds), "trip_id", "route_id", "stops"
    )
    trips = trips.withColumn("next_stop_id", F.get("stops", 0).stopId)
    updates = keep_last(
        trips, ["version", *join_keys], "entity_index", "data_id"
    ).select("version", *join_keys, "route_id", "next_stop_id")
    return as_of_join(vehicles, updates, join_keys, "version", max_age_s).select(
        "data_id",
        "version",
        "entity_index",
        "trip_id",
        "vehicle_id",
        F.col("latest.version").alias("trip_version"),
        "latest.route_id",
        "latest.next_stop_id",
    )


def fleet_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active vehicles and trips per local hour, accounting for DST transitions."""
    return summarize_hourly_fleet(read_table(spark, data_dir, "vehicle_snapshots"))


def trip_vehicle_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that were reassigned to another vehicle while in progress."""
    return find_vehicle_swaps(read_table(spark, data_dir, "vehicle_snapshots"))


def positions_with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich vehicle records, which have no route, with point-in-time data from the trip feed."""
    return add_routes(
        read_table(spark, data_dir, "vehicle_snapshots"),
        read_trips(spark, data_dir, "stopId"),
        read_table(spark, data_dir, "feeds"),
    )
