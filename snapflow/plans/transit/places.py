"""Infer stop locations, layover sites and vehicle bunches, which the feeds do not publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.geo import grid_cell, is_valid_position
from snapflow.functions.proximity import proximity_groups
from snapflow.functions.times import LOCAL_ZONE
from snapflow.operators.entities import POSITION, vehicle_entities
from snapflow.operators.graphs import connected_components
from snapflow.operators.quantiles import lower_medians
from snapflow.operators.rows import SNAPSHOT_KEY, deduplicate_by_key, keep_last
from snapflow.operators.time_joins import band_join
from snapflow.plans.transit.arrivals import (
    CALL_FIELDS,
    extract_arrival_predictions,
    get_observed_calls,
)
from snapflow.plans.transit.movements import (
    PREVIOUS_POSITION,
    get_positioned_vehicles,
    vehicle_steps,
)
from snapflow.session import materialize
from snapflow.sources.recordings import read_table, read_trips
from snapflow.sources.registry import with_agency

# Bin width in degrees (about one metre) used to compute exact coordinate medians.
_COORDINATE_BIN = 2**-17
# Stride for row-major cell IDs, large enough that adjacency never wraps across rows.
_ROW_LENGTH = 2**32


def extract_trip_reports(snapshots: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the distinct report times and valid positions for each agency and trip."""
    fields = ["trip_id", "report_time", *POSITION]
    reports = vehicle_entities(with_agency(snapshots, feeds), *fields).dropna(
        subset=fields
    )
    return (
        reports.where(is_valid_position(POSITION))
        .select("agency_id", *fields)
        .distinct()
    )


def locate_stops(
    trip_snapshots: DataFrame,
    vehicle_snapshots: DataFrame,
    feeds: DataFrame,
    dwell_s: int = 20,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Estimate stop locations as the median position reported up to `dwell_s` after arrival."""
    calls = get_observed_calls(extract_arrival_predictions(trip_snapshots, zone)).where(
        "stop_id IS NOT NULL"
    )
    matches = band_join(
        with_agency(calls, feeds),
        extract_trip_reports(vehicle_snapshots, feeds),
        ["trip_id", "agency_id"],
        "arrival",
        "report_time",
        band=(0, dwell_s),
    )
    return compute_median_positions(
        matches, ["agency_id", "stop_id"], count_as="matches"
    )


def compute_median_positions(
    reports: DataFrame, keys: list[str], count_as: str
) -> DataFrame:
    """Return the report count and independent `latitude` and `longitude` medians per key."""
    coordinates = dict(zip(("latitude", "longitude"), map(F.col, POSITION)))
    return lower_medians(
        reports, keys, coordinates, _COORDINATE_BIN, counts={count_as: F.lit(True)}
    )


def find_layover_sites(
    snapshots: DataFrame,
    cells_per_degree: int = 8_192,
    min_fixes: int = 3,
) -> DataFrame:
    """Cluster adjacent grid cells where vehicles are often stationary into layover sites.

    Each site is identified by its minimum cell and located at the centroid of its stationary fixes.
    """
    cells = (
        vehicle_steps(snapshots)
        .where(F.struct(*PREVIOUS_POSITION) == F.struct(*POSITION))
        .groupBy("data_id", *grid_cell(POSITION, cells_per_degree))
        .agg(
            F.count("*").alias("fixes"),
            F.sum("vehicle_latitude").alias("latitudes"),
            F.sum("vehicle_longitude").alias("longitudes"),
        )
        .withColumn("node", F.col("cell_y") * _ROW_LENGTH + F.col("cell_x"))
    )
    dense_cells = materialize(cells.where(F.col("fixes") >= min_fixes), "dense-cells")
    node = F.col("node")
    forward_offsets = (0, 1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)
    neighbour = F.explode(F.array(*(node + offset for offset in forward_offsets)))
    edges = dense_cells.select(
        "data_id", node.alias("source"), neighbour.alias("target")
    ).join(dense_cells.select("data_id", node.alias("target")), ["data_id", "target"])
    components = connected_components(materialize(edges, "cell-links"), ["data_id"])
    return (
        dense_cells.join(components, ["data_id", "node"])
        .groupBy("data_id", "component")
        .agg(
            F.min_by("cell_y", node).alias("cell_y"),
            F.min_by("cell_x", node).alias("cell_x"),
            F.count("*").alias("cells"),
            F.sum("fixes").alias("fixes"),
            (F.sum("latitudes") / F.sum("fixes")).alias("latitude"),
            (F.sum("longitudes") / F.sum("fixes")).alias("longitude"),
        )
        .drop("component")
    )


def find_vehicle_bunches(
    snapshots: DataFrame, max_distance_m: float = 150
) -> DataFrame:
    """Find single-linkage clusters of two or more nearby vehicles in each snapshot.

    Each collected list is bounded by the size of its source snapshot row.
    """
    positioned_vehicles = get_positioned_vehicles(deduplicate_by_key(snapshots))
    fleet = F.col("fleet")
    cluster_ids = proximity_groups(
        fleet.vehicle_latitude, fleet.vehicle_longitude, max_distance_m
    )
    return (
        keep_last(positioned_vehicles, [*SNAPSHOT_KEY, "vehicle_id"], "entity_index")
        .groupBy(SNAPSHOT_KEY)
        .agg(F.collect_list(F.struct("vehicle_id", *POSITION)).alias("fleet"))
        .withColumns({"bunch": cluster_ids, "vehicle_id": fleet.vehicle_id})
        .select(*SNAPSHOT_KEY, F.inline(F.arrays_zip("bunch", "vehicle_id")))
        .groupBy(*SNAPSHOT_KEY, "bunch")
        .agg(
            F.min("vehicle_id").alias("first_vehicle_id"),
            F.count("*").alias("vehicles"),
            F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids"),
        )
        .where("vehicles > 1")
        .select("data_id", "version", "first_vehicle_id", "vehicles", "vehicle_ids")
    )


def stop_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stop coordinates from vehicle positions at arrival."""
    return locate_stops(
        read_trips(spark, data_dir, *CALL_FIELDS),
        read_table(spark, data_dir, "vehicle_snapshots"),
        read_table(spark, data_dir, "feeds"),
    )


def layover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals and other layover sites by clustering stationary vehicle positions."""
    return find_layover_sites(read_table(spark, data_dir, "vehicle_snapshots"))


def vehicle_bunches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles linked by distances of at most 150 metres in each snapshot."""
    return find_vehicle_bunches(read_table(spark, data_dir, "vehicle_snapshots"))
