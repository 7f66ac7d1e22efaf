"""Vehicle movement reports: speeds, trip runs, standstills and simplified tracks.

A *fix* is a position report with a vehicle ID, a valid timestamp and valid coordinates. Feeds
repeat a report until the next one arrives, so reports are deduplicated to their first occurrence.
A *step* connects two consecutive fixes of a vehicle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.geo import distance_m, grid_cell, is_valid_position
from snapflow.functions.thinning import simplify_track
from snapflow.functions.times import LOCAL_ZONE, local_hour
from snapflow.operators.entities import POSITION, vehicle_entities
from snapflow.operators.ordered import (
    RunningAggregate,
    label_runs,
    summarize_runs,
    with_previous,
)
from snapflow.operators.rows import keep_first
from snapflow.sources.recordings import read_table

VEHICLE_KEY = ("vehicle_id", "data_id")
PREVIOUS_POSITION = ("previous.vehicle_latitude", "previous.vehicle_longitude")

# Movement cannot be inferred between fixes separated by a longer gap.
MAX_STEP_S = 300
# A longer reporting gap ends a vehicle's run on a trip.
MAX_RUN_GAP_S = 600
# Steps above this speed are treated as GPS jumps rather than real movement.
MAX_SPEED_MPS = 40


def get_positioned_vehicles(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return vehicle records with an ID and a valid position, including any extra `fields`."""
    vehicles = vehicle_entities(snapshots, "vehicle_id", *fields, *POSITION)
    return vehicles.where(F.isnotnull("vehicle_id") & is_valid_position(POSITION))


def extract_vehicle_fixes(snapshots: DataFrame) -> DataFrame:
    """Return one fix per vehicle and `report_time` (epoch seconds), with trip and position."""
    reports = get_positioned_vehicles(snapshots, "trip_id", "report_time").where(
        "report_time IS NOT NULL"
    )
    unique_reports = keep_first(
        reports, ["report_time", *VEHICLE_KEY], "version", "entity_index"
    )
    return unique_reports.select(*VEHICLE_KEY, "trip_id", "report_time", *POSITION)


def vehicle_steps(snapshots: DataFrame, max_gap_s: int = MAX_STEP_S) -> DataFrame:
    """Return each fix with its `previous` fix and step metrics, all null beyond `max_gap_s`."""
    fixes = extract_vehicle_fixes(snapshots)
    return (
        with_previous(
            fixes, VEHICLE_KEY, "report_time", max_gap_s, ["trip_id", *POSITION]
        )
        .withColumn("elapsed_s", F.col("report_time") - F.col("previous.report_time"))
        .withColumn("distance_m", distance_m(PREVIOUS_POSITION, POSITION))
        .withColumn("speed_mps", F.col("distance_m") / F.col("elapsed_s"))
    )


def compute_step_speeds(snapshots: DataFrame) -> DataFrame:
    """Compute the distance and speed of each step and flag GPS jumps."""
    return (
        vehicle_steps(snapshots)
        .where("previous IS NOT NULL")
        .select(
            "data_id",
            "vehicle_id",
            F.timestamp_seconds("report_time").alias("position_update_ts"),
            "trip_id",
            "elapsed_s",
            "distance_m",
            "speed_mps",
            (F.col("speed_mps") > MAX_SPEED_MPS).alias("is_jump"),
        )
    )


def summarize_trip_runs(snapshots: DataFrame) -> DataFrame:
    """Summarize each continuous run of a vehicle on a trip. Distance excludes GPS jumps."""
    is_valid_step = ~F.col("opens_run") & (F.col("speed_mps") <= MAX_SPEED_MPS)
    runs = _summarize_vehicle_runs(
        _flag_trip_run_starts(snapshots),
        trip_id=(F.max, F.col("trip_id")),
        fixes=(F.sum, F.lit(1)),
        distance_m=(F.sum, F.when(is_valid_step, F.col("distance_m")).otherwise(0)),
    )
    gap_s = F.col("next_run_start") - F.unix_seconds("end_ts")
    return runs.withColumn("next_run_after_s", gap_s).drop("next_run_start")


def find_standstills(
    snapshots: DataFrame, max_step_m: float = 25, min_duration_s: int = 120
) -> DataFrame:
    """Find stationary periods of at least `min_duration_s`, each located at its first fix."""
    starts_run = F.isnull("previous") | (F.col("distance_m") > max_step_m)
    runs = _summarize_vehicle_runs(
        vehicle_steps(snapshots).withColumn("opens_run", starts_run),
        fixes=(F.sum, F.lit(1)),
        **{name: (F.max, F.when(F.col("opens_run"), F.col(name))) for name in POSITION},
    )
    duration = F.unix_seconds("end_ts") - F.unix_seconds("start_ts")
    return runs.where(duration >= min_duration_s).drop("next_run_start")


def compute_speeds_by_cell(
    snapshots: DataFrame, cells_per_degree: int = 256, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute mean speed per feed, grid cell and local hour, grouping steps by their endpoint."""
    hour = local_hour(F.col("report_time"), zone).alias("hour_of_day")
    return (
        vehicle_steps(snapshots)
        .where(F.col("speed_mps") <= MAX_SPEED_MPS)
        .groupBy("data_id", *grid_cell(POSITION, cells_per_degree), hour)
        .agg(
            F.count("*").alias("steps"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            (F.sum("distance_m") / F.sum("elapsed_s")).alias("mean_speed_mps"),
        )
    )


def simplify_tracks(snapshots: DataFrame, tolerance_m: float = 50) -> DataFrame:
    """Reduce each trip run to the fewest fixes whose polyline is within `tolerance_m` of every fix.

    Each run is collected into one array, with at most one fix per second. Consecutive duplicate
    positions are dropped first, so the array stays small even for a vehicle parked for months.
    """
    is_same_position = F.struct(*POSITION) == F.struct(
        *(f"previous.{name}" for name in POSITION)
    )
    steps = _flag_trip_run_starts(snapshots).withColumn(
        "has_moved", F.col("opens_run") | ~is_same_position
    )
    fixes = steps.drop("previous", "elapsed_s", "distance_m", "speed_mps")
    fix = F.struct("report_time", *POSITION)
    track = F.col("track")
    points = F.sort_array(F.collect_list(F.when(F.col("has_moved"), fix)))
    has_last_fix = F.element_at(points, -1) == F.max(fix)
    full_track = F.when(has_last_fix, points).otherwise(
        F.array_append(points, F.max(fix))
    )
    retained_indices = simplify_track(
        track.vehicle_latitude, track.vehicle_longitude, tolerance_m
    )
    return (
        label_runs(fixes, VEHICLE_KEY, "report_time")
        .groupBy("run_start", *VEHICLE_KEY, "trip_id")
        .agg(full_track.alias("track"))
        .withColumn("kept", retained_indices)
        .select("*", F.inline(F.transform("kept", lambda index: track[index])))
        .select(
            "data_id",
            "vehicle_id",
            F.timestamp_seconds("report_time").alias("position_update_ts"),
            "trip_id",
            *POSITION,
            F.timestamp_seconds("run_start").alias("track_start_ts"),
        )
    )


def _flag_trip_run_starts(snapshots: DataFrame) -> DataFrame:
    """Return steps with `opens_run` set on a first fix, trip change or gap over `MAX_RUN_GAP_S`."""
    starts_run = F.isnull("previous") | ~F.equal_null("previous.trip_id", "trip_id")
    return vehicle_steps(snapshots, MAX_RUN_GAP_S).withColumn("opens_run", starts_run)


def _summarize_vehicle_runs(
    steps: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return summarize_runs(steps, VEHICLE_KEY, "report_time", **aggregates).select(
        "data_id",
        "vehicle_id",
        F.timestamp_seconds("run_start").alias("start_ts"),
        F.timestamp_seconds("run_end").alias("end_ts"),
        *aggregates,
        "next_run_start",
    )


def vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance and speed between each vehicle's consecutive fixes, flagging GPS jumps."""
    return compute_step_speeds(read_table(spark, data_dir, "vehicle_snapshots"))


def trip_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip run's start, end, distance and gap until the vehicle's next run."""
    return summarize_trip_runs(read_table(spark, data_dir, "vehicle_snapshots"))


def vehicle_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and for how long vehicles were stationary while still sending positions."""
    return find_standstills(read_table(spark, data_dir, "vehicle_snapshots"))


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean vehicle speed by grid cell and hour of day to identify slow areas."""
    return compute_speeds_by_cell(read_table(spark, data_dir, "vehicle_snapshots"))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify vehicle tracks for mapping and storage, with a 50-metre tolerance."""
    return simplify_tracks(read_table(spark, data_dir, "vehicle_snapshots"))
