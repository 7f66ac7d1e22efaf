"""Service performance metrics derived from trip feed predictions.

A *call* is identified by feed, trip, service day and stop sequence. Its latest prediction is the
best estimate of the actual arrival, and the call is *observed* if that prediction was published
close to the arrival time. A *leg* connects two consecutive observed calls of a trip.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.times import LOCAL_ZONE, local_hour, time_slice
from snapflow.operators.entities import stop_updates, with_service_day
from snapflow.operators.ordered import cumulative_window
from snapflow.operators.quantiles import lower_medians, integer_quantile
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    deduplicate_by_key,
    keep_first,
    keep_last,
)
from snapflow.sources.recordings import read_trips

TRIP_KEY = ("trip_id", "data_id", "service_day")
CALL_KEY = (*TRIP_KEY, "stop_sequence")
LISTING_ORDER = ("version", "entity_index", "stop_index")
# Stop update fields required to derive calls and legs.
CALL_FIELDS = ("stopId", "stopSequence", "arrival")

OBSERVED_WITHIN_S = 120
MAX_LEG_S = 3_600
MAX_HEADWAY_S = 3_600
BUNCHING_THRESHOLD_S = 120
HORIZON_STEP_MIN = 5


def extract_arrival_predictions(
    snapshots: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the stop updates that identify a call and have a valid `arrival` (epoch seconds)."""
    required_cols = ["trip_id", "stop_sequence", "arrival"]
    stops = stop_updates(
        with_service_day(snapshots, zone), *required_cols, "route_id", "stop_id"
    )
    return stops.dropna(subset=required_cols)


def is_observed(arrival: str = "arrival", version: str = "version") -> Column:
    """Check whether a prediction was published within `OBSERVED_WITHIN_S` of its arrival time."""
    return F.abs(F.col(arrival) - F.col(version)) <= OBSERVED_WITHIN_S


def get_observed_calls(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each observed call."""
    return keep_last(predictions, CALL_KEY, *LISTING_ORDER).where(is_observed())


def get_predictions_with_outcome(
    snapshots: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each observed call's predictions prior to its latest version, with its `outcome`.

    The call key includes the service day, which bounds each window partition to one day of
    predictions for a single trip and stop.
    """
    latest_first = Window.partitionBy(*CALL_KEY).orderBy(*map(F.desc, LISTING_ORDER))
    window_cols = {
        "outcome": F.first(F.struct("version", "arrival", "route_id")).over(
            cumulative_window(latest_first)
        ),
        "is_last_in_snapshot": F.lag("version").over(latest_first) != F.col("version"),
    }
    return (
        extract_arrival_predictions(deduplicate_by_key(snapshots), zone)
        .withColumns(window_cols)
        .where(is_observed("outcome.arrival", "outcome.version"))
        .where("version < outcome.version")
    )


def build_legs(calls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Pair consecutive observed calls into legs with both stop IDs, `departs` and `duration`."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("stop_sequence")
    arrival = F.col("arrival")
    return (
        calls.select(
            *CALL_KEY,
            *passthrough_cols,
            "route_id",
            F.col("stop_id").alias("from_stop_id"),
            F.lead("stop_id").over(trip_window).alias("to_stop_id"),
            arrival.alias("departs"),
            (F.lead(arrival).over(trip_window) - arrival).alias("duration"),
        )
        .dropna(subset=["from_stop_id", "to_stop_id"])
        .where(F.col("duration").between(1, MAX_LEG_S))
    )


def extract_trip_legs(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Extract the legs between observed calls from trip snapshots."""
    return build_legs(get_observed_calls(extract_arrival_predictions(snapshots, zone)))


def summarize_observed_arrivals(
    snapshots: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each observed call with its prediction count and drift from the first prediction."""
    calls = (
        extract_arrival_predictions(snapshots, zone)
        .groupBy(*CALL_KEY)
        .agg(
            F.max(F.struct(*LISTING_ORDER, "arrival", "route_id", "stop_id")).alias(
                "latest"
            ),
            F.min(F.struct(*LISTING_ORDER, "arrival")).alias("earliest"),
            # collect_set avoids a second shuffle and holds at most 90,000 versions per service day.
            F.size(F.collect_set("version")).cast("bigint").alias("predictions"),
        )
    )
    return calls.where(is_observed("latest.arrival", "latest.version")).select(
        "data_id",
        "service_day",
        "trip_id",
        "stop_sequence",
        "latest.route_id",
        "latest.stop_id",
        F.timestamp_seconds("latest.arrival").alias("arrival_ts"),
        "predictions",
        (F.col("latest.arrival") - F.col("earliest.arrival")).alias("drift_s"),
    )


def compute_accuracy_by_horizon(
    snapshots: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate prediction errors by route and horizon (bucketed minutes until arrival)."""
    horizon_s = F.col("outcome.arrival") - F.col("version")
    error = F.col("error_s")
    errors = get_predictions_with_outcome(snapshots, zone).select(
        "data_id",
        "outcome.route_id",
        (time_slice(horizon_s, 60 * HORIZON_STEP_MIN) * HORIZON_STEP_MIN).alias(
            "horizon_min"
        ),
        (F.col("arrival") - F.col("outcome.arrival")).alias("error_s"),
    )
    return lower_medians(
        errors.where("horizon_min >= 0"),
        ["data_id", "route_id", "horizon_min"],
        {"median_error_s": error, "median_abs_error_s": F.abs(error)},
        bin_width=100_000,
        counts={"predictions": F.lit(True), "within_60s": F.abs(error) <= 60},
    )


def headways(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute headway statistics and expected wait per route, stop and service day.

    The expected wait assumes riders arrive at random. Arrivals are pre-aggregated by second, so
    each window partition holds at most one row per second of the day.
    """
    group_cols = ["data_id", "service_day", "route_id", "stop_id"]
    arrival_window = Window.partitionBy(group_cols).orderBy("arrival")
    elapsed_s = F.col("arrival") - F.lag("arrival").over(arrival_window)
    gap, tie_count = F.col("gap"), F.sum("ties")
    headway_count = F.count(gap) + tie_count
    return (
        get_observed_calls(extract_arrival_predictions(snapshots, zone))
        .dropna(subset=["route_id", "stop_id"])
        .groupBy(*group_cols, "arrival")
        .agg((F.count("*") - 1).alias("ties"))
        .withColumn("gap", F.when(elapsed_s <= MAX_HEADWAY_S, elapsed_s))
        .where("gap IS NOT NULL OR ties > 0")
        .groupBy(group_cols)
        .agg(
            headway_count.alias("headways"),
            (F.count_if(gap < BUNCHING_THRESHOLD_S) + tie_count).alias("bunched"),
            (F.zeroifnull(F.sum(gap)) / headway_count).alias("mean_headway_s"),
            F.zeroifnull(F.max(gap)).alias("max_headway_s"),
            (F.sum(gap * gap) / (2 * F.sum(gap))).alias("expected_wait_s"),
        )
    )


def compute_travel_times(legs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the median and 90th percentile leg duration per stop pair and local hour."""
    hour = local_hour(F.col("departs"), zone).alias("hour_of_day")
    return legs.groupBy("data_id", "from_stop_id", "to_stop_id", hour).agg(
        F.count("*").alias("legs"),
        integer_quantile("duration", 0.5).alias("median_s"),
        integer_quantile("duration", 0.9).alias("p90_s"),
    )


def count_schedule_deviations(
    snapshots: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count canceled trips, added trips and skipped stops per route and day, by latest status.

    A trip's latest update is also the latest for one of its calls, so a single scan yields both
    trip and stop statuses.
    """
    trip_fields = ("route_id", "trip_relationship")
    fields = ("trip_id", *trip_fields, "stop_sequence", "stop_relationship")
    stops = stop_updates(with_service_day(snapshots, zone), *fields, keep_stopless=True)
    is_skipped = F.isnotnull("stop_sequence") & (
        F.col("stop_relationship") == "SKIPPED"
    )
    relationship = F.col("latest.trip_relationship")
    return (
        keep_last(stops.where("trip_id IS NOT NULL"), CALL_KEY, *LISTING_ORDER)
        .groupBy(*TRIP_KEY)
        .agg(
            F.max(F.struct(*LISTING_ORDER, *trip_fields)).alias("latest"),
            F.count_if(is_skipped).alias("skipped_stops"),
        )
        .groupBy("data_id", "service_day", "latest.route_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(relationship == "CANCELED").alias("canceled_trips"),
            F.count_if(relationship == "ADDED").alias("added_trips"),
            F.sum("skipped_stops").alias("skipped_stops"),
        )
    )


def get_next_departures(snapshots: DataFrame, board_size: int = 3) -> DataFrame:
    """Return the next departures per snapshot and stop, using a single shuffle for all ranking."""
    status_cols = ("trip_relationship", "stop_relationship")
    candidates = (
        stop_updates(
            deduplicate_by_key(snapshots),
            "trip_id",
            "route_id",
            "stop_id",
            "departure",
            *status_cols,
        )
        .where("stop_id IS NOT NULL AND trip_id IS NOT NULL AND departure >= version")
        .where(
            "NOT trip_relationship <=> 'CANCELED' AND NOT stop_relationship <=> 'SKIPPED'"
        )
    )
    board_key = [*SNAPSHOT_KEY, "stop_id"]
    rank = F.row_number().over(
        Window.partitionBy(board_key).orderBy("departure", "trip_id")
    )
    return (
        keep_first(
            candidates,
            [*board_key, "trip_id"],
            "departure",
            "entity_index",
            "stop_index",
        )
        .withColumns(
            {"board_rank": rank, "wait_s": F.col("departure") - F.col("version")}
        )
        .where(F.col("board_rank") <= board_size)
        .select(
            "data_id",
            "version",
            "stop_id",
            "board_rank",
            "trip_id",
            "route_id",
            "wait_s",
        )
    )


def observed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best estimate of each trip's actual arrival time at each stop."""
    return summarize_observed_arrivals(read_trips(spark, data_dir, *CALL_FIELDS))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival prediction accuracy by route and horizon."""
    return compute_accuracy_by_horizon(read_trips(spark, data_dir, *CALL_FIELDS))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headways, bunching and expected wait per route, stop and day."""
    return headways(read_trips(spark, data_dir, *CALL_FIELDS))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and 90th percentile travel times between stops by hour of day."""
    return compute_travel_times(
        extract_trip_legs(read_trips(spark, data_dir, *CALL_FIELDS))
    )


def cancellations_and_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report canceled trips, added trips and skipped stops per route and day."""
    return count_schedule_deviations(
        read_trips(spark, data_dir, "stopSequence", "scheduleRelationship")
    )


def departure_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next three departures at every stop in every snapshot."""
    snapshots = read_trips(
        spark, data_dir, "stopId", "departure", "scheduleRelationship"
    )
    return get_next_departures(snapshots)
