"""Lightweight models trained on feed data, stored as aggregate tables and applied with joins.

The train/test split is by trip, so models are evaluated on unseen trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length
from snapflow.functions.geo import grid_cell, is_valid_position
from snapflow.functions.times import LOCAL_ZONE, local_hour
from snapflow.operators.entities import (
    POSITION,
    trip_entities,
    vehicle_entities,
    with_service_day,
)
from snapflow.operators.estimates import ShrunkenMedians
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    keep_first,
    keep_last,
    force_shuffle_join,
)
from snapflow.plans.transit.arrivals import (
    CALL_FIELDS,
    get_predictions_with_outcome,
    extract_trip_legs,
)
from snapflow.session import materialize
from snapflow.sources.recordings import read_table, read_trips
from snapflow.sources.registry import with_agency

# Below this horizon, the ratio of actual to published time to arrival is mostly noise.
_MIN_TRAINING_HORIZON_S = 60
# Cells of about 200 metres distinguish streets; coarser grids help where trip data is sparse.
_ROUTE_GRIDS = (512, 128, 32)
# Route classifier smoothing: the probability that a trip visits a cell its route never uses.
_OUTLIER_PROBABILITY = 0.01

_AGENCY_TRIP_KEY = ["trip_id", "agency_id", "service_day"]


def is_held_out() -> Column:
    """Check whether a row's trip is in the holdout set (about 20% of trips)."""
    return F.substring("trip_id", -1, 1).isin("0", "5")


def correct_arrival_predictions(
    snapshots: DataFrame, max_horizon_s: int = 1_800, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return published, actual and corrected seconds to arrival for each held-out prediction.

    Feeds propagate the current delay but ignore future delay, which grows with the horizon. The
    model learns this growth rate by hour of day, feed and route. To avoid leakage, the only input
    from a held-out trip is the prediction being corrected.
    """
    version = F.col("version")
    published_s = F.col("published_s")
    examples = (
        get_predictions_with_outcome(snapshots, zone)
        .where("is_last_in_snapshot")
        .select(
            "data_id",
            "trip_id",
            "stop_sequence",
            version,
            (F.col("arrival") - version).alias("published_s"),
            (F.col("outcome.arrival") - version).alias("actual_s"),
            "route_id",
            local_hour(version, zone).alias("hour_of_day"),
        )
        .where(published_s.between(0, max_horizon_s))
    )
    examples = materialize(examples, "arrival-examples")
    model = ShrunkenMedians.fit(
        examples.where(~is_held_out() & (published_s >= _MIN_TRAINING_HORIZON_S)),
        target=F.col("actual_s") / published_s,
        levels=["hour_of_day", "data_id", "route_id"],
        prior=200,
    )
    return (
        model.predict(examples.where(is_held_out()), "stretch", default=1)
        .withColumn("predicted_s", published_s * F.col("stretch"))
        .drop("route_id", "hour_of_day", "stretch")
    )


def predict_leg_times(legs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return actual and predicted leg durations, in seconds, for held-out trips.

    Each prediction is a baseline duration for the hour of day multiplied by a factor for the stop
    pair. Unseen pairs fall back to the factor for the origin stop, then for the feed.
    """
    duration = F.col("duration")
    baseline_s = F.col("usual_s")
    legs = materialize(
        legs.withColumn("hour_of_day", local_hour(F.col("departs"), zone)), "legs"
    )
    hourly_model = ShrunkenMedians.fit(
        legs.where(~is_held_out()), duration, ["hour_of_day"], prior=200
    )
    legs_with_baseline = hourly_model.predict(legs, "usual_s", default=1)
    segment_model = ShrunkenMedians.fit(
        legs_with_baseline.where(~is_held_out()),
        target=duration / baseline_s,
        levels=["data_id", "from_stop_id", "to_stop_id"],
        prior=1,
    )
    return segment_model.predict(
        legs_with_baseline.where(is_held_out()), "share", default=1
    ).select(
        "data_id",
        "service_day",
        "trip_id",
        "stop_sequence",
        "from_stop_id",
        "to_stop_id",
        duration.alias("actual_s"),
        (baseline_s * F.col("share")).alias("predicted_s"),
    )


def classify_routes(
    vehicle_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    feeds: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Predict routes from positions for trips that are held out or have no route in the trip feed.

    Uses naive Bayes over the grid cells a trip visits. Each cell adds to a route's score based on
    the fraction of that route's training trips that visit it, so only routes sharing a cell with
    the trip are scored. Trips with no candidates fall back to their agency's most common route.
    """
    vehicles, trips = (
        with_agency(with_service_day(snapshots, zone), feeds)
        for snapshots in (vehicle_snapshots, trip_snapshots)
    )
    known_routes = force_shuffle_join(_get_known_routes(trips))
    visits = _get_visited_cells(vehicles).join(known_routes, _AGENCY_TRIP_KEY, "left")
    visits = materialize(visits, "trip-cells")

    route_key = ["agency_id", "route_id"]
    is_training = F.isnotnull("known_route_id") & ~is_held_out()
    training = visits.where(is_training).withColumnRenamed("known_route_id", "route_id")
    trip_counts = training.groupBy(route_key).agg(
        F.count_distinct("trip_id", "service_day").alias("trips")
    )
    cell_weights = (
        training.groupBy(*route_key, "cell")
        .agg(F.count("*").alias("passes"))
        .join(trip_counts, route_key)
        .withColumn(
            "vote", F.log1p(F.col("passes") / F.col("trips") / _OUTLIER_PROBABILITY)
        )
    )
    # Round the scores so that floating-point summation order cannot break ties between routes.
    scores = (
        visits.where(~is_training)
        .join(cell_weights, ["agency_id", "cell"], "left")
        .groupBy(*_AGENCY_TRIP_KEY, "known_route_id", "route_id")
        .agg(F.round(F.sum("vote"), 6).alias("score"))
    )
    fallback_routes = keep_first(
        trip_counts, ["agency_id"], F.desc("trips"), "route_id"
    )
    return (
        keep_first(scores, _AGENCY_TRIP_KEY, F.desc("score"), "route_id")
        .join(
            fallback_routes.withColumnRenamed("route_id", "common_route_id"),
            "agency_id",
            "left",
        )
        .withColumn("predicted_route_id", F.coalesce("route_id", "common_route_id"))
        .select(
            "agency_id",
            "service_day",
            "trip_id",
            "known_route_id",
            "predicted_route_id",
        )
    )


def _get_visited_cells(vehicle_snapshots: DataFrame) -> DataFrame:
    cells = (
        F.struct(F.lit(grid).alias("grid"), *grid_cell(POSITION, grid))
        for grid in _ROUTE_GRIDS
    )
    return (
        vehicle_entities(vehicle_snapshots, "trip_id", *POSITION)
        .where(F.isnotnull("trip_id") & is_valid_position(POSITION))
        .select(*_AGENCY_TRIP_KEY, F.explode(F.array(*cells)).alias("cell"))
        .distinct()
    )


def _get_known_routes(trip_snapshots: DataFrame) -> DataFrame:
    id_cols = ["trip_id", "route_id"]
    updates = trip_entities(trip_snapshots, *id_cols).dropna(subset=id_cols)
    latest_updates = keep_last(
        updates, _AGENCY_TRIP_KEY, "version", "entity_index", "data_id"
    )
    return latest_updates.select(
        *_AGENCY_TRIP_KEY, F.col("route_id").alias("known_route_id")
    )


def detect_size_anomalies(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Flag snapshots whose entity count is below half the feed's median for that hour of day.

    The median is robust to the dropouts being detected. Its aggregation state holds one counter per
    distinct entity count, so it is bounded by the size of the largest snapshot.
    """
    group_cols = ["data_id", "hour_of_day"]
    sizes = snapshots.select(
        *SNAPSHOT_KEY,
        list_length("entity.id").alias("entity_count"),
        local_hour(F.col("version"), zone).alias("hour_of_day"),
    ).distinct()
    median_sizes = sizes.groupBy(group_cols).agg(
        F.median("entity_count").alias("expected_count")
    )
    size = F.col("entity_count")
    expected_size = F.col("expected_count")
    return sizes.join(median_sizes, group_cols).select(
        "data_id",
        "version",
        size,
        expected_size,
        (size < expected_size / 2).alias("anomalous"),
    )


def arrival_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias in published arrival predictions and correct it for held-out trips."""
    return correct_arrival_predictions(read_trips(spark, data_dir, *CALL_FIELDS))


def segment_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit travel times by stop pair and hour, and predict leg durations for held-out trips."""
    return predict_leg_times(
        extract_trip_legs(read_trips(spark, data_dir, *CALL_FIELDS))
    )


def trip_route_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a route classifier on positions and apply it to held-out and unlabeled trips."""
    return classify_routes(
        read_table(spark, data_dir, "vehicle_snapshots"),
        read_table(spark, data_dir, "trip_snapshots"),
        read_table(spark, data_dir, "feeds"),
    )


def fleet_size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots with abnormally few vehicles, which would incorrectly close history rows."""
    return detect_size_anomalies(read_table(spark, data_dir, "vehicle_snapshots"))
