"""Tests for model row coverage and prediction error on held-out trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapflow.plans.common_sql import (
    CALLS,
    LEGS,
    IS_VALID_POSITION,
    local,
    trips,
    vehicles,
)
from snapflow.plans.transit.arrivals import extract_trip_legs
from snapflow.plans.transit.models import (
    arrival_correction_model,
    classify_routes,
    correct_arrival_predictions,
    fleet_size_anomalies,
    is_held_out,
    predict_leg_times,
    segment_time_model,
    detect_size_anomalies,
    trip_route_classifier,
)
from snapflow.sources.recordings import read_table
from tests.builders import make_dataframe, snapshot, stop, trip, values, vehicle
from tests.comparison import fetch_sorted_rows

HOLDOUT_PREDICATE = "trip_id[-1] IN ('0', '5')"
EXAMPLES_SQL = f"""
    WITH {CALLS}
    SELECT data_id, trip_id, stop_sequence, l.version, l.arrival - l.version, c.arrival - l.version
    FROM (SELECT DISTINCT ON (data_id, trip_id, stop_sequence, version) * FROM listings
          ORDER BY entity_index DESC, stop_index DESC) l
    JOIN calls c USING (data_id, service_day, trip_id, stop_sequence)
    WHERE {HOLDOUT_PREDICATE} AND l.version < c.version AND l.arrival - l.version BETWEEN 0 AND 1800"""
HOLDOUT_LEGS_SQL = (
    f"WITH {LEGS} SELECT * EXCLUDE (departs) FROM legs WHERE {HOLDOUT_PREDICATE}"
)
UNSEEN_TRIPS_SQL = f"""
    WITH positioned AS (
        SELECT DISTINCT agency_id, {local("version")}::DATE AS service_day, trip_id
        FROM {vehicles()} JOIN feeds USING (data_id) WHERE trip_id IS NOT NULL AND {IS_VALID_POSITION}),
    known AS (
        SELECT agency_id, service_day, trip_id,
               last(route_id ORDER BY version, entity_index) AS route
        FROM {trips()} JOIN feeds USING (data_id) WHERE route_id IS NOT NULL GROUP BY ALL)
    FROM positioned LEFT JOIN known USING (agency_id, service_day, trip_id)
    WHERE route IS NULL OR {HOLDOUT_PREDICATE}"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, recordings) -> str:
    return str(recordings / request.param)


def mean_absolute_error(predicted, actual) -> float:
    return np.abs(np.asarray(predicted) - np.asarray(actual)).mean()


@pytest.mark.parametrize(
    ("model", "statement"),
    [
        pytest.param(arrival_correction_model, EXAMPLES_SQL, id="arrivals"),
        pytest.param(segment_time_model, HOLDOUT_LEGS_SQL, id="legs"),
        pytest.param(trip_route_classifier, UNSEEN_TRIPS_SQL, id="routes"),
    ],
)
def test_model_scores_exactly_the_rows_excluded_from_training(
    spark, awkward_feeds, model, statement
):
    rows = values(model(spark, awkward_feeds))
    assert (
        [row[:-1] for row in rows] == fetch_sorted_rows(statement, awkward_feeds) != []
    )
    assert all(isinstance(row[-1], str) or np.isfinite(row[-1]) for row in rows)


def test_learns_known_bias_despite_outliers_and_malformed_predictions(spark):
    def make_trip_update(trip_id, arrival):
        return trip(trip_id, [stop(1, "s", arrival), stop(None, None, "soon")])

    training_ids = [f"{number}1" for number in range(30)]
    initial_updates = [
        make_trip_update(trip_id, 1_200) for trip_id in [*training_ids, "wild", None]
    ] + [make_trip_update("5", 1_400)]
    rows = [
        snapshot(1_000, initial_updates),
        snapshot(1_300, [make_trip_update(trip_id, 1_300) for trip_id in training_ids]),
        snapshot(
            9_000, [make_trip_update("wild", 9_000), make_trip_update("5", 9_000)]
        ),
    ]
    (corrected,) = correct_arrival_predictions(
        make_dataframe(spark, "trip_snapshots", rows * 2)
    ).collect()
    assert (corrected.published_s, corrected.actual_s) == (400, 8_000)
    assert corrected.predicted_s == pytest.approx(600, rel=0.01)


def test_predictions_distinguish_slow_and_fast_legs(spark):
    stop_updates = [
        stop(1, "a", 900),
        stop(2, "b", 920),
        stop(3, "c", 1_100),
        stop(4, None, 1_110),
    ]
    trip_updates = [trip(str(number), stop_updates) for number in range(1, 60)]
    legs_df = extract_trip_legs(
        make_dataframe(spark, "trip_snapshots", [snapshot(1_000, trip_updates)] * 2)
    )
    predicted = dict(values(predict_leg_times(legs_df), "from_stop_id", "predicted_s"))
    assert predicted == pytest.approx({"a": 20, "b": 180}, rel=0.02)


def test_corrected_arrivals_outperform_published_predictions(spark, data_dir):
    predictions = arrival_correction_model(spark, data_dir).toArrow()
    baseline_mae = mean_absolute_error(
        predictions["published_s"], predictions["actual_s"]
    )
    assert (
        mean_absolute_error(predictions["predicted_s"], predictions["actual_s"])
        <= 0.9 * baseline_mae
    )


def test_predicted_leg_times_outperform_training_mean(spark, data_dir):
    predictions = segment_time_model(spark, data_dir).toArrow()
    training_mean = fetch_sorted_rows(
        f"WITH {LEGS} SELECT avg(duration) FROM legs WHERE NOT {HOLDOUT_PREDICATE}",
        data_dir,
    )
    baseline_mae = mean_absolute_error(training_mean, predictions["actual_s"])
    assert (
        mean_absolute_error(predictions["predicted_s"], predictions["actual_s"])
        <= 0.85 * baseline_mae
    )


def test_held_out_durations_do_not_leak_into_predictions(spark, recorded_feeds):
    legs_df = extract_trip_legs(read_table(spark, recorded_feeds, "trip_snapshots"))
    modified_df = legs_df.withColumn(
        "duration", F.when(is_held_out(), 999).otherwise(legs_df.duration)
    )
    before, after = (
        values(predict_leg_times(df).drop("actual_s")) for df in (legs_df, modified_df)
    )
    assert before == after


def test_route_classifier_meets_holdout_accuracy_threshold(spark, data_dir):
    predictions = values(trip_route_classifier(spark, data_dir).dropna())
    correct_count = sum(actual == predicted for *_, actual, predicted in predictions)
    assert correct_count / len(predictions) >= (
        0.85 if len(predictions) >= 800 else 0.6
    )


def test_predicted_route_belongs_to_trip_agency(spark):
    feed_rows = [
        ("v", "a", "vehicle_positions"),
        ("t", "a", "trip_updates"),
        ("w", "b", "other"),
    ]
    feeds_df = spark.createDataFrame(feed_rows, ["data_id", "agency_id", "feed_kind"])
    latitudes = {"1": 10.0, "2": 20.0, "3": 20.0, "near one": 10.0001, "far off": 60.0}
    vehicle_positions = [
        vehicle("v", trip_id, latitude) for trip_id, latitude in latitudes.items()
    ]
    trip_updates = [
        trip("1", [], "rare"),
        trip("2", [], "usual"),
        trip("3", [], "usual"),
    ]
    classified_df = classify_routes(
        make_dataframe(
            spark,
            "vehicle_snapshots",
            [
                snapshot(1, vehicle_positions, "v"),
                snapshot(1, vehicle_positions[:1], "w"),
            ],
        ),
        make_dataframe(spark, "trip_snapshots", [snapshot(1, trip_updates, "t")]),
        feeds_df,
    )
    assert values(classified_df, "agency_id", "trip_id", "predicted_route_id") == [
        ("a", "far off", "usual"),
        ("a", "near one", "rare"),
        ("b", "1", None),
    ]


def test_hourly_fleet_size_estimates_outperform_feed_mean(spark, data_dir):
    predictions = fleet_size_anomalies(spark, data_dir).toPandas()
    feed_means = predictions.groupby("data_id").entity_count.transform("mean")
    baseline_mae = mean_absolute_error(feed_means, predictions.entity_count)
    assert (
        mean_absolute_error(predictions.expected_count, predictions.entity_count)
        <= 0.95 * baseline_mae
    )


def test_flags_dropouts_but_not_off_peak_hours(spark):
    sizes = {
        0: 10,
        30: 0,
        60: 4,
        90: 5,
        86_400: 10,
        86_430: 10,
        86_460: 10,
        7_200: 1,
        7_230: 1,
    }
    rows = [
        snapshot(version, [vehicle("v")] * size or None)
        for version, size in sizes.items()
    ]
    scored_df = detect_size_anomalies(
        make_dataframe(spark, "vehicle_snapshots", rows + [rows[1]] * 9)
    )
    assert scored_df.count() == len(sizes)
    assert values(scored_df.where("anomalous"), "version", "expected_count") == [
        (30, 10),
        (60, 10),
    ]
