"""Property checks for simplified tracks and inferred route shapes, whose exact points may vary."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from snapflow.plans.common_sql import FIXES
from snapflow.plans.transit.movements import simplified_tracks, simplify_tracks
from snapflow.plans.transit.shapes import infer_shapes, route_shape_inference
from tests.builders import feed, make_dataframe, snapshot, stop, trip, values, vehicle
from tests.by_hand import (
    is_segment_within_tolerance,
    min_simplified_point_count,
    great_circle_distance_m,
    distance_to_segment_m,
)
from tests.comparison import fetch_sorted_rows

TRACKS_SQL = f"""
    WITH {FIXES},
    labelled AS (
        SELECT *, max(report_time)
            FILTER (coalesce(elapsed_s, 601) > 600 OR trip_id IS DISTINCT FROM earlier.trip_id)
            OVER (PARTITION BY data_id, vehicle_id ORDER BY report_time) AS track_start
        FROM steps)
    SELECT data_id, vehicle_id, track_start, list(report_time ORDER BY report_time),
           list([vehicle_latitude, vehicle_longitude] ORDER BY report_time)
    FROM labelled GROUP BY ALL"""

# Synthetic route with a right-angle turn and stops one to two minutes apart.
STOPS = {
    "a": (51.0, -114.0),
    "b": (51.01, -114.0),
    "c": (51.01, -114.02),
    "d": (51.02, -114.02),
}
LEG_DURATION_S = 120


@pytest.mark.parametrize("folder", ["recorded_feeds", "awkward_feeds"])
def test_simplified_tracks_use_fewest_points_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    retained_times_by_track = {}
    timestamp_exprs = (
        "unix_seconds(track_start_ts)",
        "unix_seconds(position_update_ts)",
    )
    simplified_df = simplified_tracks(spark, data_dir)
    for *track_key, time in values(
        simplified_df, "data_id", "vehicle_id", *timestamp_exprs
    ):
        retained_times_by_track.setdefault(tuple(track_key), []).append(time)

    tracks = fetch_sorted_rows(TRACKS_SQL, data_dir)
    assert list(retained_times_by_track) == [track[:3] for track in tracks]
    for (*_, times, points), retained_times in zip(
        tracks, retained_times_by_track.values()
    ):
        indices = [times.index(time) for time in retained_times]
        assert (indices[0], indices[-1]) == (0, len(times) - 1)
        assert all(
            is_segment_within_tolerance(points, *endpoints, tolerance_m=50.001)
            for endpoints in pairwise(indices)
        )
        assert len(indices) <= min_simplified_point_count(points, tolerance_m=49.999)


def test_multi_day_stationary_track_keeps_only_endpoints(spark):
    rows = [
        snapshot(timestamp, [vehicle("v", sent=timestamp)])
        for timestamp in range(0, 3 * 86_400 + 1, 600)
    ]
    simplified_df = simplify_tracks(make_dataframe(spark, "vehicle_snapshots", rows))
    assert values(simplified_df, "unix_seconds(position_update_ts)") == [
        (0,),
        (3 * 86_400,),
    ]


def simulate_trip(
    rng, trip_id: str, stop_ids: str, start_time: int
) -> tuple[list, list]:
    """Generate trip and vehicle snapshots with GPS noise and occasional kilometre-scale outliers."""
    stop_updates = [
        stop(n, stop_id, start_time + n * LEG_DURATION_S)
        for n, stop_id in enumerate(stop_ids)
    ]
    trip_rows, vehicle_rows = [], []
    for elapsed in range(rng.randrange(20), 3 * LEG_DURATION_S, 20):
        leg, fraction = divmod(elapsed / LEG_DURATION_S, 1)
        origin, destination = (
            STOPS[stop_id] for stop_id in stop_ids[int(leg) : int(leg) + 2]
        )
        noise_stddev = rng.choice([0.00005] * 9 + [0.05])
        position = [
            a + (b - a) * fraction + rng.gauss(0, noise_stddev)
            for a, b in zip(origin, destination)
        ]
        timestamp = start_time + elapsed
        trip_rows.append(
            snapshot(timestamp, [trip(trip_id, stop_updates[int(leg) :])], "t")
        )
        vehicle_rows.append(
            snapshot(timestamp, [vehicle("v", trip_id, *position, sent=timestamp)], "v")
        )
    return trip_rows, vehicle_rows


def test_infers_both_route_directions_from_noisy_tracks(spark):
    rng = random.Random(8)
    simulated_trips = [
        simulate_trip(rng, str(n), "abcd" if n % 2 else "dcba", n * 1_000)
        for n in range(16)
    ]
    shapes_df = infer_shapes(
        make_dataframe(
            spark,
            "trip_snapshots",
            [row for trip_rows, _ in simulated_trips for row in trip_rows],
        ),
        make_dataframe(
            spark,
            "vehicle_snapshots",
            [row for _, vehicle_rows in simulated_trips for row in vehicle_rows],
        ),
        make_dataframe(spark, "feeds", [feed("v"), feed("t", "trip_updates")]),
    )
    points = values(shapes_df, "last_stop_id", "point_index", "latitude", "longitude")
    for first_stop, last_stop in ("ad", "da"):
        path = [point[2:] for point in points if point[0] == last_stop]
        for position in path:
            assert (
                min(
                    distance_to_segment_m(position, *leg)
                    for leg in pairwise(STOPS.values())
                )
                < 25
            )
        segments = pairwise([STOPS[first_stop], *path, STOPS[last_stop]])
        assert all(great_circle_distance_m(*segment) < 450 for segment in segments)


def test_recorded_shapes_have_at_most_two_directions_and_no_spikes(spark, recordings):
    points = values(route_shape_inference(spark, str(recordings / "sf0.1")))
    segments = [(start, end) for start, end in pairwise(points) if start[:3] == end[:3]]
    assert all(end[3] == start[3] + 1 for start, end in segments)
    jump_count = sum(
        great_circle_distance_m(start[5:7], end[5:7]) > 1_000 for start, end in segments
    )
    assert jump_count < 0.01 * len(segments)
    for prev_point, point, next_point in zip(points, points[1:], points[2:]):
        if prev_point[:3] == next_point[:3]:
            nearest_distance_m = min(
                great_circle_distance_m(point[5:7], neighbour[5:7])
                for neighbour in (prev_point, next_point)
            )
            assert (
                nearest_distance_m
                < great_circle_distance_m(prev_point[5:7], next_point[5:7]) + 1_000
            )
    direction_counts = Counter(point[:2] for point in points if point[3] == 1)
    assert max(direction_counts.values()) == 2
