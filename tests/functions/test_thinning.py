import random
from itertools import pairwise

import pytest

from snapflow.functions.thinning import simplify_track
from tests.builders import apply_column_function
from tests.by_hand import is_segment_within_tolerance, min_simplified_point_count


def simplify_tracks(spark, tracks):
    def simplify(track):
        return simplify_track(track.y, track.x, tolerance_m=50)

    return apply_column_function(
        spark, simplify, tracks, "array<struct<y: double, x: double>>"
    )


def make_random_track(rng, num_points, lat, lon):
    """Generate a random track with straight runs, stops, turns and reversals."""
    track, heading = [], (0, 0)
    for _ in range(num_points):
        turn = (rng.gauss(0, 0.0005), rng.gauss(0, 0.0005))
        heading = rng.choice(
            [heading] * 4 + [turn, turn, (0, 0), (-heading[0], -heading[1])]
        )
        lat = lat + heading[0]
        lon = (lon + heading[1] + 180) % 360 - 180
        track.append((lat, lon))
    return track


def assert_valid_simplification(track, retained_indices):
    assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
    assert all(
        a < b and is_segment_within_tolerance(track, a, b, tolerance_m=50.001)
        for a, b in pairwise(retained_indices)
    )


@pytest.mark.parametrize("origin", [(51.0, -114.0), (-5.0, 179.9995), (85.0, 0.0)])
def test_short_tracks_simplify_to_minimum_point_count(spark, origin):
    rng = random.Random(5)
    tracks = [
        make_random_track(rng, num_points, *origin)
        for num_points in (1, 2, 3, 3, 8, 8, 8, 20, 20, 35)
    ]
    for track, retained_indices in zip(
        tracks, simplify_tracks(spark, tracks), strict=True
    ):
        assert_valid_simplification(track, retained_indices)
        assert len(retained_indices) == min_simplified_point_count(
            track, tolerance_m=50
        )


def test_long_track_stays_within_tolerance(spark):
    track = make_random_track(random.Random(6), 1_000, 51.0, -114.0)
    (retained_indices,) = simplify_tracks(spark, [track])
    assert_valid_simplification(track, retained_indices)
    assert len(retained_indices) < len(track) / 4


@pytest.mark.parametrize("seed", [7, 8])
def test_long_noisy_tracks_simplify_to_minimum_point_count(spark, seed):
    rng = random.Random(seed)
    track = [(51 + step / 9_000, rng.gauss(-114, 0.0004)) for step in range(150)]
    track += make_random_track(rng, 100, *track[-1])
    (retained_indices,) = simplify_tracks(spark, [track])
    assert_valid_simplification(track, retained_indices)
    assert len(retained_indices) == min_simplified_point_count(track, tolerance_m=50)


def test_noise_within_tolerance_adds_no_points_regardless_of_track_length(spark):
    rng = random.Random(9)

    def make_noisy_track(num_points):
        latitudes = [
            0.0,
            *(rng.uniform(-0.0004, 0.0004) for _ in range(num_points - 2)),
            0.0,
        ]
        return [(lat, step / 1_000) for step, lat in enumerate(latitudes)]

    assert simplify_tracks(spark, [make_noisy_track(400), make_noisy_track(5_000)]) == [
        [0, 399],
        [0, 4_999],
    ]


def test_stationary_and_straight_tracks_simplify_to_endpoints(spark):
    stationary_track = [(51.0, -114.0)] * 700
    straight_track = [(51 + step / 10_000, -114.0) for step in range(700)]
    assert simplify_tracks(spark, [stationary_track, straight_track]) == [
        [0, 699],
        [0, 699],
    ]


def test_preserves_turnaround_point_of_round_trip(spark):
    round_trip_track = [
        (51 + min(step, 10 - step) / 1_000, -114.0) for step in range(11)
    ]
    assert simplify_tracks(spark, [round_trip_track]) == [[0, 5, 10]]
