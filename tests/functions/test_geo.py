import pytest

from snapflow.functions.geo import distance_m, grid_cell, is_valid_position
from tests.by_hand import great_circle_distance_m


def test_distance_matches_reference_across_antimeridian_poles_and_antipodes(spark):
    pairs = [
        ((51.0, -114.0), (51.001, -114.002)),
        ((-10.0, 179.999), (-10.0, -179.999)),
        ((89.999, 0.0), (89.999, 180.0)),
        ((30.0, 20.0), (-30.0, -160.0)),
    ]
    df = spark.createDataFrame([(*start, *end) for start, end in pairs], list("abcd"))
    actual = [
        metres for (metres,) in df.select(distance_m(("a", "b"), ("c", "d"))).collect()
    ]
    assert actual == pytest.approx([great_circle_distance_m(*pair) for pair in pairs])


def test_distance_is_zero_for_identical_points_and_null_for_null_coordinates(spark):
    df = spark.createDataFrame([(51.123, -114.456), (None, 5.0)], "y double, x double")
    assert df.select(distance_m(("y", "x"), ("y", "x"))).collect() == [(0.0,), (None,)]


def test_out_of_range_missing_and_zero_positions_are_invalid(spark):
    valid_positions = [(90.0, -180.0), (0.0, 1e-9)]
    invalid_positions = [
        (0.0, -0.0),
        (-114.0, 51.0),
        (5.0, 181.0),
        (None, 5.0),
        (float("nan"), 5.0),
    ]
    df = spark.createDataFrame(
        valid_positions + invalid_positions, "y double, x double"
    )
    assert df.where(is_valid_position(("y", "x"))).collect() == valid_positions


def test_grid_cells_round_toward_minus_infinity(spark):
    df = spark.createDataFrame([(0.3, -0.1)], "y double, x double")
    assert df.select(grid_cell(("y", "x"), 4)).first().asDict() == {
        "cell_y": 1,
        "cell_x": -1,
    }
