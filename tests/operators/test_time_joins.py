"""Time-bucketed joins must return the same rows as a nested loop join."""

import random

import pytest
from pyspark.sql import functions as F

from snapflow.operators.time_joins import as_of_join, band_join, interval_join
from tests.builders import in_order, values


def make_random_events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = rng.choices(["a", "b", None], k=count)
    return in_order({(key, rng.randint(-200, 200)) for key in keys})


LEFT = make_random_events(1, 400)
RIGHT = make_random_events(2, 150)


def find_matching_times(key, time, min_offset, max_offset) -> list[int]:
    return [
        ts
        for right_key, ts in RIGHT
        if key and right_key == key and min_offset <= ts - time <= max_offset
    ]


@pytest.mark.parametrize("reach", [0, 5])
def test_as_of_join_matches_latest_row_within_lookback(spark, reach):
    left_df, right_df = (
        spark.createDataFrame(rows, "key string, time bigint") for rows in (LEFT, RIGHT)
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "time", reach)
    assert values(joined_df, "key", "time", "latest.time") == [
        (*row, max(find_matching_times(*row, -reach, 0), default=None)) for row in LEFT
    ]


@pytest.mark.parametrize("band", [(0, 0), (-4, 4), (3, 9)])
def test_left_band_join_emits_each_pair_once_and_keeps_unmatched_rows(spark, band):
    left_df = spark.createDataFrame(LEFT, "key string, asked bigint")
    right_df = spark.createDataFrame(RIGHT, "key string, offered bigint")
    joined_df = band_join(
        left_df, right_df, ["key"], "asked", "offered", band, how="left"
    )
    assert values(joined_df) == [
        (*row, ts) for row in LEFT for ts in find_matching_times(*row, *band) or [None]
    ]


def test_interval_join_handles_any_length_and_open_ended_intervals(spark):
    lengths = [1, 63, 64, 65, 1_024, 1_025, 10**6, 2**30 + 1, None]
    intervals = [
        (start, length and start + length) for start in (-70, 63) for length in lengths
    ]
    intervals.append((5, 5))
    times = {
        bound + offset
        for interval in intervals
        for bound in interval
        if bound
        for offset in (-1, 0, 1)
    }
    points_df = spark.createDataFrame(
        [("a", ts) for ts in times] + [("b", 64)], ["key", "at"]
    )
    intervals_df = spark.createDataFrame(
        [("a", *interval) for interval in intervals], ["key", "s", "e"]
    )
    joined_df = interval_join(
        points_df, intervals_df, ["key"], F.col("at"), F.col("s"), F.col("e")
    )
    assert values(joined_df, "at", "s", "e") == in_order(
        (ts, start, end)
        for ts in times
        for start, end in intervals
        if start <= ts and (end is None or ts < end)
    )
