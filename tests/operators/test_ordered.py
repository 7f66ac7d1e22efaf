"""Time-sliced operators must match a sequential scan over all rows of each key."""

import random

import pytest
from pyspark.sql import functions as F

from snapflow.functions.times import time_slice
from snapflow.operators.ordered import (
    aggregate_following,
    aggregate_preceding,
    label_runs,
    summarize_runs,
    with_previous,
)
from tests.builders import in_order, values

MAX_LOOKBACK = 10_000


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[int]]:
    rng = random.Random(2)
    times = {"a": [-50_000], None: [0], "alone": [7]}
    for key in ("a", None):
        for _ in range(120):
            times[key].append(
                times[key][-1]
                + rng.choice([1, *[MAX_LOOKBACK] * 30, MAX_LOOKBACK + 1, 10**7])
            )
    return times


@pytest.fixture(scope="module")
def rows(spark, series):
    pairs = [(key, time) for key, times in series.items() for time in times]
    return spark.createDataFrame(pairs, "key string, time bigint")


def split_into_runs(times: list[int]) -> list[list[int]]:
    runs = [[times[0]]]
    for time in times[1:]:
        if time - runs[-1][-1] > MAX_LOOKBACK:
            runs.append([])
        runs[-1].append(time)
    return runs


def with_run_start_flag(df):
    return with_previous(df, ["key"], "time", MAX_LOOKBACK).withColumn(
        "opens_run", F.isnull("previous")
    )


@pytest.mark.parametrize("width", [1, 50_000, 10**12])
def test_running_aggregates_are_independent_of_slice_width(rows, series, width):
    time_col = F.col("time")
    preceding_df = aggregate_preceding(
        rows, ["key"], ["time"], time_slice(time_col, width), total=(F.sum, time_col)
    )
    result_df = aggregate_following(
        preceding_df,
        ["key"],
        ["time"],
        time_slice(time_col, width),
        later=(F.min, time_col),
    )
    assert values(result_df, "key", "time", "total", "later") == in_order(
        (key, time, sum(times[:i]) if i else None, min(times[i + 1 :], default=None))
        for key, times in series.items()
        for i, time in enumerate(times)
    )


def test_with_previous_matches_only_within_lookback(rows, series):
    result_df = with_previous(rows, ["key"], "time", MAX_LOOKBACK)
    assert values(result_df, "key", "time", "previous.time") == in_order(
        (key, time, previous)
        for key, times in series.items()
        for run in split_into_runs(times)
        for previous, time in zip([None, *run], run)
    )


def test_runs_are_labelled_across_slices(rows, series):
    labelled_df = label_runs(with_run_start_flag(rows), ["key"], "time")
    assert values(labelled_df, "key", "time", "run_start") == in_order(
        (key, time, run[0])
        for key, times in series.items()
        for run in split_into_runs(times)
        for time in run
    )


def test_runs_are_summarized_across_slices(rows, series):
    summaries_df = summarize_runs(
        with_run_start_flag(rows), ["key"], "time", size=(F.sum, F.lit(1))
    )
    expected = []
    for key, times in series.items():
        runs = split_into_runs(times)
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            expected.append((key, run[0], run[-1], len(run), next_run[0]))
    actual = values(
        summaries_df, "key", "run_start", "run_end", "size", "next_run_start"
    )
    assert actual == in_order(expected)
