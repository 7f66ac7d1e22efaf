"""Temporal joins.

Each is an equi-join on key and time bin, so hot keys are spread across tasks and rows are compared
only with rows close in time. Times are epoch seconds, and null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.functions.times import time_slice
from snapflow.operators.ordered import (
    SLICE,
    lookback_slice,
    cumulative_window,
    explode_lookback_slices,
)
from snapflow.operators.rows import force_shuffle_join

# Bin widths in seconds, from about a minute to about 34 years, plus a catch-all width.
DEFAULT_CELL_WIDTHS = (*(64 * 16**level for level in range(7)), 2**62)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, lookback_s: int
) -> DataFrame:
    """Add `latest` to each left row: its key's latest right row, 0 to `lookback_s` seconds older.

    Both sides must have the `time` column, and the right side must be unique by key and time.
    `latest` is a struct of the right side's non-key columns, or null if there is no match.
    """
    event_time, latest = F.col(time), F.col("latest")
    candidates = right.dropna(subset=list(keys)).select(
        *keys,
        time,
        F.struct(*(column for column in right.columns if column not in keys)).alias(
            "_offer"
        ),
        explode_lookback_slices(event_time, lookback_s).alias(SLICE),
    )
    right_first_window = Window.partitionBy(*keys, SLICE).orderBy(
        time, F.isnull("_offer")
    )
    return (
        left.withColumn(SLICE, lookback_slice(event_time, lookback_s))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "latest",
            F.last("_offer", ignorenulls=True).over(
                cumulative_window(right_first_window)
            ),
        )
        .where("_offer IS NULL")
        .withColumn("latest", F.when(event_time - latest[time] <= lookback_s, latest))
        .drop(SLICE, "_offer")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    band: tuple[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join on `keys` where `right_time - left_time` is within `band`, inclusive.

    Only right rows are replicated (to at most two bins), so left outer, semi and anti joins also
    work. Non-key columns must have different names on the two sides.
    """
    low, high = band
    width = 4 * (high - low + 1)
    left_ts = F.col(left_time)
    right_ts = F.col(right_time)
    bins = F.sequence(
        time_slice(right_ts - high, width), time_slice(right_ts - low, width)
    )
    right_keys = {key: f"_right_{key}" for key in keys}
    binned_right = right.withColumnsRenamed(right_keys).withColumn(
        "_cell", F.explode(bins)
    )
    conditions = [
        *(F.col(key) == F.col(right_key) for key, right_key in right_keys.items()),
        time_slice(left_ts, width) == F.col("_cell"),
        (right_ts - left_ts).between(low, high),
    ]
    return left.join(force_shuffle_join(binned_right), conditions, how).drop(
        "_cell", *right_keys.values()
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: Column,
    start: Column,
    end: Column,
    widths: Sequence[int] = DEFAULT_CELL_WIDTHS,
) -> DataFrame:
    """Join points to intervals on `keys` where `start <= at < end`.

    Intervals may last seconds or years, so no single bin width fits. Each interval uses the first
    of `widths` that covers it in at most two bins, falling back to the last, and each point probes
    one bin per width. With the default widths, an interval with a null end is open-ended.
    """
    width = F.col("_width")
    all_widths = F.lit(list(widths)).cast("array<bigint>")
    best_width = F.array_min(
        F.filter(all_widths, lambda candidate: end - start <= candidate)
    )
    first_bin = F.floor(start / width)
    last_bin = F.coalesce(F.floor((end - 1) / width), F.lit(0))
    binned_intervals = intervals.withColumn(
        "_width", F.coalesce(best_width, F.lit(widths[-1]))
    ).withColumn("_cell", F.explode(F.sequence(first_bin, last_bin)))
    probes = points.withColumn("_width", F.explode(all_widths))
    return (
        probes.withColumn("_cell", F.floor(at / width))
        .join(binned_intervals, ["_cell", "_width", *keys])
        .where((start <= at) & (end.isNull() | (at < end)))
        .drop("_width", "_cell")
    )
