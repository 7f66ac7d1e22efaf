"""Ordered window operations that avoid sending all of a key's rows to one task.

A window partitioned by feed or vehicle puts the key's entire history in a single task. These
operators partition by key and *slice*, a range of the sort order, and exchange only the required
state between slices. Results are identical to those of a plain window. They retain the `SLICE`
column and stay partitioned by it, so downstream operations on the same slices need no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapflow.functions.times import DAY, time_slice
from snapflow.session import materialize

SLICE = "_slice"

# Slice length as a multiple of the lookback, so one row in twelve is replicated to a second slice.
_SLICE_PER_REACH = 12

# A function that can merge its own partial aggregates, such as `F.min` or `F.sum`, and its input.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each key's preceding rows. They are null for its first row.

    `slice_by` must be non-decreasing in `order_by` order, such as the date of a timestamp. The max
    of `struct(order_by, value)` gives a lag, and the sum of 1 gives a rank. `rows` is scanned twice;
    one scan reads only the columns that the aggregates need.
    """
    return _with_running_aggregates(rows, keys, order_by, slice_by, aggregates, F.asc)


def aggregate_following(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each key's following rows. See `aggregate_preceding`."""
    return _with_running_aggregates(rows, keys, order_by, slice_by, aggregates, F.desc)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    aggregates: Mapping[str, RunningAggregate],
    direction: Callable[[str], Column],
) -> DataFrame:
    """Compute running aggregates, seeding each slice with the totals of the preceding slices."""

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    sliced = rows.withColumns(
        {SLICE: slice_by} | {name: expr for name, (_, expr) in aggregates.items()}
    )
    key_window = Window.partitionBy(*keys).orderBy(direction(SLICE))
    seeds = (
        sliced.groupBy(SLICE, *keys)
        .agg(*_combine_aggregates(aggregates))
        .withColumns(build_running_columns(key_window) | {"_seed": F.lit(True)})
    )
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(
        F.desc("_seed"), *map(direction, order_by)
    )
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumns(build_running_columns(slice_window))
        .where("_seed IS NULL")
        .drop("_seed")
    )


def _combine_aggregates(aggregates: Mapping[str, RunningAggregate]) -> list[Column]:
    return [agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]


def lookback_slice(time: Column, lookback_s: int) -> Column:
    """Return a row's slice for operations that look back at most `lookback_s` seconds."""
    return time_slice(time, max(lookback_s, 1) * _SLICE_PER_REACH)


def explode_lookback_slices(time: Column, lookback_s: int) -> Column:
    """Explode a row into the one or two slices whose lookback windows may include it."""
    return F.explode(
        F.sequence(
            lookback_slice(time, lookback_s),
            lookback_slice(time + lookback_s, lookback_s),
        )
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback_s: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`, a struct of `time` and `columns` from the key's previous row.

    The struct is null if that row is more than `lookback_s` seconds older. `time` is in epoch
    seconds and must be unique within a key, which bounds the size of a slice.
    """
    event_time = F.col(time)
    previous = F.col("previous")
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(time)
    return (
        rows.withColumn(SLICE, explode_lookback_slices(event_time, lookback_s))
        .withColumn("previous", F.lag(F.struct(time, *columns)).over(slice_window))
        .where(F.col(SLICE) == lookback_slice(event_time, lookback_s))
        .withColumn(
            "previous", F.when(event_time - previous[time] <= lookback_s, previous)
        )
    )


def label_runs(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add `run_start` by forward-filling `time` (epoch seconds) from the key's `opens_run` rows."""
    is_run_start = F.col("opens_run")
    start_time = F.when(is_run_start, F.col(time))
    labelled = aggregate_preceding(
        materialize(rows, "run-members").withColumn("_follows", ~is_run_start),
        keys,
        [time, "_follows"],
        time_slice(F.col(time), DAY),
        run_start=(F.max, start_time),
    )
    return labelled.withColumn("run_start", F.coalesce(start_time, "run_start")).drop(
        "_follows"
    )


def summarize_runs(
    rows: DataFrame, keys: Sequence[str], time: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Return the keys, `run_start`, `run_end`, `next_run_start` and aggregates for each run.

    `rows` must come from `with_previous` and include `opens_run`, true for each run's first row.
    Runs are partially aggregated per slice without a shuffle. The partial results are then merged
    by grouping on the start of the next run, which all parts of a run share.
    """
    event_time = F.col(time)
    aggregates = {
        "run_start": (F.min, event_time),
        "run_end": (F.max, event_time),
        **aggregates,
    }
    slice_window = cumulative_window(Window.partitionBy(*keys, SLICE).orderBy(time))
    partial_runs = (
        rows.withColumn(
            "_opened", F.max(F.when(F.col("opens_run"), event_time)).over(slice_window)
        )
        .groupBy(*keys, SLICE, "_opened")
        .agg(
            *(
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in aggregates.items()
            )
        )
    )
    linked_runs = aggregate_following(
        materialize(partial_runs, "run-pieces"),
        keys,
        ["run_start"],
        time_slice(F.col("run_start"), DAY),
        next_run_start=(F.min, F.col("_opened")),
    )
    return linked_runs.groupBy("next_run_start", *keys).agg(
        *_combine_aggregates(aggregates)
    )
