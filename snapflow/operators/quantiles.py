"""Exact discrete quantiles. When two values qualify, the lower one is returned."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.operators.rows import join_null_safe
from snapflow.session import materialize


def integer_quantile(column: str, quantile: float) -> Column:
    """Aggregate integers to the smallest value with cumulative distribution at least `quantile`.

    Keeps a count per distinct value in memory, so use it only for columns with a bounded range.
    """
    return F.expr(
        f"percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY `{column}`)"
    ).cast("bigint")


def lower_medians(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    bin_width: float,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return each measure's lower median and a row count for each condition in `counts`, per key.

    Measures must be non-null and share one numeric type, but can have any range. Value counts are
    summed into bins of `bin_width` to locate the bin containing the median, and only that bin is
    searched. This avoids holding all of a group's distinct values in one task.
    """
    group_keys = [*keys, "_measure"]
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        rows.select(
            "*", F.posexplode(F.array(*measures.values())).alias("_measure", "_value")
        )
        .groupBy(*group_keys, "_value")
        .agg(
            F.count("*").alias("_count"),
            *(F.count_if(condition).alias(name) for name, condition in counts.items()),
        )
        .withColumn("_bin", F.floor(F.col("_value") / bin_width))
    )
    histogram = materialize(histogram, "histogram")
    median_bins = (
        histogram.groupBy(*group_keys, "_bin")
        .agg(*(F.sum(name).alias(name) for name in ("_count", *counts)))
        .withColumns(
            {
                "_below": F.sum("_count").over(group_window.orderBy("_bin"))
                - F.col("_count"),
                "_total": F.sum("_count").over(group_window),
                **{name: F.sum(name).over(group_window) for name in counts},
            }
        )
        .where("2 * _below < _total AND 2 * (_below + _count) >= _total")
        .drop("_count")
    )
    median_candidates = (
        join_null_safe(histogram.drop(*counts), median_bins, [*group_keys, "_bin"])
        .withColumn("_in_bin", F.sum("_count").over(group_window.orderBy("_value")))
        .where("2 * (_below + _in_bin) >= _total")
    )
    return median_candidates.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in counts),
        *(
            F.min(F.when(F.col("_measure") == position, F.col("_value"))).alias(name)
            for position, name in enumerate(measures)
        ),
    )
