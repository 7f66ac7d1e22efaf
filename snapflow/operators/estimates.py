"""Robust per-group estimates that fall back to coarser groups when data is sparse."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.operators.rows import join_null_safe
from snapflow.session import materialize

# Targets are binned in 1% steps on a log scale, so even extreme values need only a few thousand bins.
_STEPS_PER_LOG_UNIT = 100
_MIN_TARGET = 1e-3


@dataclass(frozen=True)
class ShrunkenMedians:
    """Medians of a positive target over hierarchical groups, each shrunk toward its parent group.

    Groups are keyed by the prefixes of `levels`, from global to most granular. Medians minimise
    absolute error and are robust to outliers. The model is the `groups` table, applied by joins.
    """

    levels: Sequence[str]
    groups: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, target: Column, levels: Sequence[str], prior: float
    ) -> Self:
        """Fit the model in a single pre-aggregated pass.

        A group of `n` examples gets the weight `n / (n + prior)`, so large groups stay close to
        their own median and unseen groups fall back to the parent's estimate.
        """
        log_bin = F.rint(
            F.ln(F.greatest(target, F.lit(_MIN_TARGET))) * _STEPS_PER_LOG_UNIT
        )
        histogram = examples.groupBy(*levels, log_bin.alias("step")).count()
        median_bin = F.percentile("step", 0.5, frequency=F.col("count"))
        groups = histogram.rollup(*levels).agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("_depth"),
            F.exp(median_bin / _STEPS_PER_LOG_UNIT).alias("_median"),
            (F.sum("count") / (F.sum("count") + prior)).alias("_weight"),
        )
        return cls(levels, materialize(groups, "medians"))

    def predict(self, df: DataFrame, output_col: str, default: float) -> DataFrame:
        """Add the estimate as `output_col`, using `default` if there were no training examples."""
        global_median = self.groups.where("_depth = 0").agg(F.max("_median")).scalar()
        df = df.withColumn(output_col, F.coalesce(global_median, F.lit(default)))
        shrunken_median = F.col(output_col) + F.col("_weight") * (
            F.col("_median") - F.col(output_col)
        )
        for depth in range(1, len(self.levels) + 1):
            keys = self.levels[:depth]
            groups = self.groups.where(F.col("_depth") == depth).select(
                *keys, "_median", "_weight"
            )
            df = (
                join_null_safe(df, groups, keys, "left")
                .withColumn(output_col, F.coalesce(shrunken_median, output_col))
                .drop("_median", "_weight")
            )
        return df
