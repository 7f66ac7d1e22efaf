"""Common DataFrame helpers for deduplication, joins and filtering."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.functions.times import DAY, HOUR, time_slice

# Sorts resolve most comparisons using a prefix of the first column, so this and all other composite
# keys list the highest-cardinality column first.
SNAPSHOT_KEY = ["version", "data_id"]

MAX_BROADCAST_HASHES = 1_000_000

_MAX_TIME_GAPS = 15


def keep_first(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark plans this as a group limit on both sides of the shuffle: every input partition sends at
    most one row per key, however many rows the key has.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def keep_last(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the highest `order_by` values per key. Nulls sort lowest."""
    return keep_first(rows, keys, *map(F.desc, order_by))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Return one row per key, assuming rows with the same key are duplicates.

    Unlike `dropDuplicates`, this lets Spark prune nested fields all the way down to the scan.
    """
    return keep_first(rows, keys, keys[-1])


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator to prevent re-evaluation.

    Spark copies a projected expression into every filter that it pushes below the projection. It
    cannot push those filters below a generator, so each document is parsed only once.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def columns_with_comments(comments: Mapping[str, str]) -> list[Column]:
    """Return the named columns with comment metadata, shown by `DESCRIBE` and stored in Parquet."""
    return [
        F.col(name).alias(name, metadata={"comment": text})
        for name, text in comments.items()
    ]


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *extra_conditions: Column,
) -> DataFrame:
    """Join on `keys` using null-safe equality, plus any extra conditions."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, *extra_conditions], how
    )
    return joined.drop(*right_keys.values())


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides of the join are shuffled.

    Spark estimates sizes from compressed files and assumes one element per array, so it would
    otherwise broadcast documents and unnested entities that are far too large.
    """
    return rows.hint("merge")


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Let adaptive query execution (AQE) split skewed keys in a join with this aggregate.

    AQE only does so when both sides come directly from a shuffle. The coalesce discards the known
    output partitioning to force that shuffle. It does not merge any partitions.
    """
    return aggregated.coalesce(2**31 - 1)


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in `stored`. That table grows, so it is never broadcast."""
    return rows.join(force_shuffle_join(stored), list(keys), "left_anti")


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in `lookup` before shuffling. Matches are always kept.

    Broadcasts one 64-bit hash per lookup row. Above `MAX_BROADCAST_HASHES` rows the filter is
    skipped, so callers must not rely on it for correctness.
    """
    if lookup.count() > MAX_BROADCAST_HASHES:
        return rows
    hashes = F.broadcast(lookup.select(F.xxhash64(*keys).alias("_wanted")))
    return rows.join(hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def prefilter_by_batch_time(
    stored: DataFrame, batch: DataFrame, tolerance_s: int = 0
) -> DataFrame:
    """Prune most stored rows whose `update_ts` is not within `tolerance_s` of a batch timestamp.

    The hours covered by the batch become literal predicates on the partition column `update_day`
    and a few `update_ts` ranges. These are pushed down to the scan, so the cost scales with the
    batch rather than the table.
    """
    epoch_s = F.unix_seconds("update_ts")
    by_hour = batch.where(epoch_s.isNotNull()).groupBy(time_slice(epoch_s, HOUR))
    bounds = by_hour.agg(F.min(epoch_s) - tolerance_s, F.max(epoch_s) + tolerance_s)
    if not (spans := sorted((low, high) for _, low, high in bounds.collect())):
        return stored.limit(0)
    days = sorted({bound // DAY for span in spans for bound in span})
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    range_predicates = (
        f"update_ts >= timestamp_seconds({spans[start][0]})"
        f" AND update_ts < timestamp_seconds({spans[stop - 1][1] + 1})"
        for start, stop in pairwise(
            [0, *sorted(widest_gaps[:_MAX_TIME_GAPS]), len(spans)]
        )
    )
    dates = ", ".join(f"date_from_unix_date({day})" for day in days)
    return stored.where(f"update_day IN ({dates})").where(" OR ".join(range_predicates))
