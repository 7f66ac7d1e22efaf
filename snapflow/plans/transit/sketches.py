"""Approximate distinct counts and quantiles using compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import LOCAL_ZONE
from snapflow.operators.entities import vehicle_entities, with_service_day
from snapflow.operators.rows import deduplicate_by_key
from snapflow.sources.recordings import read_table
from snapflow.sources.store import Store, replace

DAILY_FLEET = "daily_fleet_summaries"

_SKETCH_COLUMNS = ("vehicles", "trips", "history_keys")
# HyperLogLog with 2**14 registers has a standard error of about 0.8 percent.
_REGISTER_BITS = 14

_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def daily_fleet_summaries(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the exact entity count and an HLL sketch of each ID type per feed and service day.

    Duplicates do not affect sketches, so only the per-snapshot entity counts are deduplicated.
    """
    # Hash IDs because sketches skip empty strings. Hashes skip nulls, so the pair adds a null flag.
    id_hashes = (
        F.when(F.isnotnull("vehicle_id"), F.xxhash64("vehicle_id")),
        F.when(F.isnotnull("trip_id"), F.xxhash64("trip_id")),
        F.xxhash64("trip_id", F.isnull("trip_id"), "vehicle_id"),
    )
    sketch_aggs = (
        F.hll_sketch_agg(id_hash, _REGISTER_BITS).alias(name)
        for name, id_hash in zip(_SKETCH_COLUMNS, id_hashes)
    )
    group_keys = ["data_id", "service_day"]
    dated_snapshots = with_service_day(snapshots, zone)
    daily_sketches = (
        vehicle_entities(dated_snapshots, "trip_id", "vehicle_id")
        .groupBy(group_keys)
        .agg(*sketch_aggs)
    )
    return (
        dated_snapshots.select(
            *group_keys, "version", F.array_size("entity.id").alias("entities")
        )
        .distinct()
        .groupBy(group_keys)
        .agg(F.sum("entities").alias("entities"))
        .join(daily_sketches, group_keys)
    )


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per feed for each day, month and 'all'."""
    day = F.col("service_day").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("data_id", "period")
        .agg(
            F.sum("entities").alias("entities"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def estimate_report_age_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quantiles of report age at publication, per feed."""
    age = F.col("version") - F.col("report_time")
    quantiles = F.percentile_approx(age, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        vehicle_entities(deduplicate_by_key(snapshots), "report_time")
        .where("report_time IS NOT NULL")
        .groupBy("data_id")
        .agg(
            F.count("*").alias("reports"),
            F.min(age).alias("min_age_s"),
            F.max(age).alias("max_age_s"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_distinct_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries and use them to estimate distinct vehicles and trips per period."""
    store = Store.scratch(spark, "summaries")
    summaries = daily_fleet_summaries(read_table(spark, data_dir, "vehicle_snapshots"))
    store.commit(replace(DAILY_FLEET, summaries))
    return estimate_distinct_by_period(store.read(DAILY_FLEET))


def approx_report_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of vehicle report age at publication."""
    return estimate_report_age_quantiles(
        read_table(spark, data_dir, "vehicle_snapshots")
    )
