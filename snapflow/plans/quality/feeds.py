"""Data quality reports on feed completeness, timeliness and validity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length
from snapflow.functions.geo import is_valid_position
from snapflow.functions.times import LOCAL_ZONE, local_day, seconds_between, utc_day
from snapflow.operators.entities import (
    POSITION,
    trip_entities,
    vehicle_entities,
    with_service_day,
)
from snapflow.operators.history import flag_late
from snapflow.operators.quantiles import integer_quantile
from snapflow.operators.rows import SNAPSHOT_KEY
from snapflow.sources.recordings import SNAPSHOT_TABLES, read_table
from snapflow.sources.registry import with_agency

# Maximum seconds a report timestamp may be ahead of its snapshot before it is flagged.
CLOCK_SKEW_TOLERANCE_S = 60


def audit_registry(feeds: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return each registered or stored feed's status and its lag behind the freshest feed."""
    feed_stats = envelopes.groupBy("data_id").agg(
        F.count_distinct("blob_id").alias("publications"),
        F.max("update_ts").alias("last_update_ts"),
    )
    max_update_ts = envelopes.agg(F.max("update_ts")).scalar()
    status = (
        F.when(F.isnull("feed_kind"), "unregistered")
        .when(F.isnull("publications"), "silent")
        .otherwise("present")
    )
    return feeds.join(feed_stats, "data_id", "full").select(
        "data_id",
        "agency_id",
        "feed_kind",
        status.alias("status"),
        F.zeroifnull("publications").alias("publications"),
        "last_update_ts",
        F.floor(seconds_between("last_update_ts", max_update_ts)).alias("behind_s"),
    )


def summarize_daily_delivery(snapshots_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize duplicate, empty and late snapshots and version gaps per kind, feed and UTC day.

    A day has at most 86,400 versions and a few hundred distinct gaps, which bounds the window
    partition size and the cost of the exact median.
    """
    is_empty = (list_length("entity.id") == 0).alias("is_empty")
    deliveries = (
        snapshots.select(
            *SNAPSHOT_KEY, F.lit(kind).alias("feed_kind"), "landed_at", is_empty
        )
        for kind, snapshots in snapshots_by_kind.items()
    )
    versions = (
        reduce(DataFrame.union, deliveries)
        .groupBy(*SNAPSHOT_KEY, "feed_kind", "landed_at", "is_empty")
        .agg(F.count("*").alias("copies"))
    )
    version = F.col("version")
    feed_day_key = ["feed_kind", "data_id", "utc_day"]
    prev_version = F.lag(version).over(
        Window.partitionBy(feed_day_key).orderBy(version)
    )
    return (
        flag_late(versions, ["feed_kind", "data_id"])
        .withColumn("utc_day", utc_day(version))
        .withColumn("gap", version - prev_version)
        .groupBy(feed_day_key)
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("snapshots"),
            F.count_if("is_empty").alias("empty_snapshots"),
            F.count_if("is_late").alias("late_snapshots"),
            integer_quantile("gap", 0.5).alias("median_gap_s"),
            F.max("gap").alias("max_gap_s"),
        )
    )


def summarize_field_quality(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count the entities that fail each quality check, per vehicle feed and service day.

    Duplicate snapshots are included in the aggregation and the totals are then divided by the
    number of copies, so only counts are shuffled.
    """
    no_position = F.isnull("vehicle_latitude") | F.isnull("vehicle_longitude")
    checks = {
        "entities": F.lit(True),
        "no_trip": F.isnull("trip_id"),
        "no_vehicle": F.isnull("vehicle_id"),
        "id_differs": F.col("entity_id") != F.col("trip_id"),
        "bad_time": F.isnull("report_time"),
        "future_time": F.col("report_time") - F.col("version") > CLOCK_SKEW_TOLERANCE_S,
        "no_position": no_position,
        "bad_position": ~(no_position | is_valid_position(POSITION)),
    }
    return (
        vehicle_entities(
            snapshots, "entity_id", "trip_id", "vehicle_id", "report_time", *POSITION
        )
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.count_if(F.col("entity_index") == 0).alias("copies"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .groupBy("data_id", local_day(F.col("version"), zone).alias("service_day"))
        .agg(
            *(
                F.sum(F.floor(F.try_divide(name, "copies"))).alias(name)
                for name in checks
            )
        )
    )


def find_stale_reports(snapshots: DataFrame, max_age_s: int = 90) -> DataFrame:
    """Return vehicle reports still present in a feed more than `max_age_s` after they were sent."""
    age_s = F.col("version") - F.unix_seconds("position_update_ts")
    return (
        vehicle_entities(snapshots, "vehicle_id", "position_update_ts")
        .where(F.isnotnull("vehicle_id") & (age_s > max_age_s))
        .groupBy("data_id", "vehicle_id", "position_update_ts")
        .agg(
            F.count_distinct("version").alias("stale_snapshots"),
            F.min("version").alias("first_stale_version"),
            F.max(age_s).alias("max_age_s"),
        )
    )


def compute_trip_coverage(
    vehicle_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    feeds: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Count trips found in the vehicle feed, the trip feed or both, per agency and service day."""

    def enrich_snapshots(snapshots: DataFrame, is_position: bool) -> DataFrame:
        enriched = with_service_day(with_agency(snapshots, feeds), zone)
        return enriched.withColumn("is_position", F.lit(is_position))

    has_position = F.col("located")
    has_trip_update = F.col("predicted")
    matched_count = F.count_if(has_position & has_trip_update)
    return (
        vehicle_entities(enrich_snapshots(vehicle_snapshots, True), "trip_id")
        .unionByName(trip_entities(enrich_snapshots(trip_snapshots, False), "trip_id"))
        .groupBy("agency_id", "service_day", "trip_id")
        .agg(
            F.some("is_position").alias("located"),
            (~F.every("is_position")).alias("predicted"),
        )
        .where("trip_id IS NOT NULL")
        .groupBy("agency_id", "service_day")
        .agg(
            matched_count.alias("in_both"),
            F.count_if(~has_trip_update).alias("positions_only"),
            F.count_if(~has_position).alias("updates_only"),
            F.try_divide(matched_count, F.count_if(has_trip_update)).alias(
                "tracked_share"
            ),
        )
    )


def feed_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds have no data, are unregistered or are lagging."""
    feeds = read_table(spark, data_dir, "feeds")
    return audit_registry(feeds, read_table(spark, data_dir, "bronze_envelopes"))


def snapshot_delivery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily cadence and its duplicate, empty and out-of-order snapshots."""
    return summarize_daily_delivery(
        {
            kind: read_table(spark, data_dir, table)
            for kind, table in SNAPSHOT_TABLES.items()
        }
    )


def vehicle_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of missing IDs and invalid times and coordinates per vehicle feed."""
    return summarize_field_quality(read_table(spark, data_dir, "vehicle_snapshots"))


def stale_vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale vehicle reports that a feed kept publishing long after they were sent."""
    return find_stale_reports(read_table(spark, data_dir, "vehicle_snapshots"))


def trip_coverage_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily trip overlap between each agency's vehicle feed and trip feed."""
    return compute_trip_coverage(
        read_table(spark, data_dir, "vehicle_snapshots"),
        read_table(spark, data_dir, "trip_snapshots"),
        read_table(spark, data_dir, "feeds"),
    )
