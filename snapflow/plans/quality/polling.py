"""Polling quality reports: availability, outages, collection latency and blob ID conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import HOUR, seconds_between
from snapflow.operators.ordered import aggregate_following
from snapflow.plans.ingest.bronze import PUBLICATION_KEY, update_day
from snapflow.plans.ingest.polls import POLL_ORDER, validate_polls, poll_hour
from snapflow.session import materialize
from snapflow.sources.recordings import read_table


def summarize_hourly_health(validated_polls: DataFrame) -> DataFrame:
    """Summarize total polls, valid polls, publications and data age per feed and UTC hour."""
    is_valid = F.isnull("reason")
    polls = validated_polls.select(
        "poll_id",
        "data_id",
        F.timestamp_seconds(poll_hour() * HOUR).alias("hour_start"),
        F.when(is_valid, F.col("blob_id")).alias("blob_id"),
        F.when(is_valid, seconds_between("update_ts", "polled_at")).alias("age_s"),
    ).distinct()
    return polls.groupBy("data_id", "hour_start").agg(
        F.count("*").alias("polls"),
        F.count("age_s").alias("good_polls"),
        F.count_distinct("blob_id").alias("publications"),
        F.avg("age_s").alias("mean_age_s"),
        F.max("age_s").alias("max_age_s"),
    )


def find_outages(validated_polls: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return each feed's runs of at least `min_failures` failed polls, with their recovery times.

    Consecutive failures share the same next valid poll, which is used as the grouping key.
    """
    sort_key = F.struct(*POLL_ORDER)
    outcomes = validated_polls.select(
        "data_id", *POLL_ORDER, F.isnull("reason").alias("is_good")
    )
    with_recovery = aggregate_following(
        materialize(outcomes.distinct(), "poll-outcomes"),
        ["data_id"],
        POLL_ORDER,
        poll_hour(),
        recovery=(F.min, F.when(F.col("is_good"), sort_key)),
    )
    return (
        with_recovery.where("NOT is_good")
        .groupBy("data_id", "recovery")
        .agg(
            F.min(sort_key).poll_id.alias("first_poll_id"),
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("last_failed_at"),
            F.count("*").alias("failed_polls"),
        )
        .where(F.col("failed_polls") >= min_failures)
        .withColumn("recovered_at", F.col("recovery.polled_at"))
        .drop("recovery")
    )


def summarize_daily_delay(validated_polls: DataFrame) -> DataFrame:
    """Summarize the latency from publication to first valid poll, per feed and UTC day.

    `repeat_polls` counts valid polls that refetched a publication. A shorter polling interval
    reduces latency at the cost of more repeat polls.
    """
    publications = (
        validated_polls.where("reason IS NULL")
        .groupBy(*PUBLICATION_KEY)
        .agg(
            seconds_between("update_ts", F.min("polled_at")).alias("delay_s"),
            (F.count_distinct("poll_id") - 1).alias("repeat_polls"),
        )
    )
    return publications.groupBy("data_id", update_day()).agg(
        F.count("*").alias("publications"),
        F.sum("repeat_polls").alias("repeat_polls"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    )


def find_conflicting_blobs(downloads: DataFrame) -> DataFrame:
    """Return blobs whose content differs between downloads.

    Skipping known blobs assumes they are immutable, and these violate that assumption. Contents
    are compared by SHA-256 hash to avoid shuffling the raw bytes.
    """
    size_bytes = F.length("feed_bytes")
    return (
        downloads.where("feed_bytes IS NOT NULL")
        .groupBy("data_id", "blob_id")
        .agg(
            F.count("*").alias("downloads"),
            F.count_distinct(F.sha2("feed_bytes", 256)).alias("contents"),
            F.min(size_bytes).alias("min_bytes"),
            F.max(size_bytes).alias("max_bytes"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where("contents > 1")
    )


def _read_validated_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_polls(read_table(spark, data_dir, "feed_polls"))


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's hourly availability and freshness."""
    return summarize_hourly_health(_read_validated_polls(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages of two or more consecutive failed polls and when each feed recovered."""
    return find_outages(_read_validated_polls(spark, data_dir))


def collection_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily collection latency and repeat poll count."""
    return summarize_daily_delay(_read_validated_polls(spark, data_dir))


def blob_content_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blob IDs for which a feed served more than one distinct payload."""
    return find_conflicting_blobs(read_table(spark, data_dir, "feed_downloads"))
