"""Validate the poll log, quarantine failed polls and detect blob changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from snapflow.functions.documents import diagnostic_sample, parse_header, parse_object
from snapflow.functions.times import HOUR, epoch_instant, time_slice
from snapflow.operators.ordered import SLICE, aggregate_preceding
from snapflow.operators.rows import deduplicate_by_key, evaluate_once
from snapflow.sources.recordings import read_table
from snapflow.sources.store import Store, Write, upsert

REJECTED_POLLS = "rejected_polls"
POLL_ORDER = ("polled_at", "poll_id")

# Parse blobId as VARIANT, since a string schema would also accept numeric values.
_METADATA_SCHEMA = StructType().add("blobId", VariantType())


def poll_hour() -> Column:
    """Return the poll time as whole hours since the Unix epoch."""
    return time_slice(F.unix_seconds("polled_at"), HOUR)


def validate_polls(polls: DataFrame) -> DataFrame:
    """Add `blob_id`, `update_ts` (header timestamp), `reason` (first failed check) and `sample`.

    A poll is valid if `reason` is null. A document with no entities is valid and represents an
    empty feed. `sample` holds the start of the invalid response body. Supports streaming input.
    """
    blob_id = F.col("meta.blobId")
    header_ts = F.col("document.header.timestamp")
    has_blob_id = (F.schema_of_variant(blob_id) == "STRING") & (
        blob_id.cast("string") != ""
    )
    reason = (
        F.when(_is_failed_status(F.col("meta_status")), "meta_fetch_failed")
        .when(F.isnull("blob_id"), "missing_blob_id")
        .when(_is_failed_status(F.col("feed_status")), "feed_fetch_failed")
        .when(F.isnull("document"), "bad_json")
        .when(F.isnull(header_ts), "missing_header_ts")
        .when(F.isnull("update_ts"), "bad_header_ts")
    )
    is_metadata_error = F.col("reason").isin("meta_fetch_failed", "missing_blob_id")
    response_body = F.when(is_metadata_error, F.col("meta_body")).otherwise(
        F.col("feed_body")
    )
    parsed = evaluate_once(
        polls,
        meta=parse_object(F.col("meta_body"), _METADATA_SCHEMA),
        document=parse_header(F.col("feed_body")),
    )
    return (
        parsed.withColumn("blob_id", F.when(has_blob_id, blob_id.cast("string")))
        .withColumn("update_ts", epoch_instant(header_ts))
        .withColumn("reason", reason)
        .withColumn(
            "sample", F.when(F.isnotnull("reason"), diagnostic_sample(response_body))
        )
        .drop("meta", "document")
    )


def _is_failed_status(status: Column) -> Column:
    return status.isNull() | (status >= 400)


def quarantine_polls(validated_polls: DataFrame) -> Write:
    """Build an idempotent upsert of failed polls into the quarantine table, keyed by `poll_id`."""
    rejected = validated_polls.where("reason IS NOT NULL").select(
        "poll_id", "data_id", "polled_at", "reason", "sample"
    )
    return upsert(
        REJECTED_POLLS, deduplicate_by_key(rejected, ["poll_id"]), ["poll_id"]
    )


def deliveries(validated_polls: DataFrame) -> DataFrame:
    """Return polls that delivered their blob, replacing `reason` and `sample` with `is_good`.

    A document with no header timestamp is invalid but counts as delivered, since a retry would not
    help. After any other failure, the next poll retries the blob.
    """
    delivered = validated_polls.where("reason IS NULL OR reason = 'missing_header_ts'")
    return delivered.withColumn("is_good", F.isnull("reason")).drop("reason", "sample")


def changed_polls(delivered: DataFrame) -> DataFrame:
    """Filter `deliveries` to valid polls whose blob differs from the feed's previous delivery.

    For example, blobs A A B A yield A B A. Duplicate rows are skipped like any unchanged poll.
    """
    prev_agg = (F.max, F.struct(*POLL_ORDER, "blob_id"))
    with_prev = aggregate_preceding(
        delivered, ["data_id"], POLL_ORDER, poll_hour(), previous=prev_agg
    )
    changed = with_prev.where("is_good AND NOT blob_id <=> previous.blob_id")
    return changed.drop("previous", SLICE)


def poll_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed polls with their first error and a sample, and return the stored table."""
    polls = read_table(spark, data_dir, "feed_polls")
    store = Store.scratch(spark, "poll-quarantine")
    store.commit(quarantine_polls(validate_polls(polls)))
    return store.read(REJECTED_POLLS)
