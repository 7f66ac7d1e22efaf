"""The bronze table: one envelope per publication, with the whole document as a VARIANT payload.

Loads are idempotent. Each one checks the table for existing keys and inserts only missing rows,
so an interrupted load can be retried safely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import as_payload, payload_entity_count
from snapflow.functions.times import utc_day
from snapflow.operators.rows import (
    prefilter_by_batch_time,
    deduplicate_by_key,
    keep_first,
    keep_last,
    prefilter_by_keys,
    force_shuffle_join,
    anti_join_stored,
)
from snapflow.plans.ingest.polls import (
    POLL_ORDER,
    changed_polls,
    deliveries,
    validate_polls,
    quarantine_polls,
)
from snapflow.session import cached, materialize, scratch_folder
from snapflow.sources.recordings import read_rows, read_table, table_path
from snapflow.sources.store import Store, Write, append, replace

BRONZE = "bronze"
LAST_DELIVERIES = "last_deliveries"

BLOB_KEY = ("blob_id", "data_id")
PUBLICATION_KEY = (*BLOB_KEY, "update_ts")

ENVELOPE_COMMENTS = {
    "update_ts": "The instant in the document's header.",
    "data_id": "The feed that published the document.",
    "blob_id": "The id under which the feed offered the document.",
    "payload": "The whole document.",
    "polled_at": "When the document was first fetched; null if it came from no poll.",
    "poll_id": "The poll that first fetched the document; null if it came from none.",
    "update_day": "The UTC date of update_ts. Filters on it skip whole folders.",
}


def update_day() -> Column:
    """Return the bronze partition column `update_day`, the UTC date of `update_ts`."""
    return utc_day(F.unix_seconds("update_ts")).alias("update_day")


def load_poll_log(spark: SparkSession, source: str, target: str) -> None:
    """Load the poll log at `source` into the bronze table at `target`, skipping unchanged blobs."""
    load_changed_polls(read_rows(spark, source, "feed_polls"), Store(spark, target))


def load_changed_polls(polls: DataFrame, store: Store) -> None:
    """Append an envelope for each poll whose feed changed, and quarantine invalid polls.

    Change detection uses only the validation results. Most polls fetch a duplicate body, so the
    bodies of changed polls are joined back on their SHA-256 digest, shuffling each distinct body
    once. The last delivery per feed is persisted so that a log can be loaded incrementally.
    """
    digest = F.unhex(F.sha2("feed_body", 256))
    validated = (
        validate_polls(polls)
        .withColumn("digest", digest)
        .drop("meta_body", "feed_body")
    )
    validation_results = materialize(
        deduplicate_by_key(validated, ["poll_id"]), "verdicts"
    )
    delivered = deliveries(validation_results)
    if LAST_DELIVERIES in store:
        previous_deliveries = store.read(LAST_DELIVERIES).withColumn(
            "is_good", F.lit(False)
        )
        delivered = delivered.unionByName(previous_deliveries)
    changed = filter_new_rows(
        changed_polls(delivered), store, ["poll_id"], times_of=validation_results
    )
    changed = materialize(changed, "changed-polls")
    candidate_bodies = prefilter_by_keys(polls, changed, ["poll_id"]).select(
        digest.alias("digest"), "feed_body"
    )
    bodies = deduplicate_by_key(candidate_bodies, ["digest"])
    store.commit(
        append_envelopes(
            changed.join(force_shuffle_join(bodies), "digest"), "feed_body"
        ),
        quarantine_polls(validation_results),
        replace(LAST_DELIVERIES, keep_last(delivered, ["data_id"], *POLL_ORDER)),
    )


def merge_polls(
    polls: DataFrame, store: Store, key: Sequence[str] = PUBLICATION_KEY
) -> None:
    """Insert the first valid poll for each new `key`, and quarantine invalid polls.

    With `PUBLICATION_KEY`, a blob id reused with a different header timestamp is inserted again.
    `BLOB_KEY` prevents this, but requires scanning the stored keys in every date partition.
    """
    # Give each invalid poll its own key, so one pass deduplicates valid polls and keeps the rest.
    validated = validate_polls(polls).withColumn(
        "fault", F.when(F.isnotnull("reason"), F.col("poll_id"))
    )
    with cached(keep_first(validated, [*key, "fault"], *POLL_ORDER)) as deduplicated:
        valid_polls = deduplicated.where("reason IS NULL")
        new_polls = filter_new_rows(
            valid_polls,
            store,
            key,
            times_of=valid_polls if "update_ts" in key else None,
        )
        store.commit(
            append_envelopes(new_polls, "feed_body"), quarantine_polls(deduplicated)
        )


def adopt_envelopes(envelopes: DataFrame, store: Store) -> None:
    """Import envelopes with string payloads from another collector, skipping duplicate blobs."""
    new_envelopes = filter_new_rows(
        deduplicate_by_key(envelopes, BLOB_KEY), store, BLOB_KEY
    )
    store.commit(append_envelopes(new_envelopes, "payload"))


def compact_envelopes(envelopes: DataFrame, store: Store) -> None:
    """Overwrite bronze with `envelopes`, deduplicated by blob and partitioned by feed and day.

    `envelopes` may be the store's own table, which stays readable until the new one is complete.
    """
    partition_columns = ["data_id", "update_day"]
    deduplicated = keep_first(
        _with_poll_columns(envelopes), BLOB_KEY, "update_ts", *POLL_ORDER
    )
    store.commit(
        replace(
            BRONZE,
            _to_rebalanced_envelopes(deduplicated, "payload", partition_columns),
            partition_columns,
        )
    )


def filter_new_rows(
    df: DataFrame, store: Store, key: Sequence[str], times_of: DataFrame | None = None
) -> DataFrame:
    """Return rows whose key is not in the bronze table, without reading stored payloads.

    If `times_of` is given, scan only the time ranges that contain its `update_ts` values.
    """
    if BRONZE not in store:
        return df
    stored = store.read(BRONZE)
    if times_of is not None:
        stored = prefilter_by_batch_time(stored, times_of)
    return anti_join_stored(df, stored, key)


def append_envelopes(df: DataFrame, payload_column: str) -> Write:
    """Build a write that appends `df` to bronze, using `payload_column` as the envelope payload."""
    return append(
        BRONZE,
        _to_rebalanced_envelopes(
            _with_poll_columns(df), payload_column, ["update_day"]
        ),
        ["update_day"],
    )


def register_bronze_view(store: Store, name: str) -> None:
    """Register the store's bronze table in the catalog as `name` for SQL access."""
    description = "Each publication of a feed once, as it was published."
    store.name_table(BRONZE, name, description, ENVELOPE_COMMENTS)


def list_envelopes(store: Store) -> DataFrame:
    """Return the bronze table with `entity_count` in place of `payload`."""
    with_counts = store.read(BRONZE).withColumn(
        "entity_count", payload_entity_count("payload")
    )
    return with_counts.drop("payload")


def _with_poll_columns(df: DataFrame) -> DataFrame:
    """Add null `poll_id` and `polled_at` columns to envelopes that did not come from a poll."""
    if "poll_id" in df.columns:
        return df
    null_value = F.lit(None)
    return df.withColumns(
        {
            "polled_at": null_value.cast("timestamp"),
            "poll_id": null_value.cast("bigint"),
        }
    )


def _to_rebalanced_envelopes(
    df: DataFrame, payload_column: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Build envelopes, rebalanced so small partitions write one file and large ones span tasks."""
    payload = as_payload(df, payload_column).alias("payload")
    return (
        df.select("update_ts", "data_id", "blob_id", payload, *POLL_ORDER, update_day())
        .hint("rebalance", *partition_columns)
        .sortWithinPartitions(
            *dict.fromkeys([*partition_columns, "data_id", "update_ts"])
        )
    )


def ingest_polls_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load changed publications from the poll log into a new bronze table and list them."""
    target = scratch_folder(spark, "bronze")
    load_poll_log(spark, table_path(data_dir, "feed_polls"), target)
    envelopes = list_envelopes(Store(spark, target))
    return envelopes.select(
        "poll_id", "data_id", "blob_id", "update_ts", "entity_count"
    )


def ingest_resume_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the poll log into an earlier collector's envelopes and return existing and new rows."""
    store = Store.scratch(spark, "bronze")
    adopt_envelopes(read_table(spark, data_dir, "bronze_envelopes"), store)
    merge_polls(read_table(spark, data_dir, "feed_polls"), store, BLOB_KEY)
    origin = F.when(F.isnull("poll_id"), "stored").otherwise("added").alias("origin")
    return list_envelopes(store).select(
        "data_id", "blob_id", origin, "poll_id", "update_ts", "entity_count"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the recorded envelopes, and return statistics per feed and day."""
    envelopes = read_table(spark, data_dir, "bronze_envelopes")
    store = Store.scratch(spark, "bronze")
    compact_envelopes(envelopes, store)
    stats_before = envelopes.groupBy("data_id", update_day()).agg(
        F.count("*").alias("rows_before")
    )
    stats_after = (
        list_envelopes(store)
        .groupBy("data_id", "update_day")
        .agg(
            F.count("*").alias("rows_after"),
            F.min("update_ts").alias("first_update_ts"),
            F.max("update_ts").alias("last_update_ts"),
            F.sum("entity_count").alias("entities"),
        )
    )
    return stats_before.join(stats_after, ["data_id", "update_day"])
