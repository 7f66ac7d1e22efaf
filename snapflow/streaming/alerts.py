"""Rider notices from service alert feeds, deduplicated by alert and headline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.entities import alert_entities
from snapflow.operators.rows import (
    join_null_safe,
    keep_first,
    prefilter_by_keys,
    force_shuffle_join,
)
from snapflow.sources.recordings import BATCH_BYTES, stream_rows
from snapflow.sources.store import Store, append
from snapflow.streaming.replay import replay
from snapflow.streaming.runner import write_stream_to_store

NOTICES = "notices"

_ALERT_KEY = ["alert_id", "data_id"]
_HEADLINE_KEY = [*_ALERT_KEY, "headline"]
_ARRIVAL_ORDER = ["landed_at", "version", "entity_index"]


def send_notices(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Append a row to `notices` when an alert first appears and when it gets a new headline."""
    snapshots_df = stream_rows(spark, source, "alert_snapshots", batch_bytes)
    alerts_df = alert_entities(snapshots_df, "alert_id", "headers")
    headline = F.get("headers", 0).text
    listings = (
        alerts_df.where("alert_id IS NOT NULL")
        .withColumn("headline", headline)
        .drop("headers")
    )
    write_stream_to_store(listings, target, append_notices, until_drained)


def append_notices(listings: DataFrame, store: Store) -> None:
    """Append the first occurrence of each alert headline, deduplicating against the target table.

    Spark's streaming deduplication keeps an arbitrary row from a batch rather than the earliest.
    Existing notices are prefiltered to the batch's alerts to limit the shuffle.
    """
    headlines_df = keep_first(listings, _HEADLINE_KEY, *_ARRIVAL_ORDER)
    first_seen_df = keep_first(listings, _ALERT_KEY, *_ARRIVAL_ORDER)
    if NOTICES in store:
        sent_df = force_shuffle_join(
            prefilter_by_keys(store.read(NOTICES), first_seen_df, _ALERT_KEY)
        )
        headlines_df = join_null_safe(headlines_df, sent_df, _HEADLINE_KEY, "left_anti")
        first_seen_df = first_seen_df.join(
            sent_df.where("notice = 'new'"), _ALERT_KEY, "left_anti"
        )
    new_alerts_df = first_seen_df.select(*_HEADLINE_KEY, F.lit("new").alias("notice"))
    notices_df = (
        join_null_safe(headlines_df, new_alerts_df, _HEADLINE_KEY, "left")
        .fillna("reworded", ["notice"])
        .select("data_id", "alert_id", "headline", "notice", "version", "landed_at")
    )
    store.commit(append(NOTICES, notices_df))


def stream_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded alert snapshots in arrival order and return the resulting notices."""
    return replay(spark, data_dir, ["alert_snapshots"], send_notices).read(NOTICES)
