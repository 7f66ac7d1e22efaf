"""Streaming jobs on the poll log: bronze ingestion and stalled feed detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import seconds_between
from snapflow.operators.rows import prefilter_by_batch_time
from snapflow.plans.ingest.bronze import list_envelopes, merge_polls, update_day
from snapflow.plans.ingest.polls import validate_polls
from snapflow.session import cached
from snapflow.sources.recordings import BATCH_BYTES, stream_rows
from snapflow.sources.store import Store, append, upsert
from snapflow.streaming.replay import replay
from snapflow.streaming.runner import write_stream_to_store

GOOD_POLLS = "good_polls"
STALLS = "stalls"
# Twice a feed's typical publication interval.
STALL_AFTER_S = 60


def collect_polls(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Stream polls from `source` into the bronze table at `target`, deduplicated by publication.

    Deduplication runs against the table itself, so a publication counts as seen exactly when it is
    persisted, no state accumulates in memory, and no watermark can drop an old header timestamp.
    """
    polls = stream_rows(spark, source, "feed_polls", batch_bytes)
    write_stream_to_store(polls, target, merge_polls, until_drained)


def watch_stalls(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Maintain the `stalls` table of header timestamps served for longer than `STALL_AFTER_S`."""
    flagged = validate_polls(stream_rows(spark, source, "feed_polls", batch_bytes))
    valid_polls = flagged.where("reason IS NULL")
    polls = valid_polls.select(
        "poll_id", "data_id", "polled_at", "blob_id", "update_ts", update_day()
    )
    write_stream_to_store(polls, target, update_stalls, until_drained)


def update_stalls(good_polls: DataFrame, store: Store) -> None:
    """Log a batch of valid polls and recompute stalls for the affected header timestamps.

    Polls may be duplicated or out of order, so exact counts require their IDs. These are stored in
    a table partitioned by day, because a feed stalled for weeks would overflow streaming state.
    """
    group_cols = ["data_id", "update_ts"]
    with cached(good_polls.distinct()) as new_polls:
        polls = new_polls
        if GOOD_POLLS in store:
            existing_polls = prefilter_by_batch_time(store.read(GOOD_POLLS), new_polls)
            polls = new_polls.unionByName(
                existing_polls.join(
                    new_polls.select(group_cols).distinct(), group_cols, "left_semi"
                )
            )
        poll_stats = polls.groupBy(group_cols).agg(
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            F.count_distinct("poll_id").alias("polls"),
            F.count_distinct("blob_id").alias("blobs"),
        )
        stalls = poll_stats.where(
            seconds_between("first_polled_at", "last_polled_at") > STALL_AFTER_S
        )
        store.commit(
            append(
                GOOD_POLLS, new_polls.hint("rebalance", "update_day"), ["update_day"]
            ),
            upsert(STALLS, stalls, group_cols),
        )


def ingest_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded polls through `collect_polls` and return the bronze table."""
    store = replay(spark, data_dir, ["feed_polls"], collect_polls, arrival="polled_at")
    return list_envelopes(store).select(
        "data_id", "blob_id", "update_ts", "entity_count"
    )


def stream_stale_feed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded polls and return the periods when a feed responded with stale data."""
    return replay(
        spark, data_dir, ["feed_polls"], watch_stalls, arrival="polled_at"
    ).read(STALLS)
