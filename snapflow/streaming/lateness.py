"""Watermarks and late data handling for snapshot streams.

Snapshots that land more than `MAX_LATENESS_S` after their version are dropped. Streams arrive in
`landed_at` order, so versions more than `MAX_LATENESS_S` behind the latest arrival time can be
treated as complete.

Windowed aggregations use Spark's watermark for this cutoff. However, Spark only emits sessions once
the watermark has passed them, so the latest would be missing from the output. Sessions instead use
a per-feed watermark (the `horizon` column) and are computed in every batch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.times import MICROS_PER_SECOND
from snapflow.sources.store import Store, Write, append, replace

MAX_LATENESS_S = 600
# Table holding the state carried over from one batch to the next.
CARRYOVER = "carried"
FEED_WATERMARKS = "horizons"
DROPPED_SNAPSHOTS = "left_out_snapshots"


def with_watermark(snapshots: DataFrame) -> DataFrame:
    """Drop overdue snapshots and watermark on `published_at`, the version as an event time.

    Snapshots dated after their arrival time are kept but don't advance the watermark. Otherwise
    one feed with its clock set years ahead would make Spark drop rows from all other feeds.
    """
    on_time = snapshots.where(is_within_allowed_lateness())
    with_event_time = on_time.withColumn("published_at", F.timestamp_seconds("version"))
    watermark_eligible = with_event_time.where("published_at <= landed_at")
    return watermark_eligible.withWatermark(
        "published_at", f"{MAX_LATENESS_S} seconds"
    ).union(with_event_time.where("published_at > landed_at"))


@dataclass(frozen=True)
class WatermarkedBatch:
    """A batch's accepted rows, the updated per-feed watermarks, and the writes to commit."""

    snapshots: DataFrame
    horizons: DataFrame
    writes: tuple[Write, ...]


def apply_feed_watermarks(batch: DataFrame, store: Store) -> WatermarkedBatch:
    """Filter a batch against the per-feed watermarks and advance them.

    Only a feed's own accepted snapshots advance its watermark, so a slow uploader or an incorrect
    `landed_at` does not cause other rows to be dropped. Dropped snapshots are logged in
    `left_out_snapshots` as 'overdue', or as 'out_of_order' if they landed on time but were
    delivered after the watermark had passed them.
    """
    candidate_watermark = F.unix_seconds("landed_at") - MAX_LATENESS_S
    empty_watermarks = batch.select(
        "data_id", candidate_watermark.alias("horizon")
    ).limit(0)
    previous_watermarks = (
        store.read(FEED_WATERMARKS) if FEED_WATERMARKS in store else empty_watermarks
    )
    drop_reason = F.when(~is_within_allowed_lateness(), "overdue").when(
        F.expr("version < horizon"), "out_of_order"
    )
    flagged = batch.join(previous_watermarks, "data_id", "left").withColumn(
        "reason", drop_reason
    )
    accepted = flagged.where("reason IS NULL").drop("horizon", "reason")
    dropped = flagged.dropna(subset="reason").select(
        "data_id", "version", "landed_at", "reason"
    )
    candidates = previous_watermarks.union(
        accepted.select("data_id", candidate_watermark)
    )
    watermarks = candidates.groupBy("data_id").agg(F.max("horizon").alias("horizon"))
    writes = replace(FEED_WATERMARKS, watermarks), append(
        DROPPED_SNAPSHOTS, dropped.distinct()
    )
    return WatermarkedBatch(accepted, watermarks, writes)


def union_carryover(df: DataFrame, store: Store) -> DataFrame:
    """Union `df` with any rows that the previous batch saved in `CARRYOVER`."""
    return df.unionByName(store.read(CARRYOVER)) if CARRYOVER in store else df


def is_within_allowed_lateness() -> Column:
    """Return whether a snapshot landed at most `MAX_LATENESS_S` after its version."""
    return (
        F.unix_micros("landed_at")
        <= (F.col("version") + MAX_LATENESS_S) * MICROS_PER_SECOND
    )
