"""Maintain an SCD Type 2 history table from a stream of snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.history import HistorySpec, flag_late
from snapflow.operators.rows import SNAPSHOT_KEY, deduplicate_by_key
from snapflow.plans.history.table import HISTORY, HistoryTable
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.session import cached
from snapflow.sources.recordings import BATCH_BYTES, stream_rows
from snapflow.sources.store import Store, append
from snapflow.streaming.replay import replay
from snapflow.streaming.runner import write_stream_to_store

LATE_SNAPSHOTS = "late_snapshots"


def maintain_history(
    spark: SparkSession,
    source: str,
    target: str,
    spec: HistorySpec = VEHICLE_HISTORY_SPEC,
    table: str = "vehicle_snapshots",
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Stream snapshots from `source` into the history, reading them with the schema of `table`."""
    snapshots = stream_rows(spark, source, table, batch_bytes)
    write_stream_to_store(
        snapshots, target, partial(apply_snapshots, spec=spec), until_drained
    )


def apply_snapshots(
    snapshots: DataFrame, store: Store, spec: HistorySpec = VEHICLE_HISTORY_SPEC
) -> None:
    """Update the history with snapshots that are newer than every earlier arrival.

    Late or redelivered snapshots are stored in full in `late_snapshots`, so `HistoryTable.repair`
    can backfill them. The history, cursors and quarantine are written in a single commit.
    """
    history = HistoryTable(store, spec)
    first_arrivals = snapshots.groupBy(SNAPSHOT_KEY).agg(
        F.min("landed_at").alias("landed_at")
    )
    late_flags = flag_late(history.pending(first_arrivals)).select(
        *SNAPSHOT_KEY, "is_late"
    )
    with cached(
        deduplicate_by_key(snapshots).join(late_flags, SNAPSHOT_KEY, "left")
    ) as flagged:
        late = flagged.where("is_late IS NOT FALSE").drop("is_late")
        history.advance(
            flagged.where("NOT is_late"),
            append(LATE_SNAPSHOTS, late.withColumn("reason", F.lit("late_snapshot"))),
        )


def vehicle_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded snapshots in their original arrival order and return the vehicle history."""
    return replay(spark, data_dir, ["vehicle_snapshots"], maintain_history).read(
        HISTORY
    )
