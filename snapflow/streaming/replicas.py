"""Latest-state tables with one row per key, maintained by streaming aggregation and upserts.

Records may arrive out of order, so every aggregate is a min or max. Spark pre-aggregates them
before the shuffle and keeps one small state row per key. Keys are never evicted, so state is
stored on disk in RocksDB. Each batch writes only the keys that it updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.entities import POSITION, VEHICLE_COLUMNS
from snapflow.operators.history import filter_valid_changes
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.plans.transit.movements import VEHICLE_KEY, get_positioned_vehicles
from snapflow.sources.recordings import BATCH_BYTES, stream_rows
from snapflow.sources.store import IS_DELETED
from snapflow.streaming.replay import replay
from snapflow.streaming.runner import upsert_streaming_aggregate

REPLICA_TABLE = "vehicles"
LAST_POSITIONS_TABLE = "last_positions"

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def replicate_changes(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Apply CDC records from `source` to the `vehicles` table.

    The latest record per key is chosen by version, then change ID. Deletes remain in state as
    tombstones, so an older record that arrives late never restores a deleted key.
    """
    is_deleted = (F.col("change_type") == "delete").alias(IS_DELETED)
    latest_changes = (
        filter_valid_changes(stream_rows(spark, source, "vehicle_changes", batch_bytes))
        .groupBy(VEHICLE_HISTORY_SPEC.identity)
        .agg(
            F.max(
                F.struct(
                    "version", "change_id", is_deleted, *VEHICLE_HISTORY_SPEC.tracked
                )
            ).alias("record")
        )
        .select("*", "record.*")
        .select("data_id", "version", "change_id", *VEHICLE_COLUMNS, IS_DELETED)
    )
    upsert_streaming_aggregate(
        latest_changes,
        target,
        REPLICA_TABLE,
        VEHICLE_HISTORY_SPEC.identity,
        until_drained,
        _ROCKSDB_STATE_STORE_CONF,
    )


def track_last_positions(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Keep each vehicle's last valid position in `last_positions`, even after it leaves the feed."""
    fields = ("trip_id", "position_update_ts")
    position_record = F.struct(
        F.col("version").alias("last_version"), "entity_index", *fields, *POSITION
    )
    latest_positions = (
        get_positioned_vehicles(
            stream_rows(spark, source, "vehicle_snapshots", batch_bytes), *fields
        )
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.min("version").alias("first_version"),
            F.max(position_record).alias("latest"),
        )
        .select("data_id", "vehicle_id", "first_version", "latest.*")
        .drop("entity_index")
    )
    upsert_streaming_aggregate(
        latest_positions,
        target,
        LAST_POSITIONS_TABLE,
        VEHICLE_KEY,
        until_drained,
        _ROCKSDB_STATE_STORE_CONF,
    )


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded changes and return the replica of the upstream vehicle table."""
    return replay(spark, data_dir, ["vehicle_changes"], replicate_changes).read(
        REPLICA_TABLE
    )


def stream_last_known_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded snapshots and return each vehicle's last valid position."""
    return replay(spark, data_dir, ["vehicle_snapshots"], track_last_positions).read(
        LAST_POSITIONS_TABLE
    )
