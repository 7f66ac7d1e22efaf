"""Data quality audits for histories and their source change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import DAY, time_slice, utc_day
from snapflow.operators.history import (
    END,
    START,
    HistorySpec,
    deduplicate_changes,
    deduplicate_entities,
    build_snapshot_history,
    drop_late_snapshots,
)
from snapflow.operators.ordered import aggregate_preceding
from snapflow.operators.rows import SNAPSHOT_KEY
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.session import materialize
from snapflow.sources.recordings import read_table


def find_unmatched_snapshots(
    history: DataFrame, snapshots: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the snapshots that do not match the history as of their version.

    A point-in-time read for every version would expand the history back to full snapshots. Instead,
    a 64-bit hash of each row's key and tracked values is XORed into the feed's checksum at its start
    and out at its end. The running checksum and row count are then compared with each snapshot's.
    """
    hash_columns = [*spec.keys, *spec.tracked]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*hash_columns, *map(F.isnull, hash_columns))
    bounds = F.explode(F.create_map(F.lit(1), START, F.lit(-1), END)).alias(
        "rows", "at"
    )
    history_deltas = history.select(
        "data_id", row_hash.alias("checksum"), bounds
    ).select("data_id", F.unix_seconds("at").alias("version"), "rows", "checksum")
    entity_hashes = deduplicate_entities(snapshots, spec).select(
        *SNAPSHOT_KEY, row_hash.alias("listed")
    )
    snapshot_markers = snapshots.select(*SNAPSHOT_KEY, F.lit(True).alias("is_snapshot"))
    version_totals = (
        history_deltas.where("version IS NOT NULL")
        .unionByName(entity_hashes, allowMissingColumns=True)
        .unionByName(snapshot_markers, allowMissingColumns=True)
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.bit_xor("checksum").alias("checksum"),
            F.count("listed").alias("snapshot_rows"),
            F.bit_xor("listed").alias("snapshot_checksum"),
            F.max("is_snapshot").alias("is_snapshot"),
        )
    )
    running_totals = aggregate_preceding(
        materialize(version_totals, "checksums"),
        ["data_id"],
        ["version"],
        time_slice(F.col("version"), DAY),
        rows_before=(F.sum, F.col("rows")),
        checksum_before=(F.bit_xor, F.col("checksum")),
    )
    return (
        running_totals.where("is_snapshot")
        .fillna(0)
        .withColumn("history_rows", F.col("rows_before") + F.col("rows"))
        .where(
            "history_rows != snapshot_rows OR checksum_before ^ checksum != snapshot_checksum"
        )
        .select("data_id", "version", "snapshot_rows", "history_rows")
    )


def find_change_gaps(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the change records that imply a missing record, per feed and UTC day.

    An update or delete of a nonexistent key indicates a missing insert. An insert of an existing
    key indicates a missing delete.
    """
    version = F.col("version")
    change_type = F.col("change_type")
    records = aggregate_preceding(
        deduplicate_changes(changes, spec),
        spec.identity,
        ["version"],
        time_slice(version, DAY),
        previous=(F.max, F.struct(version, change_type)),
    )
    key_exists = F.coalesce(F.col("previous.change_type") != "delete", F.lit(False))
    return records.groupBy("data_id", utc_day(version).alias("utc_day")).agg(
        F.count("*").alias("records"),
        F.count_if(~key_exists & (change_type == "update")).alias(
            "updates_without_row"
        ),
        F.count_if(~key_exists & (change_type == "delete")).alias(
            "deletes_without_row"
        ),
        F.count_if(key_exists & (change_type == "insert")).alias("inserts_over_row"),
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded snapshots that do not match a live history that drops late arrivals."""
    snapshots = read_table(spark, data_dir, "vehicle_snapshots")
    live_history = build_snapshot_history(
        drop_late_snapshots(snapshots), VEHICLE_HISTORY_SPEC
    )
    return find_unmatched_snapshots(live_history, snapshots, VEHICLE_HISTORY_SPEC)


def upstream_change_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of gaps in the upstream vehicle change records."""
    return find_change_gaps(
        read_table(spark, data_dir, "vehicle_changes"), VEHICLE_HISTORY_SPEC
    )
