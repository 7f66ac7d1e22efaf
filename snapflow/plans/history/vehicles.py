"""SCD Type 2 history of vehicle positions, keyed by trip and vehicle, and queries over it."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.operators.entities import POSITION, VEHICLE_COLUMNS, vehicle_entities
from snapflow.operators.history import (
    END,
    START,
    HistorySpec,
    to_change_feed,
    build_change_history,
    current_rows,
    build_snapshot_history,
    point_in_time_join,
    drop_late_snapshots,
)
from snapflow.operators.ordered import cumulative_window
from snapflow.operators.rows import SNAPSHOT_KEY, deduplicate_by_key, force_shuffle_join
from snapflow.plans.history.table import HISTORY, HistoryTable
from snapflow.sources.recordings import read_table
from snapflow.sources.store import Store, Write, replace, upsert

DUPLICATE_ENTITIES = "duplicate_entities"
CHANGES = "changes"
NON_POSITION_COLUMNS = ("entity_id", "position_update_ts")

# If a snapshot has duplicate (trip_id, vehicle_id) keys, keep the latest report.
VEHICLE_HISTORY_SPEC = HistorySpec(
    VEHICLE_COLUMNS,
    keys=("trip_id", "vehicle_id"),
    unnest=vehicle_entities,
    preference=("position_update_ts", "entity_id", "entity_index"),
)


def quarantine_duplicates(snapshots: DataFrame) -> Write:
    """Build an upsert that quarantines duplicate entities dropped from the vehicle history.

    `snapshots` must already be deduplicated. `conflicting` is true when a duplicate's tracked
    columns differ from those of the retained entity.
    """
    key_window = Window.partitionBy(*SNAPSHOT_KEY, *VEHICLE_HISTORY_SPEC.keys)
    dedup_window = cumulative_window(
        key_window.orderBy(*map(F.desc, VEHICLE_HISTORY_SPEC.preference))
    )
    attributes = F.struct(*VEHICLE_HISTORY_SPEC.tracked)
    entities = vehicle_entities(snapshots).select(
        "data_id",
        "version",
        "entity_index",
        *VEHICLE_HISTORY_SPEC.keys,
        F.first("entity_index").over(dedup_window).alias("kept_index"),
        (F.first(attributes).over(dedup_window) != attributes).alias("conflicting"),
        F.lit("duplicate_key").alias("reason"),
    )
    duplicates = entities.where("entity_index != kept_index")
    return upsert(DUPLICATE_ENTITIES, duplicates, [*SNAPSHOT_KEY, "entity_index"])


def lookup_positions_as_of(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Return each lookup's vehicle position as of `asked_at`, with one row per matching trip.

    An unmatched lookup produces one row with `found` set to false.
    """
    valid_lookups = lookups.dropna(subset=["vehicle_id", "asked_at"])
    value_columns = ("trip_id", "position_update_ts", *POSITION, START, END)
    matches = point_in_time_join(
        force_shuffle_join(valid_lookups),
        history,
        ["data_id", "vehicle_id"],
        "asked_at",
    )
    return (
        lookups.select("lookup_id")
        .join(matches, "lookup_id", "left")
        .select("lookup_id", F.isnotnull(START).alias("found"), *value_columns)
    )


def _read_vehicle_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_snapshots")


def vehicle_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table from all recorded vehicle snapshots and return its rows."""
    table = HistoryTable(Store.scratch(spark, "history"), VEHICLE_HISTORY_SPEC)
    table.rebuild(_read_vehicle_snapshots(spark, data_dir))
    return table.rows()


def vehicle_history_tracked(
    spark: SparkSession, data_dir: str, untracked: Sequence[str] = NON_POSITION_COLUMNS
) -> DataFrame:
    """Build a vehicle history that, by default, tracks only position changes."""
    spec = dataclasses.replace(VEHICLE_HISTORY_SPEC, untracked=tuple(untracked))
    return build_snapshot_history(_read_vehicle_snapshots(spark, data_dir), spec)


def vehicle_history_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill to the feed cursors, load newer snapshots, and return inserted and closed rows."""
    snapshots = _read_vehicle_snapshots(spark, data_dir)
    cursors = read_table(spark, data_dir, "feed_cursors")
    store = Store.scratch(spark, "history")
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    table.rebuild(snapshots.join(cursors, "data_id").where("version <= latest_version"))
    backfill_commit = store.commits
    table.advance(snapshots)

    was_open = F.unix_seconds(START) <= F.col("latest_version")
    return (
        store.read(HISTORY, after=backfill_commit)
        .join(cursors, "data_id", "left")
        .withColumn("action", F.when(was_open, "closed").otherwise("inserted"))
        .where((F.col("action") == "inserted") | F.isnotnull(END))
        .drop("latest_version")
    )


def history_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history without late snapshots, merge them in, and return the changed rows."""
    return tracked_history_late_repair(spark, data_dir, untracked=())


def tracked_history_late_repair(
    spark: SparkSession, data_dir: str, untracked: Sequence[str] = NON_POSITION_COLUMNS
) -> DataFrame:
    """Merge late snapshots into a history with untracked columns and return the changed rows."""
    snapshots = _read_vehicle_snapshots(spark, data_dir)
    spec = dataclasses.replace(VEHICLE_HISTORY_SPEC, untracked=tuple(untracked))
    table = HistoryTable(Store.scratch(spark, "history"), spec)
    table.rebuild(drop_late_snapshots(snapshots))
    return table.repair(snapshots)


def apply_changes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle history table from upstream CDC records and return its rows."""
    store = Store.scratch(spark, "history")
    changes = read_table(spark, data_dir, "vehicle_changes")
    store.commit(replace(HISTORY, build_change_history(changes, VEHICLE_HISTORY_SPEC)))
    return store.read(HISTORY)


def vehicle_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inserts, updates and deletes between consecutive snapshots."""
    store = Store.scratch(spark, "changes")
    history = build_snapshot_history(
        _read_vehicle_snapshots(spark, data_dir), VEHICLE_HISTORY_SPEC
    )
    store.commit(replace(CHANGES, to_change_feed(history, VEHICLE_HISTORY_SPEC)))
    return store.read(CHANGES)


def current_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle positions in each feed's latest snapshot, with their valid-from times."""
    return current_rows(
        _read_vehicle_snapshots(spark, data_dir), VEHICLE_HISTORY_SPEC
    ).drop(END)


def positions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time vehicle positions for every recorded lookup."""
    history = build_snapshot_history(
        _read_vehicle_snapshots(spark, data_dir), VEHICLE_HISTORY_SPEC
    )
    return lookup_positions_as_of(
        read_table(spark, data_dir, "position_lookups"), history
    )


def duplicate_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return entities that duplicate a trip and vehicle key within a snapshot."""
    store = Store.scratch(spark, "duplicates")
    store.commit(
        quarantine_duplicates(
            deduplicate_by_key(_read_vehicle_snapshots(spark, data_dir))
        )
    )
    return store.read(DUPLICATE_ENTITIES).drop("reason")
