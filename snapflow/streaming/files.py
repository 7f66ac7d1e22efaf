"""Streaming jobs that load landing files into typed tables, a flat view and a history table."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.history import flag_late
from snapflow.operators.rows import SNAPSHOT_KEY, force_shuffle_join
from snapflow.plans.history.table import HistoryTable
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC, quarantine_duplicates
from snapflow.plans.ingest.flatten import (
    POSITION_COMMENTS,
    SNAPSHOT_COMMENTS,
    create_positions_view,
)
from snapflow.plans.ingest.typed import (
    REJECTED_DOCUMENTS,
    append_by_kind,
    describe_documents,
)
from snapflow.schemas import FEED_KINDS, VEHICLE_POSITIONS, validate_feed_kinds
from snapflow.session import scratch_folder, staged
from snapflow.sources.arrivals import ArrivalLog
from snapflow.sources.landing import LandingFolder, parse_file_paths, is_snapshot_file
from snapflow.sources.recordings import read_table
from snapflow.sources.registry import filter_feeds_by_kind
from snapflow.sources.store import Store, append
from snapflow.streaming.history import LATE_SNAPSHOTS
from snapflow.streaming.replay import replay_files
from snapflow.streaming.runner import write_stream_to_store

# Key in `store.notes` for the last commit whose snapshots were processed into the history.
_LAST_VERSIONED_COMMIT_KEY = "versioned up to commit"


def snapshot_files(
    files: DataFrame, feeds: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Filter loaded files to snapshots from registered feeds of the given kinds."""
    selected_feeds = filter_feeds_by_kind(feeds, *kinds)
    # Spark estimates size from file names only, so an inner join could broadcast the file contents.
    registered_files = parse_file_paths(files.where(is_snapshot_file())).join(
        selected_feeds, "data_id", "left_semi"
    )
    snapshots = registered_files.join(selected_feeds, "data_id", "left")
    landed_at = F.col("modified_at").alias("landed_at")
    return snapshots.select(
        "file_path", "data_id", "feed_kind", "version", landed_at, "file_text"
    )


def load_snapshot_files(
    folder: LandingFolder,
    feeds: DataFrame,
    target: str,
    kinds: Sequence[str] = FEED_KINDS,
    until_drained: bool = False,
    next_stage: Callable[[Store], None] | None = None,
) -> None:
    """Append each new file to the table for its feed kind at `target`, or quarantine it.

    Discovered file names are tracked in `_arrivals` under `target` rather than on the driver.
    """
    validate_feed_kinds(kinds)

    def append_documents(files: DataFrame, store: Store) -> None:
        _append_files(files, store, kinds)

    arrival_log = _open_arrival_log(folder, Store(folder.spark, target))
    write_stream_to_store(
        snapshot_files(folder.stream(arrivals=arrival_log), feeds, kinds),
        target,
        append_documents,
        until_drained,
        next_stage=next_stage,
        refill=partial(folder.announce, arrival_log),
    )


def serve_vehicle_files(
    folder: LandingFolder,
    feeds: DataFrame,
    target: str,
    table: str,
    view: str,
    history: str | None = None,
    until_drained: bool = False,
) -> None:
    """Stream vehicle files into a nested `table`, a flat `view` and an optional `history` table.

    Data is stored at `target`. The catalog names are registered before the stream starts, and expose
    committed data to every session sharing the catalog. If `history` is omitted, no history is kept.
    """
    store = Store(folder.spark, target)
    kinds = [VEHICLE_POSITIONS]
    if VEHICLE_POSITIONS not in store:
        _append_files(
            snapshot_files(folder.empty_files(), feeds, kinds).limit(0), store, kinds
        )
    table_comment = "Every readable vehicle snapshot that has landed, late ones too, nested as published."
    store.name_table(VEHICLE_POSITIONS, table, table_comment, SNAPSHOT_COMMENTS)
    create_positions_view(folder.spark, table, view)
    if history:
        version_snapshots(store)
        table_comment = "Current and past vehicle positions: one row per state of a trip and vehicle."
        HistoryTable(store, VEHICLE_HISTORY_SPEC).name(
            history, table_comment, SNAPSHOT_COMMENTS | POSITION_COMMENTS
        )
    next_stage = version_snapshots if history else None
    load_snapshot_files(folder, feeds, target, kinds, until_drained, next_stage)


def version_snapshots(store: Store) -> None:
    """Update the history with the vehicle snapshots committed since the last call.

    A snapshot is accepted if its version exceeds that of every earlier arrival in its feed. Ties on
    arrival time are broken by ascending file path. All other snapshots go to `late_snapshots`.
    """
    history = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    last_commit = store.notes.get(_LAST_VERSIONED_COMMIT_KEY, 0)
    new_snapshots = store.read(VEHICLE_POSITIONS, after=last_commit).where(
        F.col("commit_number") > last_commit
    )
    first_arrival = F.min(F.struct("landed_at", "file_path")).alias("landed_at")
    flagged_arrivals = flag_late(
        history.pending(new_snapshots.groupBy(SNAPSHOT_KEY).agg(first_arrival))
    )
    late_flags = flagged_arrivals.select("landed_at.file_path", "is_late")
    store.notes[_LAST_VERSIONED_COMMIT_KEY] = store.commits
    with staged(
        new_snapshots.join(late_flags, "file_path", "left"), store.root
    ) as flagged:
        accepted = flagged.where("NOT is_late")
        late = flagged.where("is_late IS NOT FALSE").drop("is_late")
        history.advance(
            accepted,
            append(LATE_SNAPSHOTS, late.withColumn("reason", F.lit("late_snapshot"))),
            quarantine_duplicates(accepted),
        )


def _append_files(files: DataFrame, store: Store, kinds: Sequence[str]) -> None:
    files_with_commit = files.withColumn(
        "commit_number", F.lit(store.commits + 1).cast("bigint")
    )
    append_by_kind(files_with_commit, "file_text", store, kinds)


def _open_arrival_log(folder: LandingFolder, store: Store) -> ArrivalLog:
    """Open the store's arrival log. If it is empty, seed it to skip files already ingested."""
    arrival_log = ArrivalLog(store.spark, f"{store.root}/_arrivals")
    tables = [table for table in (*FEED_KINDS, REJECTED_DOCUMENTS) if table in store]
    if tables and arrival_log.is_empty():
        ingested_paths = reduce(
            DataFrame.union, (store.read(table).select("file_path") for table in tables)
        )
        if not ingested_paths.isEmpty():
            arrival_log.pass_over(
                folder.json_files().join(
                    force_shuffle_join(ingested_paths), "file_path", "semi"
                )
            )
    return arrival_log


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded files into the typed bronze tables and return one row per loaded file."""
    feeds = read_table(spark, data_dir, "feeds")
    target = scratch_folder(spark, "typed")
    replay_files(
        spark, data_dir, partial(load_snapshot_files, feeds=feeds, target=target)
    )
    return describe_documents(Store(spark, target)).select(
        "file_path",
        "data_id",
        "feed_kind",
        "version",
        F.col("header.timestamp").alias("header_timestamp"),
        "entity_count",
        "detail_count",
    )


def stream_files_to_flat_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded vehicle files and return the flattened positions view."""
    catalog_names = _replay_vehicle_files(
        spark, data_dir, table="vehicle_files", view="vehicle_positions"
    )
    positions = spark.read.table(catalog_names["view"])
    return positions.select("file_path", "entity_index", "data_id", *POSITION_COMMENTS)


def stream_files_to_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded vehicle files and read the resulting history table from the catalog."""
    prefixes = {
        "table": "vehicle_files",
        "view": "vehicle_positions",
        "history": "vehicle_history",
    }
    return spark.read.table(
        _replay_vehicle_files(spark, data_dir, **prefixes)["history"]
    )


def _replay_vehicle_files(
    spark: SparkSession, data_dir: str, **prefixes: str
) -> dict[str, str]:
    """Replay recorded files under unique catalog names built from `prefixes`; return the names."""
    run_id = uuid.uuid4().hex
    catalog_names = {param: f"{prefix}_{run_id}" for param, prefix in prefixes.items()}
    feeds = read_table(spark, data_dir, "feeds")
    target = scratch_folder(spark, "vehicles")
    replay_files(
        spark,
        data_dir,
        partial(serve_vehicle_files, feeds=feeds, target=target, **catalog_names),
    )
    return catalog_names
