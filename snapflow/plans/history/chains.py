"""End-to-end pipelines that build the vehicle history from landed files or the poll log.

Both pipelines are incremental: each run processes only new input, regardless of arrival order.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import diagnostic_sample, parse_document
from snapflow.operators.entities import VEHICLE_COLUMNS
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    evaluate_once,
    join_null_safe,
    keep_first,
    keep_last,
    prefilter_by_keys,
    force_shuffle_join,
    anti_join_stored,
)
from snapflow.plans.history.table import HISTORY, HistoryTable
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC, quarantine_duplicates
from snapflow.plans.ingest.bronze import BRONZE, merge_polls
from snapflow.plans.ingest.flatten import flatten_positions
from snapflow.plans.ingest.polls import POLL_ORDER
from snapflow.plans.ingest.typed import parse_documents
from snapflow.schemas import VEHICLE_POSITIONS
from snapflow.session import materialize, scratch_folder
from snapflow.sources.landing import (
    Landing,
    LandingArchive,
    LandingFolder,
    parse_file_paths,
    is_snapshot_file,
)
from snapflow.sources.recordings import read_rows, read_table, table_path
from snapflow.sources.registry import filter_rows_by_kind
from snapflow.sources.store import Store, append, upsert

SEEN_FILES = "seen_files"
APPLIED_FILES = "applied_files"
REJECTED_FILES = "rejected_files"
POSITIONS = "positions"
FLATTENED_VERSIONS = "flattened_versions"

# Keys in `Store.notes` for the last commit read by each stage of the poll pipeline.
_FLATTEN_CHECKPOINT_KEY = "flattened up to commit"
_HISTORY_CHECKPOINT_KEY = "versioned up to commit"

_FLAT_VEHICLES = dataclasses.replace(
    VEHICLE_HISTORY_SPEC,
    unnest=lambda snapshots: snapshots.select("*", F.inline("positions")),
)


def apply_landed_files(landing: Landing, feeds: DataFrame, store: Store) -> None:
    """Incrementally update the stored history from the vehicle feeds' landing folders.

    Only new or modified files are read; if there are none, nothing is committed. Invalid file names,
    malformed files and duplicate keys are quarantined and do not close any history rows. If a
    version has several valid files, the latest content of the lexicographically greatest path is
    used, even if an earlier run applied a different file.
    """
    files = filter_rows_by_kind(
        parse_file_paths(landing.files()), feeds, VEHICLE_POSITIONS
    )
    if SEEN_FILES in store:
        files = anti_join_stored(
            files, store.read(SEEN_FILES), ["file_path", "modified_at"]
        )
        if files.isEmpty():
            return

    raw_files = landing.load(files.where(is_snapshot_file()))
    parsed = evaluate_once(
        raw_files, document=parse_document(F.col("file_text"), VEHICLE_POSITIONS)
    )
    sample = F.when(F.isnull("document"), diagnostic_sample("file_text")).alias(
        "sample"
    )
    loaded_files = materialize(
        parsed.select("file_path", *SNAPSHOT_KEY, "document.entity", sample),
        "loaded-files",
    )
    misnamed_files = files.where(~is_snapshot_file()).withColumn(
        "reason", F.lit("bad_file_name")
    )
    malformed_files = loaded_files.where("sample IS NOT NULL").withColumn(
        "reason", F.lit("bad_json")
    )
    rejected_files = misnamed_files.unionByName(
        malformed_files, allowMissingColumns=True
    ).select("file_path", "data_id", "reason", "sample")

    snapshots = keep_last(
        loaded_files.where("sample IS NULL"), SNAPSHOT_KEY, "file_path"
    )
    if APPLIED_FILES in store:
        applied_files = prefilter_by_keys(
            store.read(APPLIED_FILES), loaded_files, SNAPSHOT_KEY
        )
        applied_files = force_shuffle_join(
            applied_files.withColumnRenamed("file_path", "rival")
        )
        is_superseded = F.col("rival") > F.col("file_path")
        snapshots = join_null_safe(
            snapshots, applied_files, SNAPSHOT_KEY, "left_anti", is_superseded
        )
    history = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    if HISTORY in store:
        history.repair(snapshots, corrections=True)
    history.advance(
        snapshots,
        append(SEEN_FILES, files.select("file_path", "modified_at")),
        append(APPLIED_FILES, snapshots.select(*SNAPSHOT_KEY, "file_path")),
        upsert(REJECTED_FILES, rejected_files, ["file_path"]),
        quarantine_duplicates(snapshots),
    )


def flatten_bronze(feeds: DataFrame, store: Store) -> None:
    """Flatten new vehicle snapshots from the bronze table and append them to `positions`.

    The header timestamp is the version, and each version's first poll supplies the snapshot. Empty
    snapshots produce no position rows, so versions are also recorded in `flattened_versions`.
    """
    envelopes = store.read(BRONZE, after=store.notes.get(_FLATTEN_CHECKPOINT_KEY, 0))
    envelopes = filter_rows_by_kind(envelopes, feeds, VEHICLE_POSITIONS).withColumn(
        "version", F.unix_seconds("update_ts")
    )
    first_polls = keep_first(envelopes, SNAPSHOT_KEY, *POLL_ORDER).select(
        *SNAPSHOT_KEY, "payload"
    )
    if FLATTENED_VERSIONS in store:
        first_polls = anti_join_stored(
            first_polls, store.read(FLATTENED_VERSIONS), SNAPSHOT_KEY
        )
    store.notes[_FLATTEN_CHECKPOINT_KEY] = store.commits
    store.commit(
        append(
            POSITIONS,
            flatten_positions(
                parse_documents(first_polls, "payload", VEHICLE_POSITIONS)
            ),
        ),
        append(FLATTENED_VERSIONS, first_polls.drop("payload")),
    )


def update_position_history(store: Store) -> None:
    """Incrementally update the history from new versions in the flattened `positions` table."""
    checkpoint = store.notes.get(_HISTORY_CHECKPOINT_KEY, 0)
    position = F.when(
        F.isnotnull("entity_index"), F.struct("entity_index", *VEHICLE_COLUMNS)
    )
    # collect_list is bounded: each group holds the positions of a single source document.
    snapshots = (
        store.read(POSITIONS, after=checkpoint)
        .unionByName(
            store.read(FLATTENED_VERSIONS, after=checkpoint), allowMissingColumns=True
        )
        .groupBy(SNAPSHOT_KEY)
        .agg(F.collect_list(position).alias("positions"))
    )
    history = HistoryTable(store, _FLAT_VEHICLES)
    if HISTORY in store:
        history.repair(snapshots)
    store.notes[_HISTORY_CHECKPOINT_KEY] = store.commits
    history.advance(snapshots)


def run_poll_chain(
    spark: SparkSession, source: str, target: str, feeds: DataFrame
) -> None:
    """Load the polls at `source` into the bronze, flattened and history tables at `target`.

    Each stage reads the previous stage's table and commits its checkpoint together with its rows,
    so an interrupted pipeline can safely be rerun.
    """
    store = Store(spark, target)
    merge_polls(read_rows(spark, source, "feed_polls"), store)
    flatten_bronze(feeds, store)
    update_position_history(store)


def vehicle_history_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the recorded landing folder and build a stored history from its vehicle files."""
    folder = LandingFolder.scratch(spark)
    LandingArchive(read_table(spark, data_dir, "snapshot_files")).unpack(folder)
    store = Store.scratch(spark, "history")
    apply_landed_files(folder, read_table(spark, data_dir, "feeds"), store)
    return store.read(HISTORY)


def polls_to_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the poll pipeline on the recorded polls and return the resulting vehicle history."""
    source = table_path(data_dir, "feed_polls")
    target = scratch_folder(spark, "chain")
    run_poll_chain(spark, source, target, read_table(spark, data_dir, "feeds"))
    return Store(spark, target).read(HISTORY)
