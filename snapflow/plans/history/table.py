"""A persisted SCD Type 2 history that supports rebuilds, incremental updates and repairs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.operators.history import (
    BOUND_COMMENTS,
    END,
    START,
    HistorySpec,
    build_snapshot_history,
)
from snapflow.operators.rows import SNAPSHOT_KEY, keep_first, anti_join_stored
from snapflow.operators.splicing import refilled_versions, splice_changes
from snapflow.session import materialize
from snapflow.sources.recordings import list_files, read_files
from snapflow.sources.registry import (
    filter_after_cursors,
    build_version_pushdown_filter,
)
from snapflow.sources.store import (
    IS_DELETED,
    IS_OPEN,
    Store,
    Write,
    append,
    replace,
    upsert,
)

HISTORY = "history"
VERSIONS = "applied_versions"
CURSORS = "cursors"
SOURCE_FILES = "source_files"

_TRACKED_COLUMNS_KEY = "tracked columns"


class HistoryTable:
    """An SCD Type 2 history backed by three tables that are committed atomically.

    `history` holds the rows, `applied_versions` the applied snapshot versions and `cursors` each
    feed's `latest_version`. Open rows are stored separately from closed rows, so an incremental
    update reads and rewrites only the open rows, regardless of history size. `rebuild` and
    `advance` accept extra writes to include in the same commit.
    """

    def __init__(self, store: Store, spec: HistorySpec) -> None:
        self.store = store
        self.spec = spec

    def rows(self) -> DataFrame:
        """Return the full history."""
        return self.store.read(HISTORY)

    def current(self) -> DataFrame:
        """Return the current (open) rows."""
        return self.store.read_open(HISTORY)

    def cursors(self) -> DataFrame:
        """Return the latest applied version for each feed."""
        return self.store.read(CURSORS)

    def pending(self, snapshots: DataFrame) -> DataFrame:
        """Return the snapshots that are newer than their feed's cursor."""
        return (
            filter_after_cursors(snapshots, self.cursors())
            if CURSORS in self.store
            else snapshots
        )

    def name(self, name: str, comment: str, column_comments: Mapping[str, str]) -> None:
        """Register the history in the catalog for SQL access, with table and column comments."""
        self.store.name_table(
            HISTORY, name, comment, {**column_comments, **BOUND_COMMENTS}
        )

    def rebuild(self, snapshots: DataFrame, *extra_writes: Write) -> None:
        """Overwrite the stored history with one built from `snapshots`."""
        self.store.notes[_TRACKED_COLUMNS_KEY] = self.spec.tracked
        if SOURCE_FILES in self.store:
            extra_writes = (
                *extra_writes,
                replace(SOURCE_FILES, self.store.read(SOURCE_FILES).limit(0)),
            )
        self.store.commit(
            replace(HISTORY, _flag_open(build_snapshot_history(snapshots, self.spec))),
            replace(VERSIONS, _versions(snapshots).distinct()),
            replace(CURSORS, _latest(snapshots)),
            *extra_writes,
        )

    def advance(self, snapshots: DataFrame, *extra_writes: Write) -> None:
        """Merge all snapshots newer than their feed's cursor in a single pass.

        Older snapshots are ignored, so the merge is idempotent. A scan of only the feed and version
        columns finds each feed's first pending version, and entities are read from that version
        onward. Nothing is committed if there are no new snapshots and no extra writes.
        """
        if HISTORY not in self.store:
            self.rebuild(snapshots, *extra_writes)
            return
        self._check_tracking()
        version_bounds = F.min("version").alias("first"), F.max("version").alias(
            "version"
        )
        backlog = (
            self.pending(_versions(snapshots))
            .groupBy("data_id")
            .agg(*version_bounds)
            .toArrow()
        )
        if not backlog:
            if extra_writes:
                self.store.commit(*extra_writes)
            return
        first_versions = {
            feed["data_id"]: feed["first"] for feed in backlog.to_pylist()
        }
        backlog, cursors = self.store.spark.createDataFrame(backlog), self.cursors()
        new_snapshots = filter_after_cursors(
            snapshots.where(build_version_pushdown_filter(first_versions)), cursors
        )
        resume_times = backlog.select(
            "data_id", F.timestamp_seconds("first").alias(END)
        )
        prior_rows = self.current().drop(END).join(resume_times, "data_id", "left")
        self.store.commit(
            append(
                HISTORY,
                _flag_open(
                    build_snapshot_history(new_snapshots, self.spec, earlier=prior_rows)
                ),
            ),
            append(VERSIONS, _versions(new_snapshots).distinct()),
            replace(CURSORS, _latest(_versions(backlog).union(cursors))),
            *extra_writes,
        )

    def catch_up(self, location: str, table_name: str) -> None:
        """Incrementally load the Parquet files at `location`, skipping those already processed.

        `table_name` selects their schema. A file counts as new if its size or mtime has changed.
        """
        spark = self.store.spark
        files = list_files(spark, location)
        if SOURCE_FILES in self.store:
            files = anti_join_stored(
                files, self.store.read(SOURCE_FILES), files.columns
            )
        if new_files := files.toArrow():
            snapshots = read_files(
                spark, location, table_name, new_files["file_path"].to_pylist()
            )
            self.advance(
                snapshots, append(SOURCE_FILES, spark.createDataFrame(new_files))
            )

    def repair(self, snapshots: DataFrame, corrections: bool = False) -> DataFrame:
        """Merge late-arriving snapshots and return the removed and added rows, tagged by `action`.

        With `corrections`, snapshots also replace previously applied ones of the same version. If
        the history has untracked columns, `snapshots` must also include each late snapshot's
        predecessor. The scan skips rows that ended before the oldest of these snapshots, and only
        changed rows are written. Nothing is committed if there are no snapshots to merge.
        """
        self._check_tracking()
        applied_versions = self.store.read(VERSIONS)
        incoming_versions = (
            _versions(snapshots).distinct().join(self.cursors(), "data_id")
        )
        past_versions = _versions(incoming_versions.where("version <= latest_version"))
        changed_versions = (
            past_versions
            if corrections
            else anti_join_stored(past_versions, applied_versions, SNAPSHOT_KEY)
        )
        if (
            changed_versions := materialize(changed_versions, "changed-versions")
        ).isEmpty():
            return self.rows().limit(0).withColumn("action", F.lit(None).cast("string"))
        repair_versions = refilled_versions(
            applied_versions, changed_versions, snapshots, self.spec
        )
        repair_start = F.timestamp_seconds(
            F.lit(repair_versions.agg(F.min("version")).first()[0])
        )
        candidate_rows = self.rows().where(F.isnull(END) | (F.col(END) >= repair_start))
        changes = splice_changes(candidate_rows, repair_versions, snapshots, self.spec)
        changes = materialize(changes, "repairs")
        row_key = [START, *self.spec.identity]
        flagged_changes = _flag_open(changes).withColumn(
            IS_DELETED, F.col("action") == "removed"
        )
        self.store.commit(
            upsert(
                HISTORY,
                keep_first(flagged_changes.drop("action"), row_key, IS_DELETED),
                row_key,
            ),
            append(VERSIONS, _versions(repair_versions.where("NOT was_applied"))),
        )
        return changes

    def _check_tracking(self) -> None:
        if (
            stored_columns := self.store.notes.get(_TRACKED_COLUMNS_KEY)
        ) != self.spec.tracked:
            raise ValueError(
                f"The stored history tracks {stored_columns}, not {self.spec.tracked}."
            )


def _flag_open(history: DataFrame) -> DataFrame:
    return history.withColumn(IS_OPEN, F.isnull(END))


def _versions(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("data_id", "version")


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("data_id").agg(F.max("version").alias("latest_version"))
