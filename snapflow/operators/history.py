"""Build SCD Type 2 histories from full snapshots or change records.

An entity is valid from its snapshot's version until the feed's next version. A history is built by
merging each key's adjacent intervals that have equal tracked values. Backfill, catch-up and repair
share this merge and differ only in their input intervals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapflow.functions.times import DAY, HOUR, time_slice
from snapflow.operators.ordered import SLICE, aggregate_following, cumulative_window
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    columns_with_comments,
    deduplicate_by_key,
    keep_last,
    prefilter_by_keys,
    force_shuffle_join,
)
from snapflow.operators.time_joins import interval_join
from snapflow.session import materialize

START = "__START_AT"
END = "__END_AT"
BOUND_COMMENTS = {
    START: "The first instant at which the row holds.",
    END: "The first instant at which the row no longer holds; null while it does.",
}

_HASH = "_hash"


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for an SCD Type 2 history.

    Attributes:
        columns: Keys and attributes in output order, excluding `data_id` and the validity bounds.
        keys: Columns that identify an entity within its feed. Comparisons are null-safe.
        unnest: Explodes snapshots into one row per entity, preserving their other columns.
        preference: Tie-breaker columns for duplicate keys within a snapshot. The entity with the
            highest values is kept.
        untracked: Attributes whose changes do not create a new row. Each row stores their latest
            values.
        slice_s: Length in seconds of the time slice of a feed that one task processes. Does not
            affect the result.
    """

    columns: tuple[str, ...]
    keys: tuple[str, ...]
    unnest: Callable[[DataFrame], DataFrame]
    preference: tuple[str, ...] = ("entity_index",)
    untracked: tuple[str, ...] = ()
    slice_s: int = HOUR

    def __post_init__(self) -> None:
        attributes = [column for column in self.columns if column not in self.keys]
        if unknown := [column for column in self.untracked if column not in attributes]:
            raise ValueError(
                f"Cannot leave {unknown} untracked. The attributes are {attributes}."
            )

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify an entity across feeds."""
        return [*self.keys, "data_id"]

    @property
    def tracked(self) -> list[str]:
        """The attributes whose changes create a new history row."""
        return [name for name in self.columns if name not in self.keys + self.untracked]

    @property
    def output(self) -> list[str]:
        """The output columns of the history table."""
        return ["data_id", *self.columns, START, END]


def deduplicate_entities(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one entity per distinct snapshot and key, breaking ties by `spec.preference`."""
    entities = spec.unnest(deduplicate_by_key(snapshots))
    return keep_last(entities, [*SNAPSHOT_KEY, *spec.keys], *spec.preference)


def build_snapshot_history(
    snapshots: DataFrame, spec: HistorySpec, earlier: DataFrame | None = None
) -> DataFrame:
    """Build a history from snapshots, which may be duplicated or arrive out of order.

    Rows are valid in the half-open interval from `__START_AT` to `__END_AT`, which is null for
    current rows. The rows valid at a version are exactly that snapshot's deduplicated entities.
    `earlier` history rows are carried over, and extended where the snapshots continue them.

    Snapshots are shuffled while they are still nested and compact. Unnesting, deduplicating keys
    and merging within a slice then share one sort.
    """
    intervals = with_validity(
        with_next_version(deduplicate_by_key(snapshots), ["data_id"], spec.slice_s)
    )
    dedup_window = _key_slice_window(spec).orderBy(START, *spec.preference)
    is_duplicate = F.equal_null(F.lead(START).over(dedup_window), START)
    entities = _with_sort_hash(spec.unnest(intervals), spec).withColumn(
        "_is_outranked", is_duplicate
    )
    return _merge_two_phase(entities.where("NOT _is_outranked"), spec, earlier)


def current_rows(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the open rows of `build_snapshot_history`, using only the latest snapshots' keys."""
    timeline = with_next_version(snapshots.select(SNAPSHOT_KEY).distinct(), ["data_id"])
    timeline = materialize(timeline, "timeline")
    latest = prefilter_by_keys(
        snapshots, timeline.where("next_version IS NULL"), SNAPSHOT_KEY
    )
    current_keys = materialize(
        spec.unnest(latest).select(spec.identity).distinct(), "current-keys"
    )
    entities = prefilter_by_keys(spec.unnest(snapshots), current_keys, spec.identity)
    deduplicated = keep_last(entities, [*SNAPSHOT_KEY, *spec.keys], *spec.preference)
    intervals = with_validity(
        deduplicated.join(force_shuffle_join(timeline), SNAPSHOT_KEY, "left")
    )
    return merge_intervals(intervals, spec).where(F.isnull(END))


def build_change_history(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build a history by applying insert, update and delete records in `version` order.

    Inserts and updates are both treated as upserts, so the history recovers from missing records.
    """
    versioned = with_next_version(
        deduplicate_changes(changes, spec), spec.identity, spec.slice_s
    )
    return _merge_two_phase(
        _with_sort_hash(
            with_validity(versioned.where("change_type != 'delete'")), spec
        ),
        spec,
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Drop heartbeats and change records of unknown type."""
    return changes.where("change_type IN ('insert', 'update', 'delete')")


def deduplicate_changes(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the valid change record with the highest `change_id` per key and version."""
    return keep_last(
        filter_valid_changes(changes), ["version", *spec.identity], "change_id"
    )


def to_change_feed(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert a history to insert, delete, update_preimage and update_postimage records.

    An update is emitted when a key's row ends exactly where its next row starts.
    """
    versions = F.array(F.unix_seconds(START), F.unix_seconds(END))
    bounds = history.select("*", F.posexplode(versions).alias("bound", "version"))
    is_start = F.col("bound") == 0
    is_update = F.count("*").over(Window.partitionBy("version", *spec.identity)) == 2
    change_type = (
        F.when(is_update & is_start, "update_postimage")
        .when(is_update, "update_preimage")
        .when(is_start, "insert")
        .otherwise("delete")
    )
    return bounds.where("version IS NOT NULL").select(
        "data_id", "version", change_type.alias("change_type"), *spec.columns
    )


def point_in_time_join(
    lookups: DataFrame, history: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Join each lookup row to the history rows for its keys that were valid at `timestamp_col`."""
    return interval_join(
        lookups, history, keys, *map(F.unix_seconds, (timestamp_col, START, END))
    )


def flag_late(deliveries: DataFrame, keys: Sequence[str] = ("data_id",)) -> DataFrame:
    """Add `is_late` to distinct versions: true if a higher version of the feed landed earlier."""
    landed_at = F.col("landed_at")
    day = time_slice(F.col("version"), DAY)
    aggregated = aggregate_following(
        deliveries, keys, ["version"], day, overtaken_at=(F.min, landed_at)
    )
    is_late = F.coalesce("overtaken_at", landed_at) < landed_at
    return aggregated.withColumn("is_late", is_late).drop("overtaken_at")


def drop_late_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and drop those that landed after a higher version."""
    deliveries = flag_late(snapshots.select(*SNAPSHOT_KEY, "landed_at").distinct())
    late_versions = materialize(
        deliveries.where("is_late").select(SNAPSHOT_KEY), "late-versions"
    )
    return deduplicate_by_key(snapshots).join(late_versions, SNAPSHOT_KEY, "left_anti")


def with_next_version(
    rows: DataFrame, keys: Sequence[str], slice_s: int = HOUR
) -> DataFrame:
    """Add each key's `next_version`. Rows must be unique by key and `version`."""
    version = F.col("version")
    return aggregate_following(
        rows,
        keys,
        ["version"],
        time_slice(version, slice_s),
        next_version=(F.min, version),
    )


def with_validity(rows: DataFrame) -> DataFrame:
    """Add validity start and end timestamps derived from `version` and `next_version`."""
    return rows.withColumns(
        {
            START: F.timestamp_seconds("version"),
            END: F.timestamp_seconds("next_version"),
        }
    )


def merge_intervals(intervals: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge each key's adjacent intervals that have equal tracked values."""
    return _merge_two_phase(
        _with_sort_hash(intervals.withColumn(SLICE, _slice_of(START, spec)), spec), spec
    )


def _merge_two_phase(
    intervals: DataFrame, spec: HistorySpec, earlier: DataFrame | None = None
) -> DataFrame:
    """Merge intervals within each slice, then across slices.

    Only a key's first row in a slice and a row that extends past the slice can merge further. These
    move to a shared null slice, which therefore holds at most two rows per key and original slice.
    Other rows keep their slice and pass through, which is cheaper than computing phase one twice.
    """
    is_final = ~F.col("_leads") & (_slice_of(END, spec) == F.col(SLICE))
    runs = _merge_in_slices(intervals, spec).withColumn(
        SLICE, F.when(is_final, F.col(SLICE))
    )
    if earlier is not None:
        runs = runs.unionByName(earlier, allowMissingColumns=True)
    merged = _merge_in_slices(_with_sort_hash(runs, spec), spec)
    return merged.select(
        "data_id", *spec.columns, *columns_with_comments(BOUND_COMMENTS)
    )


def _merge_in_slices(intervals: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the last interval of each run, with the run's start. `_leads` marks the first run."""
    window = _key_slice_window(spec).orderBy(START)
    next_start = F.lead(START).over(window)
    merges_with_next = F.isnotnull(END) & F.equal_null(next_start, END)
    for column in spec.tracked:
        merges_with_next &= F.equal_null(F.lead(column).over(window), column)
    run_ends = intervals.withColumns(
        {
            "_goes_on": merges_with_next,
            "_next_start": next_start,
            "_first_start": F.first(START).over(cumulative_window(window)),
        }
    ).where("NOT _goes_on")
    run_start = F.lag("_next_start").over(window)
    return run_ends.withColumns(
        {START: F.coalesce(run_start, "_first_start"), "_leads": F.isnull(run_start)}
    )


def _with_sort_hash(intervals: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add a hash of key and slice. As the leading sort column, it resolves most comparisons."""
    return intervals.withColumn(_HASH, F.xxhash64(SLICE, *spec.identity))


def _key_slice_window(spec: HistorySpec) -> WindowSpec:
    return Window.partitionBy(_HASH, SLICE, *spec.identity)


def _slice_of(timestamp_col: str, spec: HistorySpec) -> Column:
    return time_slice(F.unix_seconds(timestamp_col), spec.slice_s)
