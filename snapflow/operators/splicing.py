"""Merge late or corrected snapshots into an existing history without a full rebuild.

These snapshots fill *gaps*, each extending to the next version already applied to the history. Only
rows that overlap or adjoin a gap can change: they are split there and merged with the late entities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.times import DAY, time_slice
from snapflow.operators.history import (
    END,
    START,
    HistorySpec,
    deduplicate_entities,
    merge_intervals,
    with_validity,
)
from snapflow.operators.ordered import aggregate_following
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    prefilter_by_keys,
    force_shuffle_join,
    anti_join_stored,
)
from snapflow.operators.time_joins import interval_join
from snapflow.session import materialize

# End bound for a gap with no later applied version.
_OPEN_END_SENTINEL = 2**62


def refilled_versions(
    applied: DataFrame, changed: DataFrame, snapshots: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return a materialized table of versions to reprocess, with their next version and gap end.

    `applied` lists the versions the history was built from, and `changed` the late or corrected
    ones. A history row stores the untracked values of its last version. The version before a changed
    one may become a row's last, so it is also reprocessed if there are untracked columns.
    """
    if not spec.untracked:
        applied = applied.where(
            F.col("version") >= changed.agg(F.min("version")).first()[0]
        )
    version = F.col("version")
    is_applied = F.col("is_applied")
    versions = (
        applied.select(*SNAPSHOT_KEY, F.lit(True).alias("is_applied"))
        .union(changed.select(*SNAPSHOT_KEY, F.lit(False)))
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.bool_or(is_applied).alias("was_applied"),
            F.bool_or(~is_applied).alias("is_changed"),
        )
    )
    timeline = aggregate_following(
        versions,
        ["data_id"],
        ["version"],
        time_slice(version, DAY),
        next_version=(F.min, version),
        next_change=(F.min, F.when(F.col("is_changed"), version)),
        gap_end=(F.min, F.when(F.col("was_applied"), version)),
    )
    predicate = (
        "is_changed OR next_change = next_version" if spec.untracked else "is_changed"
    )
    columns = [*SNAPSHOT_KEY, "was_applied", "next_version", "gap_end"]
    to_reprocess = materialize(
        timeline.where(predicate).select(columns), "refilled-versions"
    )
    if spec.untracked and (
        missing := anti_join_stored(to_reprocess, snapshots, SNAPSHOT_KEY).first()
    ):
        raise ValueError(
            f"The history has untracked columns, so it needs version {missing.version} of feed "
            f"{missing.data_id!r} too. Supply the snapshots before late ones, or rebuild it instead."
        )
    return to_reprocess


def splice_changes(
    history: DataFrame, to_reprocess: DataFrame, snapshots: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Compute the history rows to remove and add to apply the versions in `to_reprocess`.

    The result has the history's columns and `action`, which is 'removed' or 'added'.
    """
    gaps = to_reprocess.groupBy("data_id", "gap_end").agg(
        F.min("version").alias("gap_start")
    )
    # No row starts or ends inside a gap. Include adjacent rows, since they may be extended into it.
    gap_bounds = gaps.withColumn(
        "gap_bound", F.explode(F.array_compact(F.array("gap_start", "gap_end")))
    )
    join_bounds = (F.col("gap_bound"), F.unix_seconds(START), F.unix_seconds(END) + 1)
    affected_rows = interval_join(gap_bounds, history, ["data_id"], *join_bounds).drop(
        "gap_bound"
    )
    affected_rows = materialize(
        affected_rows.fillna(_OPEN_END_SENTINEL, ["gap_end"]), "touched-rows"
    )

    late_entities = deduplicate_entities(
        prefilter_by_keys(snapshots, to_reprocess, SNAPSHOT_KEY), spec
    )
    late_intervals = with_validity(
        force_shuffle_join(late_entities).join(to_reprocess, SNAPSHOT_KEY)
    )
    intervals = (
        _subtract_gaps(affected_rows, spec)
        .select(spec.output)
        .union(late_intervals.select(spec.output))
    )
    before = affected_rows.select(*spec.output, F.lit(-1).alias("change"))
    after = merge_intervals(intervals, spec).withColumn("change", F.lit(1))
    return (
        before.union(after)
        .groupBy(spec.output)
        .agg(F.min("change").alias("least"), F.max("change").alias("greatest"))
        .where("least = greatest")
        .withColumn("action", F.when(F.col("least") < 0, "removed").otherwise("added"))
        .drop("least", "greatest")
    )


def _subtract_gaps(affected_rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the segments of history rows that fall outside the gaps they were joined to.

    A segment begins at its row's start or a gap's end, and extends to the start of the next gap.
    """
    start = F.unix_seconds(START)
    end = F.unix_seconds(END)
    version = F.col("version")
    segment_starts = (
        affected_rows.withColumn("version", F.explode(F.array(start, "gap_end")))
        .withColumn("gap_start", F.when(version > start, F.col("gap_start")))
        .drop("gap_end")
        .distinct()
    )
    segments = aggregate_following(
        segment_starts,
        [START, *spec.identity],
        ["version"],
        time_slice(version, DAY),
        next_gap=(F.min, F.col("gap_start")),
    ).withColumn("next_version", F.coalesce("next_gap", end))
    return with_validity(
        segments.where(version < F.coalesce("next_version", F.lit(_OPEN_END_SENTINEL)))
    )
