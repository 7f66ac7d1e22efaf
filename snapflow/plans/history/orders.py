"""Compare versioning whole snapshots before flattening with flattening first.

A snapshot changes whenever any vehicle does, so versioning first stores unchanged vehicles
repeatedly. The comparison reports this storage overhead per feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length
from snapflow.functions.times import epoch_seconds
from snapflow.operators.entities import vehicle_entities
from snapflow.operators.history import START, HistorySpec, build_snapshot_history
from snapflow.operators.rows import SNAPSHOT_KEY, deduplicate_by_key, force_shuffle_join
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.sources.recordings import read_table

_SNAPSHOT_STATE_SPEC = HistorySpec(
    ("state_digest", "state_size"),
    keys=(),
    unnest=lambda states: states,
    preference=("version",),
)


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's vehicle count and an order-independent SHA-256 of the vehicle values.

    Comparing digests avoids shuffling the entities themselves.
    """

    def normalize_entity(entity: Column) -> Column:
        report = entity.vehicle
        # Adding zero normalizes -0.0 to 0.0, so equal values produce the same hash.
        return F.struct(
            entity.id.alias("e"),
            report.trip.tripId.alias("t"),
            report.vehicle.id.alias("v"),
            epoch_seconds(report.timestamp).alias("s"),
            (report.position.latitude + 0.0).alias("y"),
            (report.position.longitude + 0.0).alias("x"),
        )

    state_json = F.coalesce(
        F.to_json(F.sort_array(F.transform("entity", normalize_entity))), F.lit("[]")
    )
    return snapshots.select(
        *SNAPSHOT_KEY,
        F.unhex(F.sha2(state_json, 256)).alias("state_digest"),
        list_length("entity.id").alias("state_size"),
    )


def state_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of a feed's consecutive identical snapshots, including empty ones."""
    return build_snapshot_history(snapshot_states(snapshots), _SNAPSHOT_STATE_SPEC)


def flattened_state_history(snapshots: DataFrame) -> DataFrame:
    """Return the entities of each run of identical snapshots, with the run's validity interval."""
    runs = state_history(snapshots).withColumn("version", F.unix_seconds(START))
    first_snapshots = force_shuffle_join(deduplicate_by_key(snapshots)).join(
        runs, SNAPSHOT_KEY
    )
    return vehicle_entities(first_snapshots).select(VEHICLE_HISTORY_SPEC.output)


def compare_versioning_strategies(snapshots: DataFrame) -> DataFrame:
    """Count rows per feed with no versioning, per-key versioning and whole-snapshot versioning."""
    row_count = F.count("*")
    entity_count = F.sum("state_size")
    snapshot_sizes = snapshot_states(snapshots).drop("state_digest").distinct()
    flat_counts = snapshot_sizes.groupBy("data_id").agg(
        row_count.alias("snapshots"), entity_count.alias("flat_rows")
    )
    keyed_counts = (
        build_snapshot_history(snapshots, VEHICLE_HISTORY_SPEC)
        .groupBy("data_id")
        .agg(row_count.alias("keyed_rows"))
    )
    states = state_history(snapshots)
    state_counts = states.groupBy("data_id").agg(
        row_count.alias("whole_versions"), entity_count.alias("whole_rows")
    )
    return (
        flat_counts.join(keyed_counts, "data_id", "left")
        .fillna(0, ["keyed_rows"])
        .join(state_counts, "data_id")
    )


def history_then_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle history by versioning whole snapshots before flattening."""
    return flattened_state_history(read_table(spark, data_dir, "vehicle_snapshots"))


def history_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the versioning strategies for each recorded feed."""
    return compare_versioning_strategies(
        read_table(spark, data_dir, "vehicle_snapshots")
    )
