"""Streaming fleet tables: five-minute window aggregates, vehicle sessions and untracked trips.

Each table is complete whenever its stream stops, and the cost per batch does not grow with the
stream's runtime. The latest results are provisional: later batches may update or retract them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length, array_sum
from snapflow.functions.times import epoch_seconds, time_slice
from snapflow.operators.entities import vehicle_entities
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    prefilter_by_batch_time,
    deduplicate_by_key,
    prefilter_by_keys,
)
from snapflow.operators.time_joins import band_join
from snapflow.plans.ingest.bronze import update_day
from snapflow.plans.transit.fleet import summarize_fleet_snapshots
from snapflow.plans.transit.movements import VEHICLE_KEY
from snapflow.session import cached
from snapflow.sources.recordings import BATCH_BYTES, read_table, stream_rows
from snapflow.sources.registry import with_agency
from snapflow.sources.store import IS_DELETED, IS_OPEN, Store, append, replace, upsert
from snapflow.streaming.lateness import (
    CARRYOVER,
    apply_feed_watermarks,
    is_within_allowed_lateness,
    union_carryover,
    with_watermark,
)
from snapflow.streaming.replay import replay
from snapflow.streaming.runner import upsert_streaming_aggregate, write_stream_to_store

WINDOWS = "fleet_windows"
SESSIONS = "vehicle_sessions"
UNTRACKED_TRIPS = "untracked_trips"
TRIP_MENTIONS = "trip_mentions"

WINDOW_S = 300
# A session ends when its vehicle is not observed for longer than this gap.
SESSION_GAP_S = 300
# A trip is due when one of its arrival times is within this many seconds of the snapshot version.
DUE_WITHIN_S = 60
# A due trip is tracked when it appears in a vehicle snapshot within this many seconds.
SEEN_WITHIN_S = 90


def count_fleet_windows(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Maintain exact snapshot, vehicle and trip counts per feed and window in `fleet_windows`.

    Each window keeps its distinct versions and IDs in state until the watermark passes it.
    """
    summaries = summarize_fleet_snapshots(
        stream_rows(spark, source, "vehicle_snapshots", batch_bytes)
    )
    snapshot_sizes = F.collect_set(F.struct("version", "entities"))
    window_counts = (
        with_watermark(summaries)
        .withColumn("listed", F.explode_outer(F.arrays_zip("vehicle_ids", "trip_ids")))
        .groupBy("data_id", F.window("published_at", f"{WINDOW_S} seconds"))
        .agg(
            list_length(snapshot_sizes).alias("snapshots"),
            array_sum(snapshot_sizes, lambda snapshot: snapshot.entities).alias(
                "entities"
            ),
            list_length(F.collect_set("listed.vehicle_ids")).alias("vehicles"),
            list_length(F.collect_set("listed.trip_ids")).alias("trips"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    upsert_streaming_aggregate(
        window_counts, target, WINDOWS, ["window_start", "data_id"], until_drained
    )


def track_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Maintain each vehicle's in-service sessions in `vehicle_sessions`."""
    snapshots = stream_rows(spark, source, "vehicle_snapshots", batch_bytes)
    vehicles = vehicle_entities(snapshots, "vehicle_id", "trip_id")
    write_stream_to_store(
        vehicles.where("vehicle_id IS NOT NULL"), target, update_sessions, until_drained
    )


def update_sessions(listed: DataFrame, store: Store) -> None:
    """Merge a batch of vehicle observations with the partial sessions that are still open.

    Observations at or after the watermark (`horizon`) are carried over individually, because
    duplicates may still arrive. Earlier ones are compacted to one row per session of any length.
    """
    watermarked = apply_feed_watermarks(listed, store)
    observations = watermarked.snapshots.groupBy(
        F.col("version").alias("starts"), *VEHICLE_KEY
    ).agg(
        F.max("version").alias("ends"),
        F.lit(1).alias("sightings"),
        F.sort_array(F.collect_set("trip_id")).alias("trip_ids"),
    )
    start_s, end_s = F.col("starts"), F.col("ends")
    pending_start = F.when(end_s >= F.col("horizon"), start_s)
    is_open = end_s + SESSION_GAP_S >= F.col("horizon")
    # Add half a second so that partial sessions exactly SESSION_GAP_S apart still merge.
    gap_duration = F.make_interval(secs=end_s - start_s + SESSION_GAP_S + 0.5)
    session_window = F.session_window(F.timestamp_seconds(start_s), gap_duration)
    # Rows that start in the same gap-sized bucket belong to one session. Pre-aggregating reduces a
    # busy vehicle to one row per bucket before the session window, which sorts all of its rows.
    time_bucket = time_slice(start_s, SESSION_GAP_S)
    partial_sessions = (
        union_carryover(observations, store)
        .distinct()
        .join(watermarked.horizons, "data_id")
    )
    with cached(
        _merge_partial_sessions(partial_sessions, time_bucket, pending_start)
    ) as buckets:
        sessions = _merge_partial_sessions(buckets, session_window).select(
            "data_id",
            "vehicle_id",
            F.timestamp_seconds(start_s).alias("start_ts"),
            F.timestamp_seconds(end_s).alias("end_ts"),
            "sightings",
            F.size("trip_ids").cast("bigint").alias("trips"),
            is_open.alias(IS_OPEN),
        )
        carryover = (
            _merge_partial_sessions(buckets, pending_start, session_window)
            .where(is_open)
            .drop("horizon")
        )
        store.commit(
            append(SESSIONS, sessions),
            replace(CARRYOVER, carryover),
            *watermarked.writes,
        )


def _merge_partial_sessions(
    partial_sessions: DataFrame, *group_cols: Column
) -> DataFrame:
    """Aggregate partial sessions into one row per vehicle and combination of `group_cols`."""
    aggregations = {
        "starts": F.min("starts"),
        "ends": F.max("ends"),
        "horizon": F.max("horizon"),
        "sightings": F.sum("sightings"),
        "trip_ids": F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("trip_ids")))
        ),
    }
    return (
        partial_sessions.groupBy(*VEHICLE_KEY, *group_cols)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*VEHICLE_KEY, *aggregations)
    )


def find_untracked_trips(
    spark: SparkSession,
    trip_source: str,
    vehicle_source: str,
    target: str,
    feeds: DataFrame,
    until_drained: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Write trips that are due at a stop but not reported by any vehicle to `untracked_trips`."""

    def is_arrival_due(stop: Column) -> Column:
        return (
            F.abs(epoch_seconds(stop.arrival.time) - F.col("version")) <= DUE_WITHIN_S
        )

    def is_trip_due(trip_update: Column) -> Column:
        is_canceled = trip_update.trip.scheduleRelationship.eqNullSafe("CANCELED")
        return ~is_canceled & F.exists(trip_update.stopTimeUpdate, is_arrival_due)

    due_trips = stream_rows(
        spark, trip_source, "trip_snapshots", batch_bytes
    ).withColumns(
        {
            "is_due": F.lit(True),
            "trip_ids": F.filter("entity.tripUpdate", is_trip_due).trip.tripId,
        }
    )
    observed_trips = stream_rows(
        spark, vehicle_source, "vehicle_snapshots", batch_bytes
    ).withColumns(
        {"is_due": F.lit(False), "trip_ids": F.col("entity.vehicle.trip.tripId")}
    )
    mentions = due_trips.drop("header", "entity").union(
        observed_trips.drop("header", "entity")
    )
    on_time_mentions = with_agency(mentions.where(is_within_allowed_lateness()), feeds)
    write_stream_to_store(on_time_mentions, target, update_untracked, until_drained)


def update_untracked(batch: DataFrame, store: Store) -> None:
    """Log a batch's due and observed trips, and insert or retract untracked trips accordingly.

    Only log rows within minutes of the batch are read, and nothing is rewritten, so either stream
    can lag or stay idle indefinitely without losing rows or increasing the cost per batch.
    """
    is_due = F.col("is_due")
    mention_key = [*SNAPSHOT_KEY, "is_due"]
    new_mentions = deduplicate_by_key(batch, mention_key).withColumn(
        "update_ts", F.timestamp_seconds("version")
    )

    def get_untracked_trips(mentions: DataFrame) -> DataFrame:
        trips = mentions.withColumn("trip_id", F.explode(F.array_compact("trip_ids")))
        due_trips = trips.where(is_due).select(
            "data_id", "version", "trip_id", "agency_id"
        )
        observed_trips = trips.where(~is_due).selectExpr(
            "version AS seen_at", "trip_id", "agency_id"
        )
        return band_join(
            due_trips.distinct(),
            observed_trips.distinct(),
            ["trip_id", "agency_id"],
            "version",
            "seen_at",
            band=(-SEEN_WITHIN_S, SEEN_WITHIN_S),
            how="left_anti",
        )

    with cached(new_mentions.select("*", update_day())) as new_mentions:
        history = new_mentions.limit(0)
        if TRIP_MENTIONS in store:
            # Double the range: a new observation affects due trips that may also match older ones.
            in_range = prefilter_by_batch_time(
                store.read(TRIP_MENTIONS), new_mentions, 2 * SEEN_WITHIN_S
            )
            history = prefilter_by_keys(
                in_range, new_mentions.select("agency_id").distinct(), ["agency_id"]
            )
        before = get_untracked_trips(history).withColumn(IS_DELETED, F.lit(True))
        after = get_untracked_trips(history.unionByName(new_mentions)).withColumn(
            IS_DELETED, F.lit(False)
        )
        changes = (
            before.union(after)
            .groupBy("data_id", "version", "trip_id", "agency_id")
            .agg(F.count("*").alias("sides"), F.bool_and(IS_DELETED).alias(IS_DELETED))
            .where("sides = 1")
            .drop("sides")
        )
        store.commit(
            upsert(UNTRACKED_TRIPS, changes, ["version", "trip_id", "data_id"]),
            append(
                TRIP_MENTIONS,
                new_mentions.hint("rebalance", "update_day"),
                ["update_day"],
            ),
        )


def stream_fleet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded snapshots and count vehicles and trips per feed and five-minute window."""
    return replay(spark, data_dir, ["vehicle_snapshots"], count_fleet_windows).read(
        WINDOWS
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded snapshots and return each vehicle's in-service sessions."""
    return replay(spark, data_dir, ["vehicle_snapshots"], track_sessions).read(SESSIONS)


def stream_untracked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trip and vehicle snapshots and return predicted trips with no matching vehicle."""
    job = partial(find_untracked_trips, feeds=read_table(spark, data_dir, "feeds"))
    store = replay(spark, data_dir, ["trip_snapshots", "vehicle_snapshots"], job)
    return store.read(UNTRACKED_TRIPS)
