"""Decode protobuf downloads into bronze envelopes or directly into flat vehicle positions."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import diagnostic_sample, list_length, array_sum
from snapflow.functions.protobuf import decode_message
from snapflow.functions.times import epoch_instant
from snapflow.operators.entities import POSITION, VEHICLE_COLUMNS, vehicle_entities
from snapflow.operators.rows import evaluate_once, keep_first
from snapflow.plans.ingest.bronze import (
    BLOB_KEY,
    append_envelopes,
    register_bronze_view,
    filter_new_rows,
)
from snapflow.schemas import (
    FEED_KINDS,
    EXTRA_FIELDS,
    Message,
    document_layout,
    spark_schema,
    with_fields,
)
from snapflow.session import cached, repartition_small_scan
from snapflow.sources.recordings import read_table
from snapflow.sources.store import Store, upsert

DECODE_LOG = "decode_log"
REJECTED_DOWNLOADS = "rejected_downloads"

DECLARED_LAYOUT = document_layout(*FEED_KINDS)
FULL_LAYOUT = with_fields(DECLARED_LAYOUT, EXTRA_FIELDS)

_DOWNLOAD_COLUMNS = ("download_id", "data_id", "blob_id")
_MOTION_FIELDS = ("bearing", "speed")


def decode_downloads(
    downloads: DataFrame, layout: Message = DECLARED_LAYOUT
) -> DataFrame:
    """Decode the header and entities in `feed_bytes` into `document`, or null if malformed."""
    return evaluate_once(
        downloads, document=decode_message(F.col("feed_bytes"), layout)
    )


def validate_downloads(
    downloads: DataFrame, layout: Message = DECLARED_LAYOUT
) -> DataFrame:
    """Add the decode `outcome`, plus `update_ts`, counts and JSON `text` for 'ok' rows."""
    header_timestamp = F.col("document.header.timestamp")
    entities = F.col("document.entity")
    update_ts = epoch_instant(header_timestamp)
    outcome = (
        F.when(F.isnull("document"), "undecodable")
        .when(header_timestamp.isNull(), "missing_header_ts")
        .when(update_ts.isNull(), "bad_header_ts")
        .otherwise("ok")
    )
    derived_columns = {
        "update_ts": update_ts,
        "entity_count": list_length(entities),
        "stop_update_count": array_sum(
            entities.tripUpdate.stopTimeUpdate, F.array_size
        ),
        "alert_text_chars": array_sum(entities, _alert_text_length),
        "text": F.to_json("document", {"ignoreNullFields": "true"}),
    }
    is_ok = F.col("outcome") == "ok"
    return (
        decode_downloads(downloads, layout)
        .withColumn("outcome", outcome)
        .withColumns(
            {name: F.when(is_ok, value) for name, value in derived_columns.items()}
        )
        .drop("document")
    )


def _alert_text_length(entity: Column) -> Column:
    header_length = array_sum(entity.alert.headerText.translation.text, F.length)
    return header_length + array_sum(
        entity.alert.descriptionText.translation.text, F.length
    )


def load_downloads(
    downloads: DataFrame, store: Store, layout: Message = DECLARED_LAYOUT
) -> None:
    """Insert the first valid download per new blob, quarantine invalid ones and log all outcomes.

    Payloads contain the fields in `layout`. Use `with_fields` to extend the declared layout.
    """
    with cached(validate_downloads(downloads, layout)) as validated:
        accepted = keep_first(
            validated.where("outcome = 'ok'"), BLOB_KEY, "fetched_at", "download_id"
        )
        rejected = validated.where("outcome != 'ok'").select(
            *_DOWNLOAD_COLUMNS,
            "fetched_at",
            F.col("outcome").alias("reason"),
            F.length("feed_bytes").alias("byte_count"),
            diagnostic_sample("feed_bytes").alias("sample"),
        )
        store.commit(
            append_envelopes(filter_new_rows(accepted, store, BLOB_KEY), "text"),
            upsert(REJECTED_DOWNLOADS, rejected, ["download_id"]),
            upsert(
                DECODE_LOG,
                validated.drop("fetched_at", "feed_bytes", "text"),
                ["download_id"],
            ),
        )


def decode_vehicle_positions(downloads: DataFrame) -> DataFrame:
    """Return one row per vehicle in each decodable download, without a shuffle."""
    snapshots = (
        decode_downloads(downloads)
        .select("download_id", "data_id", "document.*")
        .withColumn("snapshot_ts", epoch_instant(F.col("header.timestamp")))
    )
    return (
        vehicle_entities(snapshots, *VEHICLE_COLUMNS, "report")
        .where("report IS NOT NULL")
        .withColumns(
            {coordinate: F.col(coordinate).cast("double") for coordinate in POSITION}
        )
        .select(
            "download_id", "entity_index", "data_id", "snapshot_ts", *VEHICLE_COLUMNS
        )
    )


def extract_entity_details(envelopes: DataFrame) -> DataFrame:
    """Return one row per payload entity, with the extra fields available only in `FULL_LAYOUT`."""
    entities = F.variant_get(
        "payload", "$", spark_schema(FULL_LAYOUT).simpleString()
    ).entity
    vehicle = F.col("listed.vehicle")
    trip = F.col("listed.tripUpdate")
    delays = F.concat(
        trip.stopTimeUpdate.arrival.delay, trip.stopTimeUpdate.departure.delay
    )
    # JSON serializes 32-bit floats as short decimals; casting to float restores the exact value.
    motion_columns = (
        vehicle.position[name].cast("float").cast("double").alias(name)
        for name in _MOTION_FIELDS
    )
    return envelopes.select(
        "*", F.posexplode(entities).alias("entity_index", "listed")
    ).select(
        "data_id",
        "blob_id",
        "entity_index",
        F.col("listed.id").alias("entity_id"),
        *motion_columns,
        vehicle.currentStopSequence.alias("current_stop_sequence"),
        vehicle.vehicle.label.alias("vehicle_label"),
        trip.trip.directionId.alias("direction_id"),
        F.array_min(delays).cast("bigint").alias("min_delay_s"),
        F.array_max(delays).cast("bigint").alias("max_delay_s"),
        F.col("listed.alert.cause").alias("alert_cause"),
    )


def decode_downloads_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the recorded downloads into a bronze table and return the decode log."""
    store = Store.scratch(spark, "bronze")
    load_downloads(
        repartition_small_scan(read_table(spark, data_dir, "feed_downloads")), store
    )
    return store.read(DECODE_LOG)


def decode_vehicle_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode flat vehicle positions directly from the recorded binary downloads."""
    return decode_vehicle_positions(
        repartition_small_scan(read_table(spark, data_dir, "feed_downloads"))
    )


def decode_full_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bearing, speed, delay and alert cause from a view of fully decoded downloads."""
    store = Store.scratch(spark, "bronze")
    view_name = f"full_bronze_{uuid.uuid4().hex}"
    load_downloads(
        repartition_small_scan(read_table(spark, data_dir, "feed_downloads")),
        store,
        FULL_LAYOUT,
    )
    register_bronze_view(store, view_name)
    return extract_entity_details(spark.read.table(view_name))
