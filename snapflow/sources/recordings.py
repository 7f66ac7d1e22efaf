"""Readers and explicit schemas for a folder of recorded Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from snapflow.schemas import (
    SERVICE_ALERTS,
    STOP_UPDATE,
    TRIP_UPDATES,
    VEHICLE_POSITIONS,
    Message,
    document_layout,
    spark_schema,
    without_fields,
)
from snapflow.sources.views import sql_text

BATCH_BYTES = 1 << 30
# By default, a file stream skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "3650000d"

SNAPSHOT_TABLES = {
    VEHICLE_POSITIONS: "vehicle_snapshots",
    TRIP_UPDATES: "trip_snapshots",
    SERVICE_ALERTS: "alert_snapshots",
}


def _snapshot_schema(layout: Message) -> str:
    document_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in spark_schema(layout)
    )
    return f"data_id STRING, version BIGINT, landed_at TIMESTAMP, {document_ddl}"


TABLE_SCHEMAS = {
    "feeds": "data_id STRING, agency_id STRING, feed_kind STRING",
    "feed_cursors": "data_id STRING, latest_version BIGINT",
    "feed_polls": """
        poll_id BIGINT, data_id STRING, polled_at TIMESTAMP,
        meta_status INT, meta_body STRING, feed_status INT, feed_body STRING""",
    "feed_downloads": """
        download_id BIGINT, data_id STRING, blob_id STRING, fetched_at TIMESTAMP,
        feed_bytes BINARY""",
    "bronze_envelopes": "update_ts TIMESTAMP, data_id STRING, blob_id STRING, payload STRING",
    "snapshot_files": "file_path STRING, modified_at TIMESTAMP, file_text STRING",
    "vehicle_changes": """
        change_id BIGINT, data_id STRING, version BIGINT, change_type STRING, landed_at TIMESTAMP,
        entity_id STRING, trip_id STRING, vehicle_id STRING, position_update_ts TIMESTAMP,
        vehicle_latitude DOUBLE, vehicle_longitude DOUBLE""",
    "position_lookups": "lookup_id BIGINT, data_id STRING, vehicle_id STRING, asked_at TIMESTAMP",
    **{
        table: _snapshot_schema(document_layout(kind))
        for kind, table in SNAPSHOT_TABLES.items()
    },
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a recorded table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_rows(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the Parquet files at `location` with the declared schema of `table`."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List `file_path`, `file_size` and `file_modification_time` of the files at `location`."""
    fields = ("file_path", "file_size", "file_modification_time")
    return spark.read.load(location, "binaryFile").select(
        [f"_metadata.{name}" for name in fields]
    )


def read_files(
    spark: SparkSession, location: str, table: str, paths: Iterable[str]
) -> DataFrame:
    """Read a subset of the paths returned by `list_files` with the declared schema of `table`."""
    in_list = ", ".join(map(sql_text, paths))
    return (
        read_rows(spark, location, table)
        .where(f"_metadata.file_path IN ({in_list})")
        .select("*")
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a recorded table from `data_dir`."""
    return read_rows(spark, table_path(data_dir, table), table)


def read_trips(spark: SparkSession, data_dir: str, *stop_fields: str) -> DataFrame:
    """Read the recorded trip snapshots, pruning each stop to `stop_fields`.

    Spark's nested schema pruning handles a single array, but not an array within an array.
    """
    pruned_fields = [field for field in STOP_UPDATE if field.name not in stop_fields]
    schema = _snapshot_schema(
        without_fields(document_layout(TRIP_UPDATES), pruned_fields)
    )
    return spark.read.schema(schema).parquet(table_path(data_dir, "trip_snapshots"))


def stream_rows(
    spark: SparkSession,
    location: str,
    table: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `location` with the declared schema of `table`.

    There is no file age limit. Backlogs are read in batches of about `batch_bytes`, oldest first.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(location)
