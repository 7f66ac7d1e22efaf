"""List landed snapshot files, find pending versions, and export envelopes as snapshot files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import is_object, list_length, parse_document
from snapflow.functions.times import DAY, time_slice
from snapflow.operators.ordered import aggregate_preceding
from snapflow.operators.rows import (
    SNAPSHOT_KEY,
    deduplicate_by_key,
    evaluate_once,
    keep_first,
)
from snapflow.plans.ingest.bronze import PUBLICATION_KEY
from snapflow.schemas import FEED_KINDS
from snapflow.session import cached, materialize
from snapflow.sources.landing import (
    Landing,
    LandingArchive,
    LandingFolder,
    parse_file_paths,
)
from snapflow.sources.recordings import read_table
from snapflow.sources.registry import filter_after_cursors

_OTHER_KIND = "other_kind"


def get_pending_versions(files: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return each feed's unprocessed versions, ranked from 1 in ascending numeric order."""
    versions = (
        filter_after_cursors(
            parse_file_paths(files).where("data_id IS NOT NULL"), cursors
        )
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_modified_at"),
        )
    )
    day = time_slice(F.col("version"), DAY)
    queued = aggregate_preceding(
        versions, ["data_id"], ["version"], day, ahead=(F.sum, F.lit(1))
    )
    position = (F.zeroifnull("ahead") + 1).alias("queue_position")
    return queued.select(
        "data_id", "version", position, "file_count", "first_modified_at"
    )


def load_next_snapshots(
    landing: Landing, cursors: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Load the earliest pending version and its document for all registered feeds in one batch.

    Each document is parsed with its feed kind's declared schema into the column of that name, or
    into `other_kind` for unknown kinds. `status` is 'loaded', 'unreadable' (a corrupt file, or only
    a sibling file such as `17.json.tmp`) or 'none'. At most one file per feed is loaded.
    """
    kind = F.col("feed_kind")
    text = F.col("file_text")
    is_snapshot_file = F.col("file_name") == F.concat("version", F.lit(".json"))
    pending = filter_after_cursors(parse_file_paths(landing.files()), cursors).join(
        feeds, "data_id", "left_semi"
    )
    next_files = keep_first(
        pending, ["data_id"], "version", F.desc(is_snapshot_file), F.desc("file_path")
    )
    file_contents = landing.load(next_files).select(
        "data_id",
        F.col("version").alias("next_version"),
        F.when(is_snapshot_file, text).alias("file_text"),
    )

    documents = {
        name: parse_document(F.when(kind == name, text), name) for name in FEED_KINDS
    }
    documents[_OTHER_KIND] = parse_document(F.when(~kind.isin(*FEED_KINDS), text))
    status = (
        F.when(F.isnull("next_version"), "none")
        .when(F.greatest(*map(F.isnotnull, documents)), "loaded")
        .otherwise("unreadable")
    )
    parsed = evaluate_once(feeds.join(file_contents, "data_id", "left"), **documents)
    return parsed.select("data_id", "next_version", status.alias("status"), *documents)


def export_envelopes(envelopes: DataFrame, folder: LandingFolder) -> DataFrame:
    """Write envelopes as `DATA_ID/VERSION.json` files, and list the blobs that were written.

    The version is the header timestamp. If blobs share a version, the one with the highest id is
    written and `superseded` counts the others. Payloads that aren't JSON objects are skipped.
    """
    serialized = envelopes.select(*PUBLICATION_KEY, F.col("payload").cast("string"))
    export_files = (
        deduplicate_by_key(serialized, PUBLICATION_KEY)
        .where(is_object(F.col("payload")))
        .groupBy(F.unix_seconds("update_ts").alias("version"), "data_id")
        .agg(
            F.max("blob_id").alias("blob_id"),
            (F.count("*") - 1).alias("superseded"),
            F.max_by("payload", "blob_id").alias("file_text"),
        )
        .withColumns(_export_path_columns())
    )
    relative_path = F.concat_ws("/", "folder", "file_name").alias("relative_path")
    with cached(export_files):
        folder.write(export_files)
        manifest = export_files.select(
            "data_id", "version", relative_path, "blob_id", "superseded"
        )
        return materialize(manifest, "exported")


def _export_path_columns() -> dict[str, Column]:
    return {
        "folder": F.col("data_id"),
        "file_name": F.concat("version", F.lit(".json")),
    }


def _read_landing_archive(spark: SparkSession, data_dir: str) -> LandingArchive:
    return LandingArchive(read_table(spark, data_dir, "snapshot_files"))


def list_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed, version and load path of each landed file, flagging non-snapshot files."""
    return parse_file_paths(_read_landing_archive(spark, data_dir).files()).drop(
        "modified_at"
    )


def pending_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's unprocessed versions, ranked in processing order."""
    cursors = read_table(spark, data_dir, "feed_cursors")
    return get_pending_versions(_read_landing_archive(spark, data_dir).files(), cursors)


def next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the next pending snapshot, if any, for each registered feed."""
    snapshots = load_next_snapshots(
        _read_landing_archive(spark, data_dir),
        read_table(spark, data_dir, "feed_cursors"),
        read_table(spark, data_dir, "feeds"),
    )
    documents = [F.col(name) for name in (*FEED_KINDS, _OTHER_KIND)]
    entity_count = sum(list_length(document.entity) for document in documents)
    return snapshots.select(
        "data_id",
        "next_version",
        "status",
        F.coalesce(*(document.header.timestamp for document in documents)).alias(
            "header_timestamp"
        ),
        F.when(F.col("status") == "loaded", entity_count).alias("entity_count"),
    )


def export_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recorded envelopes as snapshot files, and count the entities in each file."""
    folder = LandingFolder.scratch(spark)
    exported = export_envelopes(read_table(spark, data_dir, "bronze_envelopes"), folder)
    reloaded = folder.load(folder.locate(exported.withColumns(_export_path_columns())))
    entity_count = list_length(parse_document(F.col("file_text")).entity)
    return reloaded.select(*exported.columns, entity_count.alias("entity_count"))
