"""The landing folder: one folder per feed, one JSON file per snapshot, `DATA_ID/VERSION.json`.

Spark's file sources skip hidden and empty files and collect the full listing on the driver. A file
catalog must include those files, and a backfill should open only the files it needs, so listing,
loading and writing run on the executors through `pyarrow.fs`. Streams do the same when given an
`ArrivalLog` to track their file names.

Folder and file names are percent-encoded on disk to prevent path traversal through a feed id.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import batched
from typing import Protocol, Self
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import epoch_seconds
from snapflow.session import force_evaluation, materialize, scratch_folder
from snapflow.sources.arrivals import ArrivalLog
from snapflow.sources.paths import SharedPath
from snapflow.sources.recordings import UNLIMITED_FILE_AGE
from snapflow.sources.views import sql_text

FILES_PER_BATCH = 100_000

_LISTING_SCHEMA = (
    "file_path STRING, modified_at TIMESTAMP, size BIGINT, location STRING"
)
_EMPTY_NAME = "%00"
_MAX_PUSHED_PATHS = 2_000


def parse_file_paths(files_df: DataFrame) -> DataFrame:
    """Parse `file_path` into feed id, version and file status columns.

    The version is the number before the first dot in the file name. `load_path` is the canonical
    snapshot path for that version. `status` is 'snapshot' for the file at that path, 'sibling' for
    other versioned files, such as `17.json.bak`, and 'bad_file_name' otherwise.
    """
    path = F.col("clean_path")
    version = F.col("version")
    status = (
        F.when(version.isNull(), "bad_file_name")
        .when(F.col("load_path") == path, "snapshot")
        .otherwise("sibling")
    )
    return (
        files_df.withColumn("clean_path", F.regexp_replace("file_path", r"\Adbfs:", ""))
        .withColumn("data_id", F.try_element_at(F.split(path, "/"), F.lit(-2)))
        .withColumn("file_name", _last_segment(path))
        .withColumn("stem", F.substring_index("file_name", ".", 1))
        .withColumn("version", epoch_seconds(F.col("stem")))
        .withColumn(
            "load_path", F.concat(_parent_prefix(path), version, F.lit(".json"))
        )
        .withColumn("status", status)
    )


def is_snapshot_file() -> Column:
    """Check if `file_path` ends in `/DATA_ID/VERSION.json`. The version may have leading zeros."""
    return F.col("file_path").rlike(r"/[^/]*/[0-9]{1,10}\.json\z")


def _last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _parent_prefix(path: Column) -> Column:
    return F.left(path, F.length(path) - F.length(_last_segment(path)))


class Landing(Protocol):
    """Interface for listing and loading snapshot files."""

    def files(self) -> DataFrame:
        """List the `file_path` and `modified_at` of every file without reading its content."""

    def load(self, files_df: DataFrame) -> DataFrame:
        """Add `file_text` to rows returned by `files`."""


class LandingArchive:
    """A landing folder archived as a table of `file_path`, `modified_at` and `file_text`."""

    def __init__(self, archive_df: DataFrame) -> None:
        self._archive = archive_df

    def files(self) -> DataFrame:
        """List the `file_path` and `modified_at` of every file without reading `file_text`."""
        return self._archive.drop("file_text")

    def load(self, files_df: DataFrame) -> DataFrame:
        """Add `file_text` to rows returned by `files`.

        Short path lists are pushed down to the scan to enable data skipping.
        """
        # Materializing gives Spark accurate size statistics, so only `files_df` may be broadcast.
        files_df, contents_df = materialize(files_df, "chosen"), self._archive.drop(
            "modified_at"
        )
        paths = [
            path for (path,) in files_df.select("file_path").head(_MAX_PUSHED_PATHS + 1)
        ]
        if len(paths) <= _MAX_PUSHED_PATHS:
            contents_df = contents_df.where(
                f"file_path IN ({', '.join(map(sql_text, paths)) or 'NULL'})"
            )
        return files_df.join(contents_df, "file_path")

    def unpack(self, folder: "LandingFolder") -> None:
        """Extract the files to `folder`, which lists the original paths if `prefix` is empty."""
        path = F.col("file_path")
        parent = F.regexp_replace(_parent_prefix(path), r"/\z", "")
        files_df = self._archive.withColumns(
            {"folder": parent, "file_name": _last_segment(path)}
        )
        folder.write(files_df)


class LandingFolder:
    """A landing folder on a file system or object store accessible to all executors.

    Each `file_path` is reported as `{prefix}{folder}/{name}`. The prefix defaults to the root with
    a trailing slash.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.prefix = f"{self.root}/" if prefix is None else prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a landing folder in the shared scratch space, with an empty path prefix."""
        return cls(spark, scratch_folder(spark, "landing"), prefix="")

    def files(self) -> DataFrame:
        """List `file_path`, `modified_at`, `size` and `location` of all files, even hidden ones.

        The listing is materialized so that a job sees a consistent set of files as more arrive.
        """
        return materialize(self._listing(), "listing")

    def json_files(self) -> DataFrame:
        """List JSON files recursively, with the schema of `files`. Each action lists them again."""
        return self._listing(any_depth=True).where(F.col("location").endswith(".json"))

    def empty_files(self) -> DataFrame:
        """List the empty files, which Spark's file source skips, with the schema of `stream`."""
        empty_files_df = self._listing().where("size = 0")
        return empty_files_df.select(
            "file_path", "modified_at", F.lit("").alias("file_text")
        )

    def locate(self, files_df: DataFrame) -> DataFrame:
        """Add the `location` column required by `load`, derived from `folder` and `file_name`."""
        _, root = self._open()

        @F.arrow_udf("string")
        def build_location(folders: pa.Array, names: pa.Array) -> pa.Array:
            pairs = zip(folders.to_pylist(), names.to_pylist())
            return pa.array(
                [
                    f"{root}/{_encode_name(feed)}/{_encode_name(name)}"
                    for feed, name in pairs
                ]
            )

        return files_df.withColumn("location", build_location("folder", "file_name"))

    def load(self, files_df: DataFrame, missing_ok: bool = False) -> DataFrame:
        """Add `file_text` to rows returned by `files`, opening only those files.

        With `missing_ok`, `file_text` is null for files deleted since they were listed.
        """
        filesystem, _ = self._open()

        def read_text(location: str) -> str | None:
            try:
                with filesystem.open_input_stream(location, compression=None) as stream:
                    return stream.read().decode(errors="replace")
            except FileNotFoundError:
                if missing_ok:
                    return None
                raise

        def add_file_text(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(max_chunksize=64):
                    contents = [
                        read_text(location)
                        for location in chunk["location"].to_pylist()
                    ]
                    yield chunk.append_column(
                        "file_text", pa.array(contents, pa.string())
                    )

        schema = files_df.withColumn("file_text", F.lit(None).cast("string")).schema
        return self._spread(files_df, "location").mapInArrow(add_file_text, schema)

    def write(self, files_df: DataFrame) -> None:
        """Write one file per row of `folder`, `file_name` and `file_text`.

        Each write is atomic: the content goes to a hidden temporary file, which is then renamed.
        Files with identical content are skipped, so retries are idempotent.
        """
        filesystem, root = self._open()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder, name, text in zip(*batch.columns):
                    parent = f"{root}/{_encode_name(folder.as_py())}"
                    _publish(
                        filesystem, parent, _encode_name(name.as_py()), text.as_buffer()
                    )
                yield pa.record_batch({"files": [batch.num_rows]})

        filesystem.create_dir(root)
        df = self._spread(
            files_df.select("folder", "file_name", "file_text"), "folder", "file_name"
        )
        force_evaluation(df.mapInArrow(write_files, "files BIGINT"))

    def announce(
        self, arrivals: ArrivalLog, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Record newly discovered JSON files in `arrivals` for its stream, oldest first."""
        arrivals.record(self.json_files(), files_per_batch)

    def stream(
        self, files_per_batch: int = FILES_PER_BATCH, arrivals: ArrivalLog | None = None
    ) -> DataFrame:
        """Stream the `file_path`, `modified_at` and `file_text` of JSON files as they arrive.

        With `arrivals`, executors list and read both existing files and those that `announce`
        discovers later. Without it, the driver lists and tracks every file, which only suits small
        folders, and empty files are skipped.
        """
        if arrivals:
            self.announce(arrivals, files_per_batch)
            loaded_df = self.load(arrivals.stream(), missing_ok=True)
            return loaded_df.where("file_text IS NOT NULL").drop("location")
        files_df = self.spark.readStream.load(
            f"{self.root}/*",
            format="binaryFile",
            schema="path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
            pathGlobFilter="*.json",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        folder, name = (
            _decode_name_column(F.element_at(F.split("path", "/"), position))
            for position in (-2, -1)
        )
        return files_df.select(
            F.concat(F.lit(self.prefix), folder, F.lit("/"), name).alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string").alias("file_text"),
        )

    def _listing(self, any_depth: bool = False) -> DataFrame:
        """List files in the feed folders. With `any_depth`, include root-level and nested files."""
        filesystem, root = self._open()
        prefix = self.prefix

        def list_feed_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                folders = [root] if any_depth else []
                folders += (
                    entry.path
                    for entry in _list_entries(filesystem, root)
                    if not entry.is_file
                )
                yield pa.record_batch({"folder": pa.array(folders, pa.string())})

        def walk_files(folder: str) -> Iterator[tuple[str, pyarrow.fs.FileInfo]]:
            parent = f"{prefix}{_decode_name(folder.rpartition('/')[2])}/"
            for entry in _list_entries(filesystem, folder):
                if entry.is_file:
                    yield parent + _decode_name(entry.base_name), entry
                elif any_depth and folder != root and not _is_hidden(entry.base_name):
                    yield from walk_files(entry.path)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (
                name for batch in batches for name in batch["folder"].to_pylist()
            ):
                for chunk in batched(walk_files(folder), 10_000):
                    columns = {
                        "file_path": [file_path for file_path, _ in chunk],
                        "modified_at": [entry.mtime for _, entry in chunk],
                        "size": [entry.size for _, entry in chunk],
                        "location": [entry.path for _, entry in chunk],
                    }
                    yield pa.record_batch(columns)

        folders_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_feed_folders, "folder STRING"
        )
        return self._spread(folders_df, "folder").mapInArrow(
            list_files, _LISTING_SCHEMA
        )

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the root's file system and path, using Spark's path resolution."""
        uri = SharedPath(self.spark, self.root).uri().replace("s3a://", "s3://", 1)
        return pyarrow.fs.FileSystem.from_uri(uri)

    def _spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition to run file I/O on all cores, since row size does not reflect its cost."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(min(shuffle_partitions, 4 * num_cores), *columns)


def _list_entries(
    filesystem: pyarrow.fs.FileSystem, folder: str
) -> Iterator[pyarrow.fs.FileInfo]:
    """Yield a folder's entries. Local mounts are listed lazily; Arrow lists others eagerly."""
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem) and os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(
            pyarrow.fs.FileSelector(folder, allow_not_found=True)
        )


def _is_hidden(name: str) -> bool:
    """Check if Spark's file sources would skip a folder with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _encode_name(name: str) -> str:
    if not name.strip("."):
        return name.replace(".", "%2E") or _EMPTY_NAME
    return quote(name, safe=" ()")


def _decode_name(name: str) -> str:
    return "" if name == _EMPTY_NAME else unquote(name)


def _decode_name_column(name: Column) -> Column:
    """Decode a column of percent-encoded names, like `_decode_name`."""
    unquoted = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name == _EMPTY_NAME, "").otherwise(F.coalesce(unquoted, name))


def _publish(
    filesystem: pyarrow.fs.FileSystem, folder: str, name: str, content: pa.Buffer
) -> None:
    target_path = f"{folder}/{name}"
    if filesystem.get_file_info(target_path).size == content.size:
        with filesystem.open_input_stream(target_path, compression=None) as stream:
            if stream.read() == content.to_pybytes():
                return
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, target_path)
