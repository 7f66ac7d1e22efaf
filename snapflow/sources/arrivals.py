"""Track a stream's input files in tables, so no process holds the full listing in memory.

Spark's file source lists and tracks every file on the driver, which does not scale to a large
landing directory. Here an anti-join finds new files, and the source reads one manifest per batch.
"""

import uuid
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.rows import anti_join_stored
from snapflow.session import cached
from snapflow.sources.paths import SharedPath
from snapflow.sources.recordings import UNLIMITED_FILE_AGE
from snapflow.sources.store import Store, append

_FILE_LIST_SCHEMA = "file_path STRING, modified_at TIMESTAMP, location STRING"
_KNOWN_FILES_TABLE = "known_files"
# Store metadata key for the number of manifests compacted into the known files table.
_MERGED_LISTS_KEY = "merged lists"
_MAX_UNMERGED = 32


class ArrivalLog:
    """A single-writer log of numbered Parquet manifests under `root` that lists each file once.

    Older manifests are also compacted into a table, so file discovery only opens a few of them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._store = Store(spark, root)
        self._lists = f"{self._store.root}/lists"
        SharedPath(spark, self._lists).create_folder()

    def is_empty(self) -> bool:
        """Return True if no files have been recorded or skipped yet."""
        return _KNOWN_FILES_TABLE not in self._store and not self._unmerged()

    def pass_over(self, files: DataFrame) -> None:
        """Mark each `location` in `files` as known, so that `record` skips it."""
        self._store.commit(
            append(_KNOWN_FILES_TABLE, files.select("location").hint("rebalance"))
        )
        self._store.tidy()

    def record(self, files: DataFrame, files_per_manifest: int) -> None:
        """Append files with a new `location`, ordered by `modified_at` and then `file_path`.

        Manifests are published atomically and in order, so a retry after a crash adds only the
        remaining files.
        """
        new_files = self._unknown(files).select("file_path", "modified_at", "location")
        index_cols = {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        with cached(
            new_files.sort("modified_at", "file_path").withColumns(index_cols)
        ) as indexed_files:
            if not (
                partition_stats := indexed_files.groupBy("part")
                .agg(F.min("place"), F.count("*"))
                .collect()
            ):
                return
            partition_ids, min_ids, row_counts = map(
                list, zip(*sorted(partition_stats))
            )
            offsets = [
                min_id - prior_rows
                for min_id, prior_rows in zip(
                    min_ids, accumulate(row_counts, initial=0)
                )
            ]
            row_index = (
                F.col("place")
                - F.map_from_arrays(F.lit(partition_ids), F.lit(offsets))[F.col("part")]
            )
            self._publish(
                indexed_files.withColumn(
                    "list", F.floor(row_index / files_per_manifest)
                ).drop(*index_cols)
            )

    def stream(self) -> DataFrame:
        """Stream the recorded `file_path`, `modified_at` and `location`, one manifest per batch."""
        return self._spark.readStream.load(
            self._lists,
            format="parquet",
            schema=_FILE_LIST_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=1,
            maxFileAge=UNLIMITED_FILE_AGE,
        )

    def _unknown(self, files: DataFrame) -> DataFrame:
        if len(unmerged_ids := self._unmerged()) > _MAX_UNMERGED:
            self._store.notes[_MERGED_LISTS_KEY] = unmerged_ids.stop
            self.pass_over(self._read(*map(self._list, unmerged_ids)))
        elif unmerged_ids:
            files = anti_join_stored(
                files, self._read(*map(self._list, unmerged_ids)), ["location"]
            )
        if _KNOWN_FILES_TABLE in self._store:
            files = anti_join_stored(
                files, self._store.read(_KNOWN_FILES_TABLE), ["location"]
            )
        return files

    def _publish(self, files: DataFrame) -> None:
        """Write one manifest per `list` value, with increasing mtimes to set the stream's order."""
        staging_dir = f"{self._store.root}/_{uuid.uuid4().hex}"
        first_id = self._unmerged().stop
        writer = files.repartition("list").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("list").parquet(staging_dir)
        staged_files = (
            uri.rpartition("/list=")[2].split("/")
            for uri in self._read(staging_dir).inputFiles()
        )
        sorted_files = sorted(
            (int(partition), filename) for partition, filename in staged_files
        )
        for manifest_id, (partition, filename) in enumerate(sorted_files, first_id):
            staged_path = SharedPath(
                self._spark, f"{staging_dir}/list={partition}/{filename}"
            )
            if manifest_id:
                staged_path.date_after(
                    SharedPath(self._spark, self._list(manifest_id - 1))
                )
            staged_path.rename(SharedPath(self._spark, self._list(manifest_id)))
        SharedPath(self._spark, staging_dir).remove()

    def _unmerged(self) -> range:
        first_id = self._store.notes.get(_MERGED_LISTS_KEY, 0)
        missing_ids = (
            i
            for i in count(first_id)
            if not SharedPath(self._spark, self._list(i)).exists()
        )
        return range(first_id, next(missing_ids))

    def _list(self, manifest_id: int) -> str:
        return f"{self._lists}/{manifest_id:010d}.parquet"

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(_FILE_LIST_SCHEMA).parquet(*paths)
