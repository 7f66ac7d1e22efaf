"""Replay recorded tables through a streaming job to rebuild its output or test a change.

Every recorded row is delivered once, unchanged and in arrival order. The job stops after each
replay batch and resumes from its checkpoint. A replay batch runs as a single micro-batch because
its files are unordered, so the number of batches is chosen to keep each at a typical size.
Snapshot files keep their recorded order, so their stream does its own micro-batching.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.rows import force_shuffle_join
from snapflow.session import scratch_folder
from snapflow.sources.landing import LandingArchive, LandingFolder
from snapflow.sources.paths import SharedPath
from snapflow.sources.recordings import BATCH_BYTES, read_table, table_path
from snapflow.sources.store import Store

# Each row holds a full document, so this many rows per file gives a reasonable task size.
_ROWS_PER_FILE = 5_000


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., None],
    arrival: str = "landed_at",
    num_batches: int = 3,
) -> Store:
    """Replay recorded tables through `job` and return its output store.

    The job is called as `job(spark, *sources, target, until_drained=True, batch_bytes=None)`.
    """
    replay_dir = scratch_folder(spark, "replay")
    recordings = {
        f"{replay_dir}/{table}": read_table(spark, data_dir, table) for table in tables
    }
    total_bytes = sum(
        SharedPath(spark, table_path(data_dir, table)).size() for table in tables
    )
    num_batches = max(num_batches, total_bytes // BATCH_BYTES + 1)
    batch_index_col = _delivery_batch_index(
        list(recordings.values()), arrival, num_batches
    )
    for source_dir, df in recordings.items():
        writer = df.withColumn("held", batch_index_col).write.partitionBy("held")
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(source_dir)

    sources = [f"{source_dir}/arrived-*" for source_dir in recordings]
    target = f"{replay_dir}/target"
    for batch_index in range(num_batches):
        for source_dir in recordings:
            if (
                partition_dir := SharedPath(spark, f"{source_dir}/held={batch_index}")
            ).exists():
                partition_dir.rename(
                    SharedPath(spark, f"{source_dir}/arrived-{batch_index}")
                )
        job(spark, *sources, target, until_drained=True, batch_bytes=None)
    return Store(spark, target)


def replay_files(
    spark: SparkSession, data_dir: str, job: Callable[..., None], num_batches: int = 2
) -> None:
    """Unpack recorded files into a new landing folder, calling `job(folder, ...)` per batch."""
    archive = read_table(spark, data_dir, "snapshot_files")
    folder = _ReplayLandingFolder(archive)
    batch_index_col = _delivery_batch_index([archive], "modified_at", num_batches)
    for batch_index in range(num_batches):
        LandingArchive(archive.where(batch_index_col == batch_index)).unpack(folder)
        job(folder, until_drained=True)


class _ReplayLandingFolder(LandingFolder):
    """A scratch landing folder that reports recorded arrival times instead of file copy times."""

    def __init__(self, archive: DataFrame) -> None:
        spark = archive.sparkSession
        super().__init__(spark, scratch_folder(spark, "landing"), prefix="")
        self._landings = force_shuffle_join(archive.select("file_path", "modified_at"))

    def _listing(self, any_depth: bool = False) -> DataFrame:
        return (
            super()
            ._listing(any_depth)
            .drop("modified_at")
            .join(self._landings, "file_path")
        )


def _delivery_batch_index(
    dfs: Sequence[DataFrame], arrival: str, num_batches: int
) -> Column:
    """Return each row's zero-based batch index, using approximate quantiles of `arrival`."""
    arrival_micros = F.unix_micros(arrival)
    arrival_times = reduce(
        DataFrame.union, (df.select(arrival_micros.alias("moment")) for df in dfs)
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = arrival_times.approxQuantile(
        "moment", probabilities, relativeError=0.03 / num_batches
    )
    return sum(
        ((arrival_micros > int(boundary)).cast("int") for boundary in boundaries),
        start=F.lit(0),
    )
