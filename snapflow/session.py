"""Spark session setup, shared scratch space, and DataFrame caching and materialization."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snapflow.sources.paths import SharedPath

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the call site of every column expression makes plans three times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let micro-batches reuse generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Cluster and spark-submit settings take precedence over these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep splits and batches small: each row is a whole document, which compresses about 50x.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession tuned for these jobs. Results do not depend on this tuning."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("snapflow").config(map=startup_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    context = spark.sparkContext
    defaults = dict(_DEFAULT_SETTINGS)
    if context.master.startswith("local"):
        # Stateful streams checkpoint every shuffle partition in every batch, even empty ones.
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    submitted_conf = context.getConf()
    for name, value in defaults.items():
        if name not in startup_settings and not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs in a single process may leave that setting out, and gets a temporary
    folder. The session's own settings are never changed.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/snapflow/{label}-{uuid.uuid4().hex}"


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="snapflow-")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing `rows` to shared scratch space, which survives executor loss."""
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, label))


def successive_tables(label: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loops that deletes the prior output after each write."""
    active_paths = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        path = scratch_folder(rows.sparkSession, label)
        materialized_df = _materialize_to_parquet(rows, path)
        if active_paths:
            SharedPath(rows.sparkSession, active_paths.pop()).remove()
        active_paths.append(path)
        return materialized_df

    return materialize_iteration


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate `rows` for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context. Lost blocks are recomputed from lineage.

    The cache is populated eagerly, so writes do not race to fill it and have accurate size stats.
    """
    try:
        force_evaluation(rows.persist())
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, root: str) -> Iterator[DataFrame]:
    """Stage `rows` in a temporary directory under the shared `root` for reuse across writes.

    Every cache scan embeds the upstream plan, and the driver retains the plans of past queries.
    These accumulate in a stream, whereas a scan of staged files has no upstream plan.
    """
    staging_dir = f"{root}/_staged/{uuid.uuid4().hex}"
    try:
        yield _materialize_to_parquet(rows, staging_dir)
    finally:
        SharedPath(rows.sparkSession, staging_dir).remove()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it would otherwise leave most cores idle.

    Feed documents compress about 50x, so a file too small to split can still be slow in Python.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action for each item concurrently, in the job group of the calling thread."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
