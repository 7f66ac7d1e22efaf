"""Session settings for operators that pass full document texts to Python workers."""

from pyspark.sql import SparkSession

_LOW_MEMORY_SETTINGS = {
    # Every task holds several copies of an Arrow batch, which is 64 MB by default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Each reader thread keeps a buffer the size of its column. The text is a single column, so
    # reading columns in parallel gains nothing.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def apply_low_memory_settings(spark: SparkSession) -> None:
    """Leave memory outside the JVM heap for Python workers, preserving existing settings."""
    for name, value in _LOW_MEMORY_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
