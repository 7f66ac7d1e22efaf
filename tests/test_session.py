import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from snapflow.functions.protobuf import decode_array
from snapflow.session import (
    materialize,
    scratch_folder,
    session_settings,
    repartition_small_scan,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")


def test_executor_helpers_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['snapflow'] = None; pickle.load(sys.stdin.buffer)"
    pickled_helper = cloudpickle.dumps(decode_array)
    subprocess.run([sys.executable, "-c", script], input=pickled_helper, check=True)


def test_repartitions_only_scans_with_few_partitions(spark):
    few_partitions_df = spark.range(100, numPartitions=1)
    many_partitions_df = spark.range(100, numPartitions=50)
    assert (
        repartition_small_scan(few_partitions_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(many_partitions_df) is many_partitions_df


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_values = [spark.conf.get(key) for key in overrides]
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key) for key in overrides] == original_values
