"""Tests for guarantees shared by multiple operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from snapflow.llm import queries
from snapflow.llm.tables import read_corpus
from snapflow.session import force_evaluation

NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.exact_duplicate_groups,
    queries.license_mentions,
    queries.url_verdicts,
]
PYTHON_UDF_QUERIES = [
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.page_articles,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, recordings, monkeypatch, capsys, query
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    query(spark, str(recordings / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition|NestedLoop|Cartesian", plans
    )


@pytest.mark.parametrize("query", PYTHON_UDF_QUERIES)
def test_tolerates_invalid_utf8(spark, recordings, tmp_path, query):
    # Inject synthetic invalid UTF-8 bytes.
    invalid_utf8 = F.concat(F.lit("<p>caf"), F.lit(b"\xe9 \xff").cast("string"))
    for name, columns in {
        "documents": ["text"],
        "pages": ["html"],
        "labels": [],
    }.items():
        df = read_corpus(spark, str(recordings / "sf0.001"), name)
        df = df.withColumns(dict.fromkeys(columns, invalid_utf8))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    force_evaluation(query(spark, str(tmp_path)))
