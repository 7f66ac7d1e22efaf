import pytest
from pyspark.sql import functions as F

from snapflow.llm.documents import filter_by_verdicts, select_with_key
from snapflow.llm.sieve import bitmap_prefilter
from snapflow.llm.training import training_sample
from tests.builders import values
from tests.llm.corpora import documents, table


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 10)
    candidate_ids = {
        row_id for (row_id,) in values(bitmap_prefilter(df, keys_df, "id"))
    }
    assert candidate_ids >= set(range(0, 50_000, 10)) and len(candidate_ids) < 5_050
    assert bitmap_prefilter(df, keys_df, "id", how="left_anti").count() == 50_000 - len(
        candidate_ids
    )


@pytest.mark.parametrize("useful_keys", [0, 100], ids=["plain join", "sifted"])
def test_filter_by_verdicts_handles_null_and_duplicate_ids(
    spark, monkeypatch, useful_keys
):
    monkeypatch.setattr("snapflow.llm.documents.USEFUL_KEYS", useful_keys)
    rows = [(1, "a", True), (1, "b", False), (None, "c", True), (None, "d", False)]
    rows += [(2, "all", True)] * 2 + [(3, "none", False)] * 2
    rows += [(4, "one", False), (4, "one", True), (4, "one", False)]
    docs = table(spark, rows, "doc_id BIGINT, text STRING, stays BOOLEAN")
    filtered_df = filter_by_verdicts(
        docs, select_with_key(docs, "stays"), F.col("stays")
    )
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        *[(2, "all")] * 2,
        (4, "one"),
    ]


def test_training_sample_deduplicates_labelled_ids_and_texts(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    docs = docs.union(documents(spark, [(7, "a")]))
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (5, 7), (6, 1), (7, 0)]
    labels_df = table(spark, label_rows, "doc_id BIGINT, toxic INT")
    sample_df = training_sample(docs, labels_df, "toxic", 10)
    assert values(sample_df, "label", "text") == [(0, ""), (1, "a")]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS toxic"
    )
    samples = [
        values(training_sample(docs, docs.repartition(n), "toxic", 40)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
