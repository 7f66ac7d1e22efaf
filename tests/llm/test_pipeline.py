import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapflow.llm.tables import read_corpus
from snapflow.session import materialize
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, stored

FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture
def with_near_copies(spark, corpus, tmp_path) -> str:
    """Copy the corpus, adding a near-duplicate (one extra word) of each long document."""
    docs = read_corpus(spark, corpus, "documents")
    overrides = {
        "doc_id": F.col("doc_id") + 10**6,
        "text": F.concat("text", F.lit(" again")),
    }
    near_duplicates_df = docs.where("n_chars > 10000").withColumns(overrides)
    docs.union(near_duplicates_df).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_corpus(spark, corpus, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, with_near_copies):
    corpus = with_near_copies
    docs = read_corpus(spark, corpus, "documents")
    stage_outputs = []
    for name, stage in FILTER_STAGES.items():
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == input_dtypes
        stage_outputs.append(values(docs, "doc_id", "text"))
    input_rows = stored(corpus, "documents", "doc_id", "text")
    non_toxic, exact_deduped, near_deduped, decontaminated = stage_outputs
    assert (
        set(input_rows)
        > set(non_toxic)
        > set(exact_deduped)
        > set(near_deduped)
        > set(decontaminated)
    )

    labels = stored(corpus, "labels", "doc_id", "toxic")
    non_toxic_by_id = dict(non_toxic)
    assert sum(
        toxic == (doc_id in non_toxic_by_id) for doc_id, toxic in labels
    ) <= 0.04 * len(labels)
    assert set(dict(exact_deduped)) == {
        row[1] for row in by_hand.reference_exact_duplicate_groups(non_toxic)
    }
    assert set(dict(near_deduped)) == {
        row[2] for row in by_hand.reference_simhash_groups(exact_deduped)
    }
    benchmark_items = stored(corpus, "benchmark", "text")
    assert not any(
        item in text for (item,) in benchmark_items for _, text in decontaminated
    )
    assert values(corpus_pipeline.run(spark, corpus), *PIECE_COLUMNS) == by_hand.pieces(
        decontaminated
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("toxicity", [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]),
        ("exact_dedup", [None, -5, 3, 4, 5, 6, 7, 8, 9, 10, 11]),
        ("simhash_near_dedup", [None, -5, 1, 4, 5, 7, 8, 8, 10]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]),
    ],
)
def test_filters_preserve_schema_and_values_of_retained_edge_case_rows(
    spark, corpus, name, staying
):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = FILTER_STAGES[name](spark, docs, corpus)
    rows = values(filtered_df)
    assert filtered_df.dtypes == docs.dtypes and set(rows) <= set(values(docs))
    assert [row[:1] for row in rows] == in_order(zip(staying))


def test_packs_edge_case_rows(spark, corpus):
    packed_df = corpus_pipeline.pack(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), corpus
    )
    assert values(packed_df, *PIECE_COLUMNS) == in_order(
        by_hand.pieces(EDGE_CASE_DOCUMENTS)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name, stage):
    assert materialize(stage(spark, documents(spark, []), corpus), name).isEmpty()
