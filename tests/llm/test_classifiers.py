import random
import zlib

import pytest
from pyspark.sql import functions as F

from snapflow.llm.ftrl import Ftrl
from snapflow.llm.quality import fit_quality_model
from snapflow.llm.queries import quality_scores, toxicity_scores
from snapflow.llm.tables import read_corpus
from snapflow.llm.toxicity import fit_toxicity_model
from snapflow.llm.training import in_fold
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    stored,
    table,
)

PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "query, label, fold, folds, threshold",
    [(toxicity_scores, "toxic", 0, 5, 0.5), (quality_scores, "quality", 2, 4, 0.7)],
)


def labels(spark, rows):
    return table(spark, rows, "doc_id BIGINT, toxic INT").withColumn(
        "quality", 1 - F.col("toxic")
    )


def toxicity_of(docs, marks):
    return docs.select(
        "doc_id", fit_toxicity_model(docs, marks).score("text").alias("score")
    )


def quality_of(docs, marks):
    return fit_quality_model(docs, marks).score(docs)


@PARAMETRIZE_CLASSIFIERS
def test_predicts_held_out_labels_without_leakage(
    spark, corpus, tmp_path, query, label, fold, folds, threshold
):
    scores = values(query(spark, corpus))
    true_labels = dict(stored(corpus, "labels", "doc_id", label))
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    is_correct = [
        true_labels[row[0]] == row[3]
        for row in scores
        if row[1] and row[0] in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_label = F.when(in_fold(fold, folds), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    overrides = {
        "labels": {label: flipped_label},
        "documents": {"lang": F.lit("x"), "source": F.lit("y")},
    }
    for name, columns in overrides.items():
        modified_df = read_corpus(spark, corpus, name).withColumns(columns)
        modified_df.write.parquet(f"{tmp_path}/{name}.parquet")
    rerun_scores = values(query(spark, str(tmp_path)))
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-3
    )


@pytest.mark.parametrize("score", [toxicity_of, quality_of])
def test_scores_every_edge_case_row(spark, score):
    labels_df = labels(
        spark, [(1, 0), (8, 1), (8, 0), (9, None), (None, 1), (10, 1), (11, 0), (99, 1)]
    )
    scores = values(score(documents(spark, EDGE_CASE_DOCUMENTS), labels_df))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


@pytest.mark.parametrize(
    "marks", [[], [(n, 0) for n in range(9)], [(n, n < 2) for n in range(9)]]
)
def test_uninformative_training_data_flags_no_documents(spark, marks):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(9)])
    labels_df = labels(spark, [(doc_id, int(toxic)) for doc_id, toxic in marks])
    assert all(score < 0.5 for _, score in values(toxicity_of(docs, labels_df)))
    assert all(score >= 0.5 for _, score in values(quality_of(docs, labels_df)))


@pytest.mark.parametrize("score", [toxicity_of, quality_of])
def test_empty_input_returns_no_rows(spark, score):
    assert score(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = random.Random(1)
    targets = [rng.random() < 0.3 for _ in range(2_000)]
    examples = [
        [0, *rng.sample(range(2, 3_000), 10), *[1] * target] for target in targets
    ]
    sparse = Ftrl().fit(examples, targets)
    dense = Ftrl(l1=0).fit(examples, targets)
    assert set(sparse) == {0, 1} and sparse[1] > -sparse[0] > 0 and len(dense) > 2_000


def test_skip_grams_detect_toxic_word_combinations(spark):
    # "blorp ... snark" is a synthetic toxic phrase.
    def make_text(doc_id: int) -> str:
        first, last = ("blorp", "snark") if doc_id % 5 == 0 else ("snark", "blorp")
        return f"{generate_text(doc_id, 20)} {first} {generate_text(doc_id + 1_000, 1)} {last}"

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    )
    assert len(model.weights) == 1
    flagged_df = docs.where(
        model.score(F.concat(F.lit(generate_text(-1, 3_000) + " "), "text")) >= 0.5
    )
    assert values(flagged_df, "doc_id") == list(zip(range(0, 400, 5)))


def test_learns_rare_toxic_word_among_many_frequent_features(spark):
    # "blorp" is a synthetic toxic word. The shared passage has over half a million features.
    shared_passage = generate_text(-1, 140_000)
    prefixes = ["blorp"] * 5 + [shared_passage] * 12 + [""] * 54
    docs = documents(
        spark,
        [(n, f"{prefix} {generate_text(n, 5)}") for n, prefix in enumerate(prefixes)],
    )
    model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 11)) for n in range(len(prefixes))])
    )
    assert values(docs.where(model.score("text") >= 0.5), "doc_id") == list(
        zip(range(5))
    )


def test_sparse_rule_model_detects_low_quality_text_without_python_udfs(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:6] * 40,
    ]

    def make_text(doc_id: int) -> str:
        return [*corruptions, *[str] * 7][doc_id % 10](
            generate_text(doc_id, 30 + doc_id % 47)
        )

    docs = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    ).repartition(2)
    model = fit_quality_model(
        docs, labels(spark, [(n, int(n % 10 < 3)) for n in range(400)])
    )
    scores_df = model.score(docs)
    misclassified = [
        doc_id
        for doc_id, score in values(scores_df)
        if (score >= 0.7) != (doc_id % 10 >= 3)
    ]
    assert (
        len(misclassified) <= 3
        and 0 < len(model.weights) <= 40
        and " if " in str(model)
    )
    assert "Python" not in scores_df._jdf.queryExecution().executedPlan().toString()
