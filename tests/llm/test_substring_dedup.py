import random

import pytest

from snapflow.llm.queries import repeated_passages
from snapflow.llm.substring_dedup import remove_duplicate_spans
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

DEDUP_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def test_corpus_matches_brute_force(spark, corpus, corpus_texts):
    expected = [
        (*row[:3], by_hand.digest(row[3]))
        for row in by_hand.remove_repeated_passages(corpus_texts)
    ]
    assert values(repeated_passages(spark, corpus)) == in_order(expected)


def test_edge_cases_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "la " * 5_000),
        (21, "la " * 70 + "end"),
        (22, "la " * 49),
    ]
    deduped_df = remove_duplicate_spans(documents(spark, rows))
    assert values(deduped_df, *DEDUP_COLUMNS) == in_order(
        by_hand.remove_repeated_passages(rows)
    )


@pytest.mark.parametrize("max_compared", [0, 6, 10_000])
def test_small_vocabulary_matches_brute_force_for_any_seed_extension_limit(
    spark, max_compared
):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(80)]
    rows = [(rng.randrange(70), text) for text in texts]
    deduped_df = remove_duplicate_spans(documents(spark, rows), 9, 4, max_compared)
    assert values(deduped_df, *DEDUP_COLUMNS) == in_order(
        by_hand.remove_repeated_passages(rows, 9)
    )


def test_duplicate_spans_are_maximal_and_at_least_fifty_words(spark):
    passage = generate_text(1, 80).split()
    rows = [
        (1, " ".join(passage)),
        (2, " ".join(["before", *passage[:49], "between", *passage[5:75], "after"])),
    ]
    (_, first_spans), (_, second_spans) = values(
        remove_duplicate_spans(documents(spark, rows)), "doc_id", "repeats"
    )
    assert first_spans == [] and second_spans == [(51, 121)]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
