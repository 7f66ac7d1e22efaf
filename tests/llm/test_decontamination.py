import re

import pytest

from snapflow.llm.decontamination import flag_contamination
from snapflow.llm.queries import benchmark_contamination
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    stored,
    table,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market and {1} walks {4} {3} to the harbour. "
    "How many more {3} than {1} does {0} walk?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", "12", "miles", "7")
SHORT_BENCHMARK_ITEM = "Name the longest river that flows through the northern desert."
NUMERIC_TEXT = "1 2 3 5 8 13 21 34 55 89 144 233 377 610"
CASES = {
    "verbatim": (
        f"{generate_text(1, 40)} {BENCHMARK_ITEM} {generate_text(2, 40)}",
        True,
    ),
    "far into a long text": (f"{generate_text(3, 50_000)} {BENCHMARK_ITEM}", True),
    "in capitals": (BENCHMARK_ITEM.upper(), True),
    "in lower case, without punctuation": (
        re.sub("[.?]", "\n", BENCHMARK_ITEM.lower()),
        True,
    ),
    "other parameters": (
        QUESTION_TEMPLATE.format("Zoë", "Kwame", "1,500.5", "km", "three"),
        True,
    ),
    "one word changed": (BENCHMARK_ITEM.replace("harbour", "station"), True),
    "a short item in full": (SHORT_BENCHMARK_ITEM, True),
    "an item shorter than a window": ("So, who first climbed Mount Wobble?", True),
    "such an item with another name": ("So, who first climbed Mount Other?", False),
    "figures quoted exactly": (NUMERIC_TEXT, True),
    "slots filled inconsistently": (
        "Carl walks 3 km to the market and Dora walks 4 feet to the harbour. "
        "How many more hours than Emil does Fritz walk?",
        False,
    ),
    "ten words only": (" ".join(BENCHMARK_ITEM.split()[:10]), False),
    "other figures": (" ".join(map(str, range(100, 130))), False),
    "the same words in another order": (
        " ".join(sorted(BENCHMARK_ITEM.split())),
        False,
    ),
}


def benchmark(spark, rows):
    return table(spark, rows, "item_id BIGINT, text STRING")


@pytest.fixture(scope="module")
def findings(spark):
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "to the market"),
    ]
    items += [
        (None, SHORT_BENCHMARK_ITEM),
        (4, NUMERIC_TEXT),
        (5, "Who first climbed Mount Wobble?"),
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]
    )
    return dict(
        zip(
            CASES,
            flag_contamination(docs, benchmark(spark, items)).sort("doc_id").collect(),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_only_contaminated_documents(findings, case):
    assert findings[case].contaminated == CASES[case][1]


def test_reports_item_ids_matched_tokens_and_changed_slots(findings):
    verbatim = findings["verbatim"]
    changed = findings["other parameters"]
    assert verbatim.item_ids == changed.item_ids == [7]
    assert (
        verbatim.matched_tokens == changed.matched_tokens == len(BENCHMARK_ITEM.split())
    )
    assert (verbatim.changed_slots, changed.changed_slots) == (0, 5)


def test_flags_problem_with_many_slots_but_not_unrelated_numbers(spark):
    # These problems and numbers are synthetic.
    problem = "{} buys {} kg for ${} and {} buys {} kg for ${}. Who pays less per kg?"
    items = [
        (1, problem.format("Tom", 3, 12, "Ann", 5, 18)),
        (2, f"Find the sum of {NUMERIC_TEXT}"),
    ]
    numbers = " ".join(map(str, range(100, 130)))
    docs = [
        (1, problem.format("Sam", 4, 10, "Eve", 6, 21)),
        (2, f"counts of {numbers}"),
    ]
    result_df = flag_contamination(documents(spark, docs), benchmark(spark, items))
    actual = values(
        result_df, "doc_id", "contaminated", "matched_tokens", "changed_slots"
    )
    assert actual == [(1, True, 20, 6), (2, False, 0, 0)]


def test_counts_verbatim_tokens_despite_conflicting_slot(spark):
    # This problem is synthetic.
    problem = (
        "A shop sells 2 kinds of bread and bakes them fresh every morning before the doors open, "
        "and each customer who comes in before noon may take {} loaves home. "
        "How many loaves do 9 customers take?"
    )
    item = problem.format(2)
    variant = problem.format(3)
    result_df = flag_contamination(
        documents(spark, [(1, variant)]), benchmark(spark, [(1, item)])
    )
    assert values(result_df, "contaminated", "matched_tokens") == [
        (True, len(item.split()) - 1)
    ]


def test_corpus_matches_brute_force_13_gram_overlap(spark, corpus, corpus_texts):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in stored(corpus, "benchmark", "text"))
    )
    expected = sorted(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in corpus_texts
    )
    assert (
        values(benchmark_contamination(spark, corpus), "doc_id", "contaminated")
        == expected
    )
    assert any(contaminated for _, contaminated in expected)


def test_flags_edge_case_rows_by_text(spark):
    items = benchmark(spark, [(1, generate_text(1, 20)), (4, generate_text(4, 20))])
    result_df = flag_contamination(documents(spark, EDGE_CASE_DOCUMENTS), items)
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert values(result_df.where("contaminated"), "doc_id") == [
        (None,),
        (None,),
        (8,),
        (8,),
    ]


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    result_df = flag_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert values(result_df, "contaminated") == [(False,)]
