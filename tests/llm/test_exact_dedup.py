from snapflow.llm import exact_dedup
from snapflow.llm.exact_dedup import find_exact_duplicates
from snapflow.llm.queries import exact_duplicate_groups
from snapflow.session import materialize
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_corpus_matches_reference(spark, corpus, corpus_texts):
    expected = by_hand.reference_exact_duplicate_groups(corpus_texts)
    assert values(exact_duplicate_groups(spark, corpus)) == in_order(expected)


def test_edge_case_rows_match_reference(spark):
    groups_df = find_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = in_order(
        row[:4] for row in by_hand.reference_exact_duplicate_groups(EDGE_CASE_DOCUMENTS)
    )
    assert values(groups_df, *DEDUP_COLUMNS) == expected


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(spark, [(1, "ab"), (3, "a  b"), (2, " ab\n"), (4, "a\u00a0b")])
    assert values(find_exact_duplicates(docs), *DEDUP_COLUMNS) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
    ]


def test_computes_digest_only_for_texts_sharing_length_and_prefix(spark, monkeypatch):
    def materialize_spy(df, name):
        return materialized_tables.setdefault(name, materialize(df, name))

    materialized_tables = {}
    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    rows = list(enumerate(["abcx", "abcy", "abcy", "xbcy", "abcyz"]))
    groups_df = find_exact_duplicates(
        documents(spark, rows), prefix_chars=3, carry=["digest"]
    )
    assert values(groups_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    assert values(groups_df.select("digest").distinct()) == [("extra",)]
    assert values(materialized_tables["rivals"], "doc_id") == [(0,), (1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
