import random

from snapflow.llm.license_templates import BASE_PHRASES, NOTICES
from snapflow.llm.licenses import scan_licenses
from snapflow.llm.queries import license_mentions
from snapflow.llm.set_join import containment_join
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

BASE_MENTION_COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
)


def test_containment_join_returns_all_matching_pairs(spark):
    rng = random.Random(1)
    letters = list("abcdefghijklmnop")
    thresholds = [0.5, 0.7, 1] * 6
    templates = [
        (set(rng.sample(letters, rng.randint(3, 10))), threshold)
        for threshold in thresholds
    ]
    vocabulary = sorted(set().union(*(tokens for tokens, _ in templates)))
    token_sets = [
        (set_id, rng.sample(vocabulary, rng.randint(0, 12))) for set_id in range(300)
    ]
    df = spark.createDataFrame(token_sets, "id INT, tokens ARRAY<STRING>")
    joined_df = containment_join(df, templates)
    assert values(joined_df, "id", "template", "containment") == [
        (set_id, template_id, containment)
        for set_id, tokens in token_sets
        for template_id, (template_tokens, threshold) in enumerate(templates)
        if (
            containment := len(template_tokens.intersection(tokens))
            / len(template_tokens)
        )
        >= threshold
    ]


def test_corpus_matches_reference(spark, corpus, corpus_texts):
    mentions_df = license_mentions(spark, corpus)
    assert values(mentions_df, *BASE_MENTION_COLUMNS) == in_order(
        by_hand.find_base_license_mentions(corpus_texts)
    )
    for base_labels, labels, score in values(
        mentions_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (0.8 <= score <= 1) if labels else score == 0


def test_matches_phrases_once_regardless_of_block_boundaries(spark):
    rows = [
        (n, "x " * n + "General\nPUBLIC_license, MIT license; license mit")
        for n in range(12)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (30, "MİT license, submit license, mit licenses, mit\u00a0license"),
    ]
    rows += [(31, generate_text(6, 50_000) + " apache-license")]
    result_df = scan_licenses(documents(spark, rows), BASE_PHRASES, stride=5)
    match_exprs = (
        "size(matches)",
        "array_min(matches.word)",
        "array_max(matches.word)",
    )
    expected = in_order(row[:5] for row in by_hand.find_base_license_mentions(rows))
    assert values(result_df, "doc_id", "n_words", *match_exprs) == expected


def test_matches_notices_with_minor_edits(spark):
    suffix = generate_text(9, 60)
    rows = [
        (n, f"{generate_text(n, 35 + n)} {notice.wording} {suffix}")
        for n, notice in enumerate(NOTICES)
    ]
    wording = NOTICES[0].wording
    rows += [(20, wording.replace("hereby", "now").replace("any person", "anybody"))]
    rows += [
        (21, wording[: len(wording) // 2]),
        (22, f" {generate_text(1, 9)} ".join(wording.split())),
    ]
    result_df = scan_licenses(documents(spark, rows), NOTICES)
    expected = [(n, [notice.label]) for n, notice in enumerate(NOTICES)]
    expected += [(20, ["mit"]), (21, []), (22, [])]
    assert values(result_df, "doc_id", "array_distinct(matches.label)") == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
