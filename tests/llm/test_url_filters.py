import random

from snapflow.llm.prefix_join import join_prefixes
from snapflow.llm.queries import URL_RULES, url_verdicts
from snapflow.llm.url_filters import Rule, apply_url_rules, create_rules_dataframe
from tests.builders import in_order, values
from tests.llm import by_hand
from tests.llm.corpora import stored, table

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?next=/en/",
    "HTTP://WWW.Example.NET/en/x?y#z",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:8080/",
    "http://example.net.evil.com/en/",
    "http://planet/",
    "http://net/",
    "http://.net/",
    "http://É.org/fr/\U0010ffff\n",
    "a?b://c.org/fr/#http://d.net/",
    "http://example.com/de/" + "x" * 200_000,
]


def pages(spark, rows):
    return table(spark, rows, "page_id BIGINT, url STRING")


def test_prefix_join_returns_all_matching_prefixes_per_key(spark):
    rng = random.Random(1)

    def make_random_key(max_length: int) -> str:
        return "".join(rng.choices("aé😀", k=rng.randint(0, max_length)))

    prefixes = {make_random_key(5) for _ in range(90)}
    keys = [*(make_random_key(7) for _ in range(400)), *["aaé"] * 300]
    joined_df = join_prefixes(
        spark.createDataFrame(list(enumerate(keys)), "row INT, key STRING"),
        spark.createDataFrame(
            list(zip(prefixes, prefixes)), "key STRING, value STRING"
        ),
    )
    expected_prefixes = [sorted(filter(key.startswith, prefixes)) for key in keys]
    assert values(joined_df) == list(enumerate(expected_prefixes))


def test_corpus_matches_brute_force(spark, corpus):
    expected = by_hand.url_verdicts(
        stored(corpus, "pages", "page_id", "url"), URL_RULES
    )
    assert values(url_verdicts(spark, corpus)) == in_order(expected)


def test_edge_cases_match_brute_force(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *[(None, "http://a.net/")] * 2,
        (1, "http://a.org/fr/"),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, rows), create_rules_dataframe(spark, URL_RULES)
    )
    assert values(verdicts_df) == in_order(by_hand.url_verdicts(rows, URL_RULES))


def test_many_nested_rules_match_brute_force(spark):
    rng = random.Random(2)

    def make_host_and_path() -> tuple[str, str]:
        labels, segments = (
            rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)) for _ in range(2)
        )
        return ".".join(labels), "/" + "/".join(segments[1:])

    host_paths = sorted({make_host_and_path() for _ in range(150)})
    rules = [
        Rule(rng.choice(["allow", "block"]), host, path) for host, path in host_paths
    ]
    rows = [
        (page_id, "https://" + "".join(make_host_and_path())) for page_id in range(600)
    ]
    verdicts_df = apply_url_rules(
        pages(spark, rows), create_rules_dataframe(spark, rules)
    )
    assert values(verdicts_df) == by_hand.url_verdicts(rows, rules)


def test_conflicting_and_incomplete_rules(spark):
    rules = [("allow", "A.com", "/"), ("block", "a.com", "/"), ("block", "b.com", None)]
    rules += [("block", None, "/"), (None, "c.com", "/")]
    rows = enumerate(["http://a.com/", "http://b.com", "http://c.com/"])
    verdicts_df = apply_url_rules(
        pages(spark, rows), create_rules_dataframe(spark, rules)
    )
    assert values(verdicts_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]


def test_empty_tables(spark):
    assert apply_url_rules(
        pages(spark, []), create_rules_dataframe(spark, URL_RULES)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "http://a.net/")]), create_rules_dataframe(spark, []), "block"
    )
    assert values(verdicts_df, "rule", "verdict") == [(None, "block")]
