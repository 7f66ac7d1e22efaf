"""Allow or block pages by host and path rules, scaling to arbitrarily large rule sets."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.prefix_join import join_prefixes
from snapflow.llm.tables import create_small_dataframe
from snapflow.llm.text import lower_ascii, null_to_empty, url_host, url_path
from snapflow.operators.rows import keep_last, force_shuffle_join
from snapflow.session import materialize


class Rule(NamedTuple):
    """An `allow` or `block` verdict for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def create_rules_dataframe(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Prefer reading large rule sets from files."""
    return create_small_dataframe(
        spark, rules, "verdict STRING, host STRING, path STRING"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Find the longest matching rule for each page's `url` and apply its verdict.

    A rule has a `verdict`, a `host` and a `path`. It matches URLs on that host or its subdomains
    whose path starts with the rule's path. Ties are broken by the longer host, then by `block` over
    `allow`. Rules without a host or verdict are ignored; a null path matches every path.

    Returns one row per row of `pages`, regardless of id: `page_id`, `host`, `path`, `rule` (host
    and path, or null) and `verdict` (`default` if no rule matches). A null URL, or one without
    `://`, has an empty host and path and matches no rule.

    Uses two range joins: the first matches hosts, and the second matches paths within each host.
    """
    rules = rules.select(
        lower_ascii("host").alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    ).where("host != '' AND verdict IS NOT NULL")
    rules = keep_last(rules, ["host", "path"], F.col("verdict") == "block", "verdict")
    rules = materialize(rules.withColumn("domain", _reverse_host("host")), "url-rules")
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    urls = materialize(urls, "urls")

    domains = rules.select(
        F.col("domain").alias("key"), F.col("domain").alias("value")
    ).distinct()
    host_matches = join_prefixes(
        urls.select("row", "path", _reverse_host("host").alias("key")), domains
    )
    # A host cannot contain "?", so it is a safe separator between the domain and the path.
    join_key = F.concat_ws("?", "domain", "path").alias("key")
    per_domain = host_matches.withColumn("domain", F.explode("stack"))
    url_keys = materialize(per_domain.select("row", join_key), "places")

    rule = F.concat("host", "path").alias("rule")
    lengths = F.length(rule).alias("rule_chars"), F.length("host").alias("host_chars")
    ranked_rule = F.struct(*lengths, rule, "verdict")
    rule_matches = join_prefixes(
        url_keys, rules.select(join_key, ranked_rule.alias("value"))
    )
    best_matches = rule_matches.groupBy("row").agg(
        F.max(F.array_max("stack")).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.join(force_shuffle_join(best_matches), "row", "left").select(
        "page_id", "host", "path", "best.rule", verdict
    )


def _reverse_host(host_col: str) -> Column:
    """Convert `www.example.net` to `net.example.www.`, making a host a prefix of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))
