"""Lookups against the feed registry and cursor tables, which have one row per feed.

The joins use no hints: Spark broadcasts these tables when they are below the session's broadcast
threshold and falls back to a shuffle join otherwise.
"""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.schemas import validate_feed_kinds
from snapflow.sources.views import sql_text

_MAX_PUSHED_VERSIONS = 32


def filter_feeds_by_kind(feeds: DataFrame, *kinds: str) -> DataFrame:
    """Return `data_id` and `feed_kind` for feeds of the given kinds. Raise on unknown kinds."""
    validate_feed_kinds(kinds)
    return feeds.where(F.col("feed_kind").isin(*kinds)).select("data_id", "feed_kind")


def filter_rows_by_kind(df: DataFrame, feeds: DataFrame, kind: str) -> DataFrame:
    """Keep rows whose `data_id` is registered as a feed of the given kind."""
    return df.join(filter_feeds_by_kind(feeds, kind), "data_id", "left_semi")


def with_agency(df: DataFrame, feeds: DataFrame, how: str = "inner") -> DataFrame:
    """Add `agency_id`. Rows from unregistered feeds are dropped unless `how` is "left"."""
    return df.join(feeds.select("data_id", "agency_id"), "data_id", how)


def filter_after_cursors(df: DataFrame, cursors_df: DataFrame) -> DataFrame:
    """Keep rows whose `version` is greater than their feed's `latest_version`.

    A missing or null cursor keeps every non-null version; 0 is treated as a regular cursor value.
    """
    return (
        df.join(cursors_df, "data_id", "left")
        .where(
            "version > latest_version OR (latest_version IS NULL AND version IS NOT NULL)"
        )
        .drop("latest_version")
    )


def build_version_pushdown_filter(min_versions: Mapping[str, int]) -> Column:
    """Build a pushdown predicate that selects the given feeds from their minimum versions onward.

    With many feeds, those with similar versions share the lowest bound, so older rows may pass.
    """
    feed_ids = sorted(min_versions, key=min_versions.get)
    predicates = (
        f"data_id IN ({', '.join(map(sql_text, group))}) AND version >= {min_versions[group[0]]}"
        for group in batched(feed_ids, len(feed_ids) // _MAX_PUSHED_VERSIONS + 1)
    )
    return F.expr(" OR ".join(predicates))
