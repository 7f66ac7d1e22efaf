"""Helpers for joining per-document results back to their rows while shuffling minimal text.

A `doc_id` may be null or duplicated, so the join key combines the id with a hash of the text. Rows
with the same key are duplicates of one document and share its results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.sieve import USEFUL_KEYS, bitmap_prefilter
from snapflow.llm.text import null_to_empty
from snapflow.operators.rows import join_null_safe, keep_first, force_shuffle_join
from snapflow.session import materialize

DOCUMENT_KEY = ["text_hash", "doc_id"]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key, followed by the given columns."""
    return docs.select(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"), *columns
    )


def select_text_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and `text`, replacing null text with an empty string."""
    return select_with_key(docs, null_to_empty("text").alias("text"))


def dedup_priority() -> Column:
    """Return a sort key that is unique per row and orders by ascending id, with null ids last.

    Ties between duplicate rows are broken by read order, so materialize it before comparing it.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        "text_hash",
        F.monotonically_increasing_id().alias("number"),
    )


def inner_join_annotations(df: DataFrame, annotations: DataFrame) -> DataFrame:
    """Inner join on the document key. `annotations` must be a table that is unique by key."""
    return join_null_safe(
        bitmap_prefilter(df, annotations, *DOCUMENT_KEY),
        force_shuffle_join(annotations),
        DOCUMENT_KEY,
    )


def left_join_annotations(df: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join on the document key. Where possible, most unmatched rows skip the shuffle."""
    if annotations.count() > USEFUL_KEYS:
        return join_null_safe(df, force_shuffle_join(annotations), DOCUMENT_KEY, "left")
    candidates = bitmap_prefilter(df, annotations, *DOCUMENT_KEY)
    unmatched = bitmap_prefilter(df, annotations, *DOCUMENT_KEY, how="left_anti")
    annotated = join_null_safe(
        candidates, force_shuffle_join(annotations), DOCUMENT_KEY, "left"
    )
    return annotated.unionByName(unmatched, allowMissingColumns=True)


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return the rows of `docs` whose verdict satisfies `keep_condition`, with columns unchanged.

    `verdicts` is an operator's result, with the document key and one row per row of `docs`. If
    duplicates of a document have different verdicts, as in deduplication, exactly one is kept.
    """
    keep_flags = verdicts.groupBy(*DOCUMENT_KEY).agg(
        F.bool_and(keep_condition).alias("all_stay"),
        F.bool_or(keep_condition).alias("one_stays"),
    )
    removals = materialize(
        keep_flags.where("NOT all_stay").drop("all_stay"), "removals"
    )
    keyed_docs = select_with_key(docs, F.struct("*").alias("row"))
    retained = (
        left_join_annotations(keyed_docs, removals)
        .where("one_stays IS NULL")
        .select("row.*")
    )
    if (duplicate_keys := removals.where("one_stays")).isEmpty():
        return retained
    deduplicated = keep_first(
        inner_join_annotations(keyed_docs, duplicate_keys),
        DOCUMENT_KEY,
        F.xxhash64(F.to_json("row")),
    )
    return retained.union(deduplicated.select("row.*"))
