"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.documents import select_with_key, dedup_priority
from snapflow.llm.sieve import bitmap_prefilter
from snapflow.llm.text import null_to_empty
from snapflow.operators.rows import allow_skew_join
from snapflow.session import materialize


def remove_whitespace(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks for comparison. Null becomes an empty string."""
    normalized = null_to_empty(text)
    for character in " \t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(character))
    return normalized


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, carry: Sequence[str] = ()
) -> DataFrame:
    """Group documents whose texts are equal ignoring whitespace, and mark one per group as kept.

    Returns a row for each row of `docs`: `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and
    the columns named in `carry`. The row with the most characters is kept, with ties broken by the
    smallest id, nulls last. Duplicate rows all count towards `group_size`, and only one is `kept`.
    Null, empty and blank texts are equal. Empty input returns no rows.

    The first scan computes each text's length and the hash of its first `prefix_chars` characters.
    A text with a unique length, or a unique prefix among texts of that length, has no duplicates.
    The second scan hashes the full text of the remaining candidates only. No text is ever shuffled.
    """
    texts = select_with_key(
        docs, "text", *(F.col(name).alias(f"carried_{name}") for name in carry)
    )

    def with_fingerprint(df: DataFrame) -> DataFrame:
        fingerprint_columns = {
            "chars": F.length(null_to_empty("text")),
            "length": F.octet_length("content"),
            "prefix": F.xxhash64(F.substring("content", 1, prefix_chars)),
        }
        normalized = df.withColumn("content", remove_whitespace("text"))
        return normalized.withColumns(fingerprint_columns).drop("text")

    def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).count().where("count > 1").drop("count")

    def select_output(df: DataFrame, **result_columns: Column) -> DataFrame:
        passthrough = [F.col(f"carried_{name}").alias(name) for name in carry]
        return df.withColumns(result_columns).select(
            "doc_id", "text_hash", *result_columns, *passthrough
        )

    join_keys = ["prefix", "length"]
    fingerprints = materialize(with_fingerprint(texts).drop("content"), "outlines")
    length_candidates = bitmap_prefilter(
        fingerprints, find_duplicate_keys(fingerprints, "length"), "length"
    )
    duplicate_keys = materialize(
        find_duplicate_keys(length_candidates, *join_keys), "contested"
    )
    unique_docs = fingerprints.join(duplicate_keys, join_keys, "left_anti")

    candidate_texts = bitmap_prefilter(
        texts, fingerprints.join(duplicate_keys, join_keys, "left_semi"), "doc_id"
    )
    hashed = with_fingerprint(candidate_texts).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    candidates = hashed.drop("content").join(duplicate_keys, join_keys, "left_semi")
    rank = F.struct(F.negative("chars").alias("brevity"), dedup_priority().alias("row"))
    candidates = materialize(candidates.withColumn("rank", rank), "rivals")
    groups = candidates.groupBy("digest").agg(
        F.min("rank").alias("best"), F.count("*").alias("size")
    )

    one = F.lit(1).cast("bigint")
    return select_output(
        unique_docs, keep_id=F.col("doc_id"), group_size=one, kept=F.lit(True)
    ).union(
        select_output(
            candidates.join(allow_skew_join(groups), "digest"),
            keep_id=F.col("best.row.doc_id"),
            group_size=F.col("size"),
            kept=F.col("rank.row.number") == F.col("best.row.number"),
        )
    )
