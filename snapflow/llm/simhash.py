"""Near-duplicate detection by linking SimHash fingerprints within a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.documents import select_with_key, dedup_priority
from snapflow.llm.memory import apply_low_memory_settings
from snapflow.llm.text import null_to_empty
from snapflow.llm.vantage_trees import find_close_pairs
from snapflow.operators.graphs import connected_components
from snapflow.operators.rows import allow_skew_join
from snapflow.session import materialize

# Matches the seed of Spark's built-in xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a BIGINT SimHash: the bits set in over half the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased first. Text with fewer than `shingle_words` words is treated as a
    single shingle. Null or blank text has the fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_fingerprint(content.as_py()) for content in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return fingerprints(null_to_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of similar fingerprints, keeping one per group.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the
    smallest id in the group) and `kept`, which is true for exactly one row per group. Grouping
    depends only on the text, so a duplicate id may appear in multiple groups. `component_id` is
    null only if every id in the group is null. Null and blank texts form one group.
    Empty input returns no rows.

    Fingerprints are deduplicated before the pair search, so exact copies never add edges.
    """
    apply_low_memory_settings(docs.sparkSession)
    df = select_with_key(docs, simhash("text", shingle_words).alias("fingerprint"))
    df = materialize(
        df.select("fingerprint", dedup_priority().alias("row")), "fingerprints"
    )
    nodes = materialize(
        df.groupBy("fingerprint").agg(F.min("row").alias("first")), "distinct"
    )

    edges = materialize(
        find_close_pairs(nodes, max_distance, spanning=True), "close-links"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = nodes.join(components, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    canonical = members.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = members.join(allow_skew_join(canonical), "component").select(
        "fingerprint", "leader"
    )
    return df.join(lookup, "fingerprint").select(
        "row.doc_id",
        "row.text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row.number") == F.col("leader.number")).alias("kept"),
    )
