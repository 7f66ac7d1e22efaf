"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.documents import select_text_with_key
from snapflow.operators.rows import keep_first
from snapflow.session import materialize

# The sample is small but expensive to process, so write enough files to read it in parallel.
_SAMPLE_FILES = 32


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in `fold`, by the CRC-32 of `doc_id` as a string. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` distinct texts, with their `label` and text hash (`example`).

    Labelled ids are sampled by hash, so the result doesn't depend on input order or partitioning.
    Rows with a null id or a label other than 0 or 1 are dropped. A duplicated id keeps one of its
    texts and its maximum label. Duplicate texts take the majority label, or 1 on a tie. Null text
    is treated as empty.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    (num_ids,) = valid_labels.agg(F.approx_count_distinct("doc_id")).first()
    # The limit runs in a single task, so first downsample to at most a few times the sample size.
    sampled_labels = (
        valid_labels.where(
            F.pmod(F.xxhash64("doc_id"), num_ids // (4 * max_examples) + 1) == 0
        )
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = select_text_with_key(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    examples = (
        keep_first(labelled_docs, ["doc_id"], "text_hash")
        .groupBy(F.col("text_hash").alias("example"))
        .agg(majority_label, F.first("text").alias("text"))
        .repartition(_SAMPLE_FILES, "example")
    )
    return materialize(examples, "training-sample")
