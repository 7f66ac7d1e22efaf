"""Remove long passages that also occur in an earlier document, using seed-and-extend matching.

Documents are joined on anchors selected by winnowing, about one per twenty words. A seed whose
anchor also occurs in another document is resolved in one of three ways, all of them exact:

- If an earlier document contains the seed's whole context, that context is a duplicate. This
  handles exact copies and the interior of shared passages without rereading the text.
- The anchor's remaining seeds are compared word by word, extending outwards from the anchor.
- If there are too many of those for one task, each is expanded to the full windows it represents,
  and the first document containing each window is found by aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.llm.documents import (
    DOCUMENT_KEY,
    inner_join_annotations,
    select_text_with_key,
    left_join_annotations,
)
from snapflow.llm.memory import apply_low_memory_settings
from snapflow.llm.sieve import bitmap_prefilter
from snapflow.llm.text import WHITE_SPACE, extract_matches
from snapflow.llm.winnowing import extend, merge_spans, winnow, word_hashes
from snapflow.operators.rows import evaluate_once, force_shuffle_join, allow_skew_join
from snapflow.session import materialize

_SEED_FIELDS = ["anchor", "context", "start", "at", "end"]
_SPAN_FIELDS = [*DOCUMENT_KEY, "start", "end"]
_SPAN_SCHEMA = pa.schema(dict.fromkeys(_SPAN_FIELDS, pa.int64()))
_REPEATS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUPED_SCHEMA = pa.schema(
    {"text": pa.binary(), "n_words": pa.int64(), "repeats": _REPEATS_TYPE}
)

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, anchor_words: int = 12, max_compared: int = 32
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `text` (the remaining words, joined by spaces),
    `n_words` (before removal), `repeats` (the maximal removed spans, as `start` and exclusive `end`
    word offsets) and `n_removed`. Runs are matched against the original text, before any removal.

    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Null text has no words, and empty input returns no rows. `anchor_words`
    and `max_compared` (the maximum number of seeds compared with each other) affect performance
    but not the result.
    """
    apply_low_memory_settings(docs.sparkSession)
    texts = select_text_with_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    spans = _find_duplicate_spans(
        texts, window, min(anchor_words, window), max_compared
    )
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    annotated = left_join_annotations(texts, materialize(doc_spans, "cuts"))
    schema = (
        "text BINARY, n_words BIGINT, repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    )
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        annotated.select("doc_id", F.col("text").cast("binary"), "spans")
        .mapInArrow(_remove_spans, f"doc_id BIGINT, {schema}")
        .withColumns({"text": F.col("text").cast("string"), "n_removed": n_removed})
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_words: int, max_compared: int
) -> DataFrame:
    """Return the document key, `start` and `end` of spans that together cover all duplicates."""
    contents = texts.where("doc_id IS NOT NULL").withColumn(
        "text", F.col("text").cast("binary")
    )
    seed_fn = partial(_generate_seeds, window=window, anchor_words=anchor_words)
    seeds = materialize(
        contents.mapInArrow(seed_fn, _bigint_schema(*DOCUMENT_KEY, *_SEED_FIELDS)),
        "seeds",
    )
    anchors = materialize(_find_shared_anchors(seeds), "anchors")
    shared = bitmap_prefilter(seeds, anchors, "anchor").join(
        anchors, "anchor", "left_semi"
    )
    shared = materialize(shared, "shared-seeds")

    first_ids = shared.groupBy("context", "anchor").agg(
        F.min("doc_id").alias("first_id")
    )
    ranked = materialize(
        shared.join(allow_skew_join(first_ids), ["context", "anchor"]), "ranked-seeds"
    )
    originals = ranked.where("doc_id = first_id").drop("context", "first_id").distinct()
    candidates = originals.join(
        allow_skew_join(_find_shared_anchors(originals)), "anchor"
    )
    contexts = materialize(_with_context_words(candidates, texts), "contexts")

    is_hot_anchor = F.col("seeds") > max_compared
    return (
        ranked.where("doc_id > first_id")
        .select(_SPAN_FIELDS)
        .union(_extend_by_comparing(contexts.where(~is_hot_anchor), window))
        .union(_extend_to_windows(contexts.where(is_hot_anchor), window))
    )


def _find_shared_anchors(seeds: DataFrame) -> DataFrame:
    """Return the anchors that occur under more than one `doc_id`, with their `seeds` count."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    anchors = seeds.groupBy("anchor").agg(F.count("*").alias("seeds"), is_shared)
    return anchors.where("is_shared").drop("is_shared")


def _with_context_words(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `words` column containing the text of each seed's context."""
    requests = seeds.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("anchor", "seeds", "start", "at", "end")).alias(
            "requests"
        )
    )

    def add_context(seed: Column) -> Column:
        context = F.slice("words", seed["start"] + 1, seed["end"] - seed["start"])
        return seed.withField("words", F.array_join(context, " "))

    annotated = inner_join_annotations(texts, materialize(requests, "requests"))
    tokenized = evaluate_once(
        annotated, words=extract_matches("text", f"[^{WHITE_SPACE}]+")
    )
    return tokenized.select(
        *DOCUMENT_KEY, F.inline(F.transform("requests", add_context))
    )


def _extend_by_comparing(contexts: DataFrame, window: int) -> DataFrame:
    def compare_seeds(batches: Batches) -> Batches:
        for batch in batches:
            spans = [
                seed | {"start": start, "end": end}
                for seeds in batch["seeds"].to_pylist()
                for seed, (start, end) in extend(seeds, window)
            ]
            yield pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)

    seed = F.struct(*_SPAN_FIELDS, "at", F.col("words").cast("binary").alias("words"))
    groups = contexts.groupBy("anchor").agg(F.collect_list(seed).alias("seeds"))
    return groups.mapInArrow(compare_seeds, _bigint_schema(*_SPAN_FIELDS))


def _extend_to_windows(contexts: DataFrame, window: int) -> DataFrame:
    """Find duplicate windows, joining each back only to its first document to avoid hot keys."""
    seed_key = [*DOCUMENT_KEY, "start"]
    starts = F.sequence("start", F.col("end") - window)
    words = F.slice("words", F.col("own") - F.col("start") + 1, window)
    first_occurrences = (
        contexts.withColumn("words", F.split("words", " "))
        .withColumn("own", F.explode(starts))
        .withColumn("hash", F.xxhash64(words))
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("hash", "anchor").orderBy("doc_id")),
        )
        .where("rank = 1")
        .groupBy(*seed_key)
        .agg(F.collect_list("own").alias("own"))
    )
    duplicate_starts = F.array_except(starts, F.coalesce("own", F.array()))
    # All windows of a seed overlap at its anchor, so the duplicates form one contiguous span.
    return (
        contexts.join(force_shuffle_join(first_occurrences), seed_key, "left")
        .select(
            *DOCUMENT_KEY,
            F.array_min(duplicate_starts),
            F.array_max(duplicate_starts) + window,
        )
        .toDF(*_SPAN_FIELDS)
        .where("start IS NOT NULL")
    )


def _generate_seeds(batches: Batches, window: int, anchor_words: int) -> Batches:
    for batch in batches:
        doc_seeds = [
            winnow(word_hashes(text.as_py()), window, anchor_words)
            for text in batch["text"]
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [seeds.shape[1] for seeds in doc_seeds]
        )
        keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            keys | dict(zip(_SEED_FIELDS, np.concatenate(doc_seeds, axis=1)))
        )


def _remove_spans(batches: Batches) -> Batches:
    def dedup_text(text: pa.Scalar, spans: pa.Scalar) -> dict:
        words = text.as_py().split()
        repeats = merge_spans(spans.as_py() or [])
        n_words = len(words)
        for start, end in reversed(repeats):
            del words[start:end]
        return {"text": b" ".join(words), "n_words": n_words, "repeats": repeats}

    for batch in batches:
        deduped = pa.RecordBatch.from_pylist(
            list(map(dedup_text, batch["text"], batch["spans"])), _DEDUPED_SCHEMA
        )
        yield deduped.add_column(0, "doc_id", batch["doc_id"])


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"`{name}` BIGINT" for name in names)
