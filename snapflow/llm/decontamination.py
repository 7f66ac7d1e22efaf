"""Benchmark contamination detection, including copies with changed numbers, names or units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.documents import DOCUMENT_KEY, select_with_key, select_text_with_key
from snapflow.llm.sieve import bitmap_prefilter
from snapflow.llm.templates import is_placeholder, with_template
from snapflow.llm.text import null_to_empty
from snapflow.operators.rows import join_null_safe, force_shuffle_join
from snapflow.session import materialize


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Flag documents that contain a benchmark item, passing options to `find_benchmark_matches`.

    Returns a row for each row of `docs`: `doc_id`, `text_hash`, `contaminated`, the sorted
    `item_ids`, and the maximum `matched_tokens` and `changed_slots` across items. The result
    depends only on the text, so null ids and duplicate rows are treated like any others. Null and
    empty texts are never flagged, and an empty benchmark flags nothing.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, **match_options)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    return join_null_safe(
        select_with_key(docs), force_shuffle_join(matches_by_doc), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        "text_hash",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("matched_tokens").alias("matched_tokens"),
        F.zeroifnull("changed_slots").alias("changed_slots"),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.85,
    shortest_item: int = 4,
) -> DataFrame:
    """Find the benchmark items that each document contains.

    Returns a row per match: the document key, `item_id`, `item_tokens`, `matched_tokens` and
    `changed_slots`.

    Each document's sliding windows of `window` template tokens are hash-joined with those of the
    benchmark. Windows at the same relative offset form one passage. A passage matches if at least
    the fraction `min_consistency` of its slot substitutions are one-to-one. It also needs half a
    window of literal words, or any numeric table would match. Windows that match token for token
    count regardless of the rest of their passage. An item is reported if the matches cover at
    least `min_tokens` of its tokens, or all of them.

    An item shorter than a window must match token for token. Items with fewer than `shortest_item`
    tokens are ignored because they could match by chance. Items with the same text are reported
    under their smallest id.
    """
    item_windows = _item_windows(benchmark, window).where(
        F.col("item_tokens") >= shortest_item
    )
    item_windows = materialize(item_windows, "benchmark-windows")
    widths = sorted(
        width for (width,) in item_windows.select("width").distinct().collect()
    )
    templates = with_template(select_text_with_key(docs))
    doc_windows = _sliding_windows(
        templates.withColumn("width", F.explode(F.lit(widths or [window])))
    )
    candidates = _slice_to_window(bitmap_prefilter(doc_windows, item_windows, "hash"))
    window_matches = (
        candidates.join(
            item_windows.hint("shuffle_hash"), ["hash", "width", "template"]
        )
        .withColumn("is_quoted", F.col("tokens") == F.col("item.tokens"))
        .where(F.col("is_quoted") | (F.col("width") == window))
    )

    def align_token(token: Column, position: Column) -> Column:
        substitution = F.struct(
            F.get("item.tokens", position).alias("old"), token.alias("new")
        )
        return F.struct(
            (F.col("item.start") + position).alias("place"),
            F.when(is_placeholder(F.get("template", position)), substitution).alias(
                "slot"
            ),
        )

    def collect_positions(condition: Column) -> Column:
        return F.collect_set(F.when(condition, F.col("cell.place")))

    pair_keys = [*DOCUMENT_KEY, "item_hash", "item_id", "item_tokens"]
    passages = (
        window_matches.withColumn("cell", F.explode(F.transform("tokens", align_token)))
        .groupBy(*pair_keys, "item.spelling", F.col("start") - F.col("item.start"))
        .agg(
            F.collect_set("cell.place").alias("places"),
            F.collect_set("cell.slot").alias("slots"),
            collect_positions(F.col("is_quoted")).alias("quoted_places"),
            F.size(collect_positions(F.isnull("cell.slot"))).alias("literal_words"),
        )
    )
    one_to_one_count = F.least(
        *(F.size(F.array_distinct(f"slots.{side}")) for side in ("old", "new"))
    )
    changed_count = F.size(F.filter("slots", lambda slot: slot["old"] != slot["new"]))
    is_consistent = one_to_one_count >= min_consistency * F.size("slots")
    is_copy = is_consistent & (2 * F.col("literal_words") >= window)
    matched_positions = F.when(is_copy, F.col("places")).otherwise(
        F.col("quoted_places")
    )
    return (
        passages.groupBy(*pair_keys)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(matched_positions)))).alias(
                "matched_tokens"
            ),
            F.max(F.when(is_copy, changed_count).otherwise(0)).alias("changed_slots"),
        )
        .where(F.col("matched_tokens") >= F.least("item_tokens", F.lit(min_tokens)))
        .drop("item_hash")
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's windows, both as written and lowercased to match single-case copies."""
    items = benchmark.groupBy(null_to_empty("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    case_variants = F.posexplode(F.array_distinct(F.array("text", F.lower("text"))))
    items = items.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        case_variants.alias("spelling", "text"),
    )
    size_columns = {
        "item_tokens": F.size("tokens"),
        "width": F.least(F.size("tokens"), F.lit(window)),
    }
    windows = _sliding_windows(with_template(items).withColumns(size_columns))
    item = F.struct("spelling", "start", "tokens").alias("item")
    return _slice_to_window(windows).select(
        "hash", "width", "template", "item_hash", "item_id", "item_tokens", item
    )


def _sliding_windows(templates: DataFrame) -> DataFrame:
    """Return a row for each window of `width` template tokens, with its `start` and `hash`."""
    start, width = F.col("start"), F.col("width")
    # An inner explode would make Spark build every template twice, once to filter out empty ones.
    starts = templates.select(
        "*", F.posexplode_outer("template").alias("start", "token")
    )
    full_windows = starts.drop("token").where(start + width <= F.size("template"))
    return full_windows.withColumn(
        "hash", F.xxhash64(F.slice("template", start + 1, width))
    )


def _slice_to_window(windows: DataFrame) -> DataFrame:
    slices = {
        name: F.slice(name, F.col("start") + 1, "width")
        for name in ("tokens", "template")
    }
    return windows.withColumns(slices)
