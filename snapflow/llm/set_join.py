"""Exact containment join of many token sets with a few templates (based on Xiao et al., 2008)."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.tables import create_small_dataframe


def containment_join(
    sets: DataFrame, templates: Sequence[tuple[Collection[str], float]]
) -> DataFrame:
    """Join each row of `sets` to the templates it contains, adding `template` and `containment`.

    Each template is a pair of distinct tokens and the minimum fraction of them a row must contain;
    the `template` column holds its index. The `tokens` array in `sets` must have no duplicates.
    Tokens that appear in no template cannot affect a match and must be filtered out beforehand.

    Tokens are ordered by row frequency, rarest first. A match must then share one of the first few
    tokens of both sides (prefix filter), the row must have enough tokens (length filter), and
    enough tokens must follow the first shared one (positional filter). Only candidates that pass
    all three filters are intersected. Only the token counts are shuffled.
    """
    counts = dict(sets.select(F.explode("tokens")).groupBy("col").count().collect())
    vocabulary = {token for tokens, _ in templates for token in tokens}
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: (-counts.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(tokens_by_frequency, 1)}

    prefixes = []
    for i, (tokens, threshold) in enumerate(templates):
        ranks = sorted(map(token_ranks.get, tokens), reverse=True)
        required = max(math.ceil(round(threshold * len(ranks), 9)), 1)
        prefixes += [
            (rank, i, ranks, required) for rank in ranks[: len(ranks) - required + 1]
        ]
    schema = "_rank BIGINT, template INT, _wanted ARRAY<BIGINT>, _needed INT"
    prefix_index = create_small_dataframe(sets.sparkSession, prefixes, schema)
    min_overlap = min((required for *_, required in prefixes), default=1)

    order = F.lit(tokens_by_frequency).cast("array<string>")
    ranks = F.sort_array(
        F.transform("tokens", lambda token: F.array_position(order, token)), False
    )
    size = F.size("_ranks")
    prefix = F.slice("_ranks", 1, size - min_overlap + 1)
    candidates = (
        sets.where(F.size("tokens") >= min_overlap)
        .withColumn("_ranks", ranks)
        .select("*", F.posexplode(prefix).alias("_place", "_rank"))
        .join(F.broadcast(prefix_index), "_rank")
        .where(size >= F.col("_needed"))
        .where(size - F.col("_place") >= F.col("_needed"))
    )
    overlap = F.array_intersect("_ranks", "_wanted")
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the rarest.
    is_match = (F.array_max(overlap) == F.col("_rank")) & (
        F.size(overlap) >= F.col("_needed")
    )
    containment = (F.size(overlap) / F.size("_wanted")).alias("containment")
    return candidates.where(is_match).select(*sets.columns, "template", containment)
