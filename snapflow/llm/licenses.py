"""License detection by set containment between text blocks and license templates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from snapflow.llm.set_join import containment_join
from snapflow.llm.tables import create_small_dataframe
from snapflow.llm.text import lower_ascii, extract_matches, null_to_empty
from snapflow.operators.rows import force_shuffle_join
from snapflow.session import materialize

# A run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    stride: int = 48,
) -> DataFrame:
    """Find the positions where each document names a license or quotes its notice.

    Returns a row for each row of `docs`, regardless of its id: `doc_id`, `n_words` and the sorted
    list `matches`, each with its zero-based start `word`, `template` index, `label` and
    `containment`. Null and empty texts have no matches. Empty input returns no rows.

    Blocks start every `stride` words and overlap enough that even the longest template fits in one.
    A phrase is reported at each occurrence, and a notice at the start of each matching block.
    """
    template_words = [
        re.findall(_WORD_PATTERN, template.wording.encode().lower().decode())
        for template in templates
    ]
    phrases = [
        None if template.containment else words
        for template, words in zip(templates, template_words)
    ]
    blocks = materialize(
        _blocks(docs, template_words, phrases, stride), "license-blocks"
    )
    template_sets = [
        (set(words), template.containment or 1.0)
        for template, words in zip(templates, template_words)
    ]
    template_lookup = create_small_dataframe(
        docs.sparkSession,
        [
            (index, template.label, phrases[index])
            for index, template in enumerate(templates)
        ],
        "template INT, label STRING, phrase ARRAY<STRING>",
    )

    def matches_phrase_at(offset: Column) -> Column:
        return F.slice("phrase_words", offset + 1, F.size("phrase")) == F.col("phrase")

    phrase_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)), matches_phrase_at
    )
    match_offset = F.explode(
        F.when(F.isnull("phrase"), F.array(F.lit(0))).otherwise(phrase_offsets)
    )
    word_index = (F.col("start") + F.col("skipped")).cast("bigint").alias("word")
    matches = (
        containment_join(blocks, template_sets)
        .join(F.broadcast(template_lookup), "template")
        .withColumn("skipped", match_offset)
        .groupBy("row")
        .agg(
            F.collect_list(
                F.struct(word_index, "template", "label", "containment")
            ).alias("matches")
        )
    )
    sorted_matches = F.sort_array(F.coalesce("matches", F.array())).alias("matches")
    annotated = blocks.where("start = 0").join(
        force_shuffle_join(matches), "row", "left"
    )
    return annotated.select("doc_id", "n_words", sorted_matches)


def _blocks(
    docs: DataFrame,
    template_words: Sequence[list[str]],
    phrases: Sequence[list[str] | None],
    stride: int,
) -> DataFrame:
    """Split texts into blocks with their distinct template `tokens` and ordered `phrase_words`."""
    vocabulary = sorted({word for words in template_words for word in words})
    phrase_vocabulary = sorted({word for words in phrases for word in words or []})
    phrase_ends = F.lit(sorted({words[-1] for words in phrases if words})).cast(
        "array<string>"
    )
    block_size = stride + max(map(len, template_words), default=1) - 1

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("start"), F.slice("words", start + 1, block_size).alias("words")
        )

    def mask_unknown(known_words: list[str], words: Column | str) -> Column:
        return F.transform(words, lambda word: F.when(word.isin(known_words), word))

    words = mask_unknown(
        vocabulary, extract_matches(lower_ascii(null_to_empty("text")), _WORD_PATTERN)
    ).alias("words")
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    tokens = F.array_compact(F.array_distinct("words"))
    may_have_phrase = F.arrays_overlap("tokens", phrase_ends)
    return (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words)
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select("row", "doc_id", "n_words", F.inline(F.transform(starts, build_block)))
        .withColumn("tokens", tokens)
        .withColumn(
            "phrase_words",
            F.when(may_have_phrase, mask_unknown(phrase_vocabulary, "words")),
        )
        .drop("words")
    )
