"""Language-agnostic document statistics that distinguish prose from low-quality text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.text import WHITE_SPACE, extract_matches, null_to_empty


def text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and a `statistics` struct for each `text`. A ratio of 0/0 is 0."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def char_ratio(pattern: str) -> Column:
        return safe_ratio(F.regexp_count("text", F.lit(pattern)), F.col("chars"))

    def duplicate_ratio(column: str) -> Column:
        return safe_ratio(
            F.size(column) - F.size(F.array_distinct(column)), F.size(column)
        )

    tokenized = docs.select(
        *keep_cols, null_to_empty("text").alias("text")
    ).withColumns(
        {
            "chars": F.length("text"),
            "words": extract_matches("text", f"[^{WHITE_SPACE}]+"),
            "lines": F.array_remove(F.split("text", r"\n"), ""),
        }
    )
    n_words = F.size("words")
    adjacent_duplicates = F.filter(
        "words", lambda word, i: word == F.get("words", i + 1)
    )
    punctuated_lines = F.filter(
        "lines", lambda line: F.right(F.rtrim(line), F.lit(1)).isin(*'.!?"')
    )
    statistics = {
        "words": n_words,
        "word_length": safe_ratio(F.col("chars"), n_words),
        "line_length": safe_ratio(n_words, F.size("lines")),
        "capitals": char_ratio(r"\p{Lu}"),
        "digits": char_ratio("[0-9]"),
        "symbols": char_ratio(rf"[^\p{{L}}\p{{M}}\p{{N}}{WHITE_SPACE}.,]"),
        "repeated_words": duplicate_ratio("words"),
        "repeated_lines": duplicate_ratio("lines"),
        "echoed_words": safe_ratio(F.size(adjacent_duplicates), n_words),
        "finished_lines": safe_ratio(F.size(punctuated_lines), F.size("lines")),
    }
    fields = [value.cast("double").alias(name) for name, value in statistics.items()]
    return tokenized.select(*keep_cols, F.struct(*fields).alias("statistics"))
