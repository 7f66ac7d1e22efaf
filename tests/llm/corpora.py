"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row text_hash score label kept fingerprint words tokens template hash start length content
    prefix digest count host path key verdict wrapper features statistics spans ids sequence_id
    offset contaminated one_stays _cell _bits _rank
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Different seeds produce different sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdfhknprstvaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return " ".join(f"{word}." if i % 9 == 8 else word for i, word in enumerate(words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "two\nwords"),
    (7, "É\u00a0é\u2003 \u0130\u212a 😀 \x00 \x1c"),
    (8, generate_text(1, 120)),
    (8, generate_text(1, 120)),
    (8, generate_text(2, 120)),
    (9, generate_text(2, 120) + " "),
    (-5, generate_text(3, 70)),
    (2**62, generate_text(3, 70)),
    (None, generate_text(3, 70)),
    (None, generate_text(4, 70)),
    (None, generate_text(4, 70)),
    (None, None),
    (10, generate_text(5, 60_000)),
    (11, generate_text(5, 60_000) + " end"),
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    df = create_small_dataframe(spark, rows, schema)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def stored(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as row tuples, without Spark."""
    arrow_table = pq.read_table(f"{corpus_dir}/{table_name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))
