"""Pipeline that converts a document corpus into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last filter rows and pass every column through unchanged, including extra ones.
Null text is treated as empty, rows are never dropped just for a null or duplicate id, and empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.decontamination import flag_contamination
from snapflow.llm.documents import filter_by_verdicts
from snapflow.llm.exact_dedup import find_exact_duplicates
from snapflow.llm.packing import pack_pieces
from snapflow.llm.queries import (
    SEQUENCE_TOKENS,
    TOXIC_FROM,
    toxicity_model,
    training_pieces,
)
from snapflow.llm.simhash import find_near_duplicates
from snapflow.llm.tables import read_corpus
from snapflow.session import create_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled subset of `docs`."""
    model = toxicity_model(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(model.score("text") < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including fully identical rows."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return filter_by_verdicts(docs, clusters, F.col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flags = flag_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return filter_by_verdicts(docs, flags, ~F.col("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks, each with its token `ids` and position in a packed sequence."""
    chunks = training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder and write the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
