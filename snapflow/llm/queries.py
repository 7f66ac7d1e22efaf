"""Queries that run each corpus operator with production settings on a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.decontamination import flag_contamination
from snapflow.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from snapflow.llm.html_extraction import extract_articles, infer_wrappers
from snapflow.llm.license_templates import BASE_PHRASES, LICENSE_TEMPLATES
from snapflow.llm.licenses import scan_licenses
from snapflow.llm.packing import pack_pieces
from snapflow.llm.quality import fit_quality_model
from snapflow.llm.simhash import find_near_duplicates
from snapflow.llm.substring_dedup import remove_duplicate_spans
from snapflow.llm.tables import read_corpus
from snapflow.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from snapflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from snapflow.llm.training import in_fold
from snapflow.llm.url_filters import Rule, apply_url_rules, create_rules_dataframe

TOXIC_FROM = 0.5
GOOD_FROM = 0.7
# The fold that each classifier holds out for evaluation, as (fold index, number of folds).
TOXICITY_HOLD_OUT = (0, 5)
QUALITY_HOLD_OUT = (2, 4)

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier, excluding the held-out fold."""
    return fit_toxicity_model(docs, labels.where(~in_fold(*TOXICITY_HOLD_OUT)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    scores = docs.select("doc_id", model.score("text").alias("score"))
    return _predictions(scores, in_fold(*TOXICITY_HOLD_OUT), TOXIC_FROM)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, verbatim or with other numbers, names or units."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).drop("text_hash")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(remove_whitespace("text"), 256)
    docs = read_corpus(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"]).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ words seen in an earlier document; return word counts and a text hash."""
    deduped = remove_duplicate_spans(read_corpus(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document names or quotes, with positions for the three most common."""

    def join_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_templates = [LICENSE_TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base = F.filter("matches", lambda match: match["template"].isin(base_templates))
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents")).withColumn(
        "base", base
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        F.zeroifnull(F.array_max("matches.containment")).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rules_dataframe(spark, URL_RULES)
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit a training sequence."""
    return tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    pieces = training_pieces(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    articles = extract_articles(pages, infer_wrappers(pages))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = in_fold(*QUALITY_HOLD_OUT)
    return _predictions(
        fit_quality_model(docs, labels.where(~held_out)).score(docs),
        held_out,
        GOOD_FROM,
    )


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
