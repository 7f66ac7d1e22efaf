"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.llm.ftrl import Ftrl
from snapflow.llm.memory import apply_low_memory_settings
from snapflow.llm.sieve import bitmap_prefilter
from snapflow.llm.text import extract_matches, null_to_empty
from snapflow.llm.training import training_sample
from snapflow.operators.rows import force_shuffle_join
from snapflow.session import materialize

# Feature id of the bias term, which is present in every text.
_BIAS = 0
# Maps the distance between two words (1 for bigrams, more for skip-grams) to an odd multiplier
# that makes the pair's hash depend on word order and distance.
_PAIR_MULTIPLIERS = {
    1: 0x2545F4914F6CDD1D,
    2: 0x5851F42D4C957F2D,
    3: 0x369DEA0F31A53F85,
}


@dataclass(frozen=True)
class ToxicityModel:
    """Models a text's log odds of toxicity as `bias` plus the weights of its distinct features."""

    bias: float
    weights: dict[int, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses only the bias."""
        entries = sorted({**self.weights, _BIAS: self.bias}.items())
        weight_table = SparkSession.active().sparkContext.broadcast(
            tuple(map(np.array, zip(*entries)))
        )

        @F.arrow_udf("double")
        def compute_margins(word_hashes: pa.Array) -> pa.Array:
            feature_ids, weights = weight_table.value

            def compute_margin(features: np.ndarray) -> float:
                indices = np.searchsorted(feature_ids[:-1], features)
                return weights[
                    np.unique(indices[feature_ids[indices] == features])
                ].sum()

            return pa.array(map(compute_margin, _features(word_hashes)), pa.float64())

        return 1 / (1 + F.exp(-compute_margins(_word_hashes(text))))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 40_000,
    min_doc_freq: int = 3,
    min_lift: float = 10.0,
) -> ToxicityModel:
    """Fit a model for `labels.toxic` on a `training_sample` of at most `max_examples` documents.

    Features are 64-bit hashes to avoid collisions between harmless and toxic words. Feature
    selection runs in Spark and keeps those that occur in at least `min_doc_freq` toxic examples
    and are at least `min_lift` times as frequent in toxic examples as in clean ones. This leaves
    only a few features per example, and FTRL then trains on the examples sequentially.

    If there are no toxic examples, every text scores below 0.5.
    """
    apply_low_memory_settings(docs.sparkSession)
    sample = training_sample(docs, labels, "toxic", max_examples)
    num_toxic, num_clean = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()

    def explode_features(examples: DataFrame) -> DataFrame:
        hashed = examples.select(
            "example", "label", _word_hashes("text").alias("words")
        )
        return hashed.mapInArrow(
            _distinct_features, "example BIGINT, label INT, feature BIGINT"
        )

    toxic_counts = (
        explode_features(sample.where("label = 1")).groupBy("feature").count()
    )
    frequent = toxic_counts.where(F.col("count") >= min_doc_freq).toDF(
        "feature", "toxic"
    )
    frequent = materialize(frequent, "frequent-features")
    clean_features = bitmap_prefilter(
        explode_features(sample.where("label = 0")), frequent, "feature"
    )
    clean_counts = force_shuffle_join(clean_features.groupBy("feature").count())
    meets_min_lift = F.col("toxic") * num_clean >= min_lift * num_toxic * (
        F.zeroifnull("count") + 1
    )
    selected = (
        frequent.join(clean_counts, "feature", "left")
        .where(meets_min_lift)
        .select("feature")
    )
    selected = selected.union(docs.sparkSession.range(_BIAS, _BIAS + 1))
    selected = materialize(selected, "admitted-features")

    examples = (
        bitmap_prefilter(explode_features(sample), selected, "feature")
        .join(force_shuffle_join(selected), "feature", "left_semi")
        .groupBy("example", "label")
        .agg(F.sort_array(F.collect_list("feature")).alias("features"))
        .toArrow()
        .sort_by("example")
    )
    prior = math.log((num_toxic + 1) / (num_clean + 2))
    weights = learner.fit(
        examples["features"].to_numpy(), examples["label"].to_pylist(), prior
    )
    return ToxicityModel(prior + weights.pop(_BIAS, 0.0), weights)


def _word_hashes(text: Column | str) -> Column:
    words = extract_matches(null_to_empty(text), r"[\p{L}\p{M}\p{N}]+")
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per example and distinct feature, in small chunks because fan-out is high."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=64):
            sorted_features = map(np.sort, _features(chunk["words"]))
            distinct = [
                ids[np.append(True, ids[1:] != ids[:-1])] for ids in sorted_features
            ]
            rows = chunk.drop_columns("words").take(
                np.arange(len(chunk)).repeat([*map(len, distinct)])
            )
            yield rows.append_column("feature", pa.array(np.concatenate(distinct)))


def _features(word_hashes: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the bias, unigram, bigram and skip-gram features for each list of word hashes."""
    hashes = word_hashes.values.to_numpy()
    for start, end in pairwise(word_hashes.offsets.to_numpy()):
        words = hashes[start:end]
        pairs = (
            words[:-gap] * factor + words[gap:]
            for gap, factor in _PAIR_MULTIPLIERS.items()
        )
        yield np.concatenate([[_BIAS], words, *pairs])
