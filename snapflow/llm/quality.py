"""Quality scoring with a sparse ensemble of interpretable rules (Friedman and Popescu, 2008)."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.text_statistics import text_statistics
from snapflow.llm.training import training_sample
from snapflow.session import cached, materialize

# Fixed partitioning makes the random forest, and therefore the rules, reproducible on any cluster.
_TRAINING_PARTITIONS = 4
_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Condition(NamedTuple):
    """A predicate that compares a statistic with a threshold: `>` if `above`, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of high quality as `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` (probability of high quality) per row, regardless of its id.

        The rules compile to one column expression, so this is a scan with no shuffle or Python UDF.
        Null text is scored as empty text, for which all statistics are 0.
        """
        terms = [
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        ]
        margin = F.aggregate(
            F.array(*terms), F.lit(self.intercept), lambda acc, term: acc + term
        )
        score = (1 / (1 + F.exp(-margin))).alias("score")
        return text_statistics(docs, "doc_id").select("doc_id", score)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    num_trees: int = 24,
    max_depth: int = 3,
    l1: float = 0.001,
) -> RuleEnsemble:
    """Fit a model of `labels.quality` on a `training_sample` of at most `max_examples` documents.

    Every path from the root in a forest of shallow trees over `text_statistics` is a candidate
    rule. Logistic regression with the lasso penalty `l1` selects a sparse subset. If the examples
    are indistinguishable, or there are none, the model always predicts the smoothed positive rate.
    """
    sample = training_sample(docs, labels, "quality", max_examples)
    examples = materialize(
        text_statistics(sample, "example", "label"), "quality-examples"
    )
    n_pos, n_neg = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    partitioned = examples.repartition(_TRAINING_PARTITIONS, "example").coalesce(
        _TRAINING_PARTITIONS
    )
    with cached(partitioned.sortWithinPartitions("example")) as examples:
        if not (
            n_pos
            and n_neg
            and (rules := _extract_tree_rules(examples, num_trees, max_depth))
        ):
            return RuleEnsemble(math.log((n_pos + 1) / (n_neg + 1)), {})
        lasso = LogisticRegression(
            regParam=l1, elasticNetParam=1.0, maxIter=60, tol=1e-4
        )
        model = lasso.fit(
            _assemble_features(examples, list(map(_rule_indicator, rules)))
        )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _extract_tree_rules(
    examples: DataFrame, num_trees: int, max_depth: int
) -> list[Rule]:
    """Fit a random forest and return its shortest path for each distinct split of the examples."""
    names = examples.select("statistics.*").columns
    features = _assemble_features(
        examples, [F.col("statistics")[name] for name in names]
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=512, seed=1
    )
    paths, path = set(), {}
    for indent, feature, op, threshold in _BRANCH.findall(
        forest.fit(features).toDebugString
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(names[int(feature)], op == ">", float(threshold))
        paths.add(tuple(sorted(path.values())))
    sorted_rules = sorted(paths, key=lambda rule: (len(rule), rule), reverse=True)
    indicators = F.posexplode(F.array(*map(_rule_indicator, sorted_rules))).alias(
        "number", "holds"
    )
    hashes = [
        F.bit_xor(F.when(F.col("holds") == side, F.xxhash64("example")))
        for side in (0, 1)
    ]
    splits = (
        examples.select("example", indicators)
        .groupBy("number")
        .agg(F.least(*hashes))
        .collect()
    )
    return sorted(
        {
            split_hash: sorted_rules[index] for index, split_hash in sorted(splits)
        }.values()
    )


def _rule_indicator(rule: Rule) -> Column:
    """Return 1.0 where all conditions of the rule are met, otherwise 0.0."""
    statistics = F.col("statistics")
    predicates = [
        (statistics[name] > threshold) == above for name, above, threshold in rule
    ]
    return reduce(and_, predicates).cast("double")


def _assemble_features(examples: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.array(*columns)).alias("features")
    )
