"""An interpretable RuleFit quality classifier (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Every path from a root to a node is
a conjunction of threshold conditions and becomes a candidate rule. L1-regularized logistic
regression gives most candidates zero weight; the rest are compiled into one column expression, so
scoring a corpus takes a single pass with no Python UDF, model broadcast or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    xxhash64,
)

from feedweir.llm.columns import with_column_once, let, share, unique_column_name
from feedweir.llm.measurements import compute_text_metrics
from feedweir.llm.trees import Split, Tree, build_training_set, extract_trees

MAX_TRAINING_ROWS = 20_000

# Maps each feature to its (numerator, denominator) metrics. A None denominator means a raw count.
STATISTICS = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
}


class Condition(NamedTuple):
    """A threshold test on the feature at index ``statistic``: ``>`` if ``above``, else ``<=``."""

    statistic: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weighted_rules: Sequence[tuple[float, Rule]] = ()

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is of good quality.

        Texts may be any length; null or empty texts are scored with all features 0. All rows are
        kept, including duplicates. An existing ``score`` is replaced; other columns pass through.
        """
        features_col = unique_column_name(documents, "statistics")
        terms = (
            f"if({_rule_to_sql(rule, features_col)}, {weight!r}D, 0D)"
            for weight, rule in self.weighted_rules
        )
        terms_sql = ", ".join([f"{self.intercept!r}D", *terms])
        log_odds = expr(
            f"aggregate(array({terms_sql}), 0D, (total, term) -> total + term)"
        )
        featurized = with_column_once(documents, features_col, statistics("text"))
        return featurized.withColumn("score", 1 / (1 + exp(-log_odds))).drop(
            features_col
        )

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        names, lines = list(STATISTICS), []
        for weight, rule in sorted(self.weighted_rules, key=lambda pair: -abs(pair[0])):
            conditions = (
                f"{names[i]} {'>' if above else '<='} {threshold:.3g}"
                for i, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return lines


def statistics(text: Column | str) -> Column:
    """Compute the array of :data:`STATISTICS` features for a text."""

    def compute_ratios(metrics: Column) -> Column:
        pairs = STATISTICS.values()
        return array(
            *(
                share(metrics[num], metrics[denom] if denom else lit(1))
                for num, denom in pairs
            )
        )

    return let(compute_text_metrics(text), compute_ratios)


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 24,
    max_conditions: int = 4,
    penalty: float = 0.003,
) -> RuleEnsemble:
    """Fit a model to predict ``labels.quality`` (0 or 1) from ``text``, joining on ``doc_id``.

    At most ``max_training_rows`` labelled documents are used, sampled by a hash of their id. Labels
    with a null id or quality are ignored. Duplicate labels are resolved by majority vote, with ties
    counting as 0. Unless both classes are present, every text scores the smoothed positive rate,
    which is 0.5 for empty tables. No other columns are read.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg("quality") > 0.5).alias("good")
    )
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = broadcast(
        majority_labels.orderBy(*sample_order).limit(max_training_rows)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    # Apply the limit again, because any number of documents may share a sampled id.
    featurized = texts.select("doc_id", statistics("text").alias("statistics"), "good")
    sample = featurized.orderBy(*sample_order, "statistics").limit(max_training_rows)

    examples = build_training_set(sample, col("statistics"), col("good"))
    n_total, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    rules = []
    if 0 < n_positive < n_total:
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_conditions,
            maxBins=256,
            minInstancesPerNode=2,
            seed=0,
        )
        rules = sorted(
            {
                rule
                for tree in extract_trees(forest.fit(examples))
                for rule in _extract_rules(tree)
            }
        )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_total - n_positive + 1)))
    rules_sql = ", ".join(_rule_to_sql(rule, "numbers") for rule in rules)
    rule_features = expr(f"transform(array({rules_sql}), holds -> double(holds))")
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=50, tol=1e-5
    )
    model = lasso.fit(build_training_set(examples, rule_features, col("label")))
    weighted_rules = zip(model.coefficients.toArray().tolist(), rules, strict=True)
    return RuleEnsemble(
        model.intercept, tuple(pair for pair in weighted_rules if pair[0])
    )


def _extract_rules(tree: Tree, parent_rule: Rule = ()) -> Iterator[Rule]:
    """Yield each node's path conditions, keeping the tightest bound per feature and direction."""
    if isinstance(tree, Split):
        for above, branch in ((False, tree.low), (True, tree.high)):
            inherited = (
                cond
                for cond in parent_rule
                if (cond.statistic, cond.above) != (tree.feature, above)
            )
            rule = tuple(
                sorted((*inherited, Condition(tree.feature, above, tree.threshold)))
            )
            yield rule
            yield from _extract_rules(branch, rule)


def _rule_to_sql(rule: Rule, features_col: str) -> str:
    conditions = (
        f"{features_col}[{i}] {'>' if above else '<='} {threshold!r}D"
        for i, above, threshold in rule
    )
    return " AND ".join(conditions)
