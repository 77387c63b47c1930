"""Train MLlib tree ensembles on a bounded sample, and compile the trees to column expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from feedweir.storage.scratch import truncate_lineage

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """A tree node that branches to ``low`` if the feature is <= ``threshold``, else to ``high``."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def build_training_set(sample: DataFrame, features: Column, label: Column) -> DataFrame:
    """Build a training set of ``features`` and ``label``. The caller must bound the sample size.

    MLlib's random draws depend on partition and row position, so the rows are sorted into a single
    partition. The model then depends only on the data, not on its physical layout.
    """
    examples = sample.select(
        features.alias("numbers"), label.cast("double").alias("label")
    )
    sorted_df = examples.repartition(1).sortWithinPartitions("numbers", "label")
    # Training runs hundreds of small jobs, each of which would otherwise serialize the full plan.
    return truncate_lineage(
        sorted_df.withColumn("features", array_to_vector("numbers"))
    )


def extract_trees(ensemble: Any) -> tuple[Tree, ...]:
    """Parse the trees of a fitted ensemble from its debug string. Features must be continuous."""
    nodes = iter(_NODE.findall(ensemble.toDebugString))

    def parse_node() -> Tree:
        feature, threshold, prediction = next(nodes)
        if prediction:
            return float(prediction)
        return Split(int(feature), float(threshold), parse_node(), parse_node())

    return tuple(parse_node() for _ in range(ensemble.getNumTrees))


def tree_to_sql(tree: Tree, features: str) -> str:
    """Return SQL that computes the tree's prediction from the array expression ``features``."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = tree_to_sql(tree.low, features)
    high = tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.threshold!r}D, {low}, {high})"


def ensemble_to_sql(trees: Sequence[Tree], features: str) -> str:
    """Return SQL that computes the mean prediction of ``trees``."""
    votes = ", ".join(tree_to_sql(tree, features) for tree in trees)
    return (
        f"aggregate(array({votes}), 0D, (total, vote) -> total + vote) / {len(trees)}"
    )
