"""Explain a label by a small pruned tree, told as readable rules."""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.operators import pruning, tabular

CONDITION = re.compile(r"\(feature (\d+) (<=|>|in|not in) (.+)\)")


def conditions(description: str) -> list[tuple[str, str]]:
    """Per split of a tree's debug string, in its order, the texts that lead to the left and to the right side."""
    found: list[list[str]] = []
    waiting: list[int] = []
    for line in map(str.strip, description.splitlines()[1:]):
        if line.startswith("If"):
            waiting.append(len(found))
            found.append([line])
        elif line.startswith("Else"):
            found[waiting.pop()].append(line)
    return [(left, right) for left, right in found]


def readable(condition: str, categories: dict[str, list[str]]) -> str:
    """A split's condition in terms of the feature's name and values.

    Missing numbers are coded below every real one and missing categories after
    the known ones, so either may have a side of its own.
    """
    number, relation, value = CONDITION.search(condition).groups()
    name, column = tabular.FEATURE_NAMES[int(number)], tabular.FEATURE_COLUMNS[int(number)]
    if column in categories:
        listed = {int(float(v)) for v in value.strip("{}").split(",") if v}
        names = [*categories[column], "missing"]
        return f"{name} is " + " or ".join(n for i, n in enumerate(names) if (i in listed) == (relation == "in"))
    bound = float(value)
    if column.endswith("_filled") and bound < 0:
        return f"{name} is {'missing' if relation == '<=' else 'known'}"
    return f"{name} {relation} {bound:g}" + (" or missing" if column.endswith("_filled") and relation == "<=" else "")


def survival_tree(train: DataFrame, features: PipelineModel, folds: int = 10, depth: int = 6, seed: int = 42) -> DataFrame:
    """The nodes of a tree grown on all but one of `folds` parts of the rows and pruned by its errors on that one.

    `depth` keeps the rules short enough to read. Nodes are numbered from the root
    (0) downwards, each before its children and left before right.
    """
    rows = pruning.in_folds(features.transform(train).select("features", "label"), folds, seed)
    grown, judged = rows.filter(F.col("_fold") > 0), rows.filter(F.col("_fold") == 0)
    tree = pruning.grow(grown, "gini", depth, seed)
    counts, held = pruning.leaf_counts(tree, grown), pruning.leaf_counts(tree, judged)
    splits = pruning.splits_of(tree.toDebugString)
    texts = dict(zip(splits, conditions(tree.toDebugString)))
    indexer = next(s for s in features.stages if isinstance(s, StringIndexerModel))
    categories = dict(zip(indexer.getOutputCols(), map(list, indexer.labelsArray)))
    kept = {(start, end): middle for start, middle, end in pruning.reduced_error_splits(splits, counts, held)}
    nodes: list[tuple] = []

    def tell(start: int, end: int, parent: int | None, condition: str | None) -> None:
        node, middle = len(nodes), kept.get((start, end))
        zeros, ones = counts[start:end].sum(0)
        nodes.append((node, parent, condition, middle is None, "1" if ones > zeros else "0", int(zeros + ones),
                      int(held[start:end].sum()), pruning.node_errors(counts, held, start, end)))
        if middle is not None:
            left, right = (readable(text, categories) for text in texts[start, middle, end])
            tell(start, middle, node, left)
            tell(middle, end, node, right)

    tell(0, len(counts), None, None)
    return train.sparkSession.createDataFrame(nodes, "node int, parent int, condition string, leaf boolean, label string, "
                                                     "train_rows bigint, holdout_rows bigint, holdout_errors bigint")
