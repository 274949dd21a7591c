"""Decision trees grown deep by MLlib and cut back afterwards.

A node's best split doesn't depend on the order in which nodes are split. So the tree
that best-first growth has after s splits is part of the deep tree: its s splits of
highest gain, each taken as soon as its node is a leaf. One deep tree thus holds the
trees of every size, and its counts of labels per leaf, from one aggregate over the
rows, tell the errors of each of them. Reduced-error pruning uses the same counts.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import tabular
from sextant.session import materialize

# Tree growth settings that change speed, not the model: memory for split statistics per pass
# (more nodes split per pass over the data) and node ids cached (and checkpointed) between passes.
GROWTH = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
# Above this many rows, rows that no split can tell apart are counted first and trees grow on the counts.
MANY_ROWS = 50_000
OWN_COLUMNS = {"probabilityCol": "_cut_p", "rawPredictionCol": "_cut_r", "predictionCol": "_cut_y", "leafCol": "_cut_leaf"}

Split = tuple[int, int, int]


def splits_of(description: str) -> list[Split]:
    """The splits in a tree's debug string, each as (first leaf, first leaf of its right side, end of its leaves).

    Leaves are numbered from left to right, as MLlib numbers them.
    """
    lines = (line.strip() for line in description.splitlines()[1:])
    splits: list = []

    def read(n_leaves: int) -> int:
        if next(lines).startswith("Predict"):
            return n_leaves + 1
        place = len(splits)
        splits.append(None)
        middle = read(n_leaves)
        next(lines)  # the "Else" between both sides
        splits[place] = (n_leaves, middle, read(middle))
        return splits[place][2]

    read(0)
    return splits


def best_first(splits: list[Split], counts: np.ndarray) -> list[Split]:
    """The splits in the order in which best-first growth makes them, by how much they lower Gini impurity times rows."""
    sums = np.vstack([[0, 0], np.cumsum(counts, axis=0)]).astype(float)

    def impurity(start: int, end: int) -> float:
        zeros, ones = sums[end] - sums[start]
        return 2 * zeros * ones / max(zeros + ones, 1)

    by_node = {(start, end): middle for start, middle, end in splits}
    order: list[Split] = []
    frontier: list = []

    def offer(start: int, end: int) -> None:
        if (start, end) in by_node:
            middle = by_node[start, end]
            gain = impurity(start, end) - impurity(start, middle) - impurity(middle, end)
            heapq.heappush(frontier, (-gain, start, middle, end))

    offer(0, len(counts))
    while frontier:
        _, start, middle, end = heapq.heappop(frontier)
        order.append((start, middle, end))
        offer(start, middle)
        offer(middle, end)
    return order


def node_errors(counts: np.ndarray, judged: np.ndarray, start: int, end: int) -> int:
    """Judged rows that a leaf over the leaves start to end gets wrong; it predicts its commoner label in counts, 0 on a tie."""
    zeros, ones = counts[start:end].sum(0)
    return int(judged[start:end].sum(0)[0 if ones > zeros else 1])


def errors_by_size(order: list[Split], counts: np.ndarray, judged: np.ndarray) -> np.ndarray:
    """Judged rows that the tree of the first s splits gets wrong, for s from 0 to all."""
    wrong = lambda start, end: node_errors(counts, judged, start, end)
    changes = [wrong(start, middle) + wrong(middle, end) - wrong(start, end) for start, middle, end in order]
    return np.cumsum([wrong(0, len(counts)), *changes])


def reduced_error_splits(splits: list[Split], counts: np.ndarray, judged: np.ndarray) -> list[Split]:
    """The splits that stay when each subtree, from the leaves up, becomes a leaf unless that gets more judged rows wrong."""
    kept: dict[tuple[int, int], tuple[int, list[Split]]] = {}
    for start, middle, end in reversed(splits):  # a node's own splits come after it
        sides = [kept.get(side, (node_errors(counts, judged, *side), [])) for side in ((start, middle), (middle, end))]
        errors, alone = sides[0][0] + sides[1][0], node_errors(counts, judged, start, end)
        kept[start, end] = (alone, []) if alone <= errors else (errors, [(start, middle, end), *sides[0][1], *sides[1][1]])
    return kept[0, len(counts)][1] if splits else []


@dataclass
class CutTree:
    """A deep tree of which only some splits count: each of its leaves answers for the node that it was cut back to."""

    tree: DecisionTreeClassificationModel
    family: str
    shares: list[float]  # per leaf of the deep tree, the share of label 1 in its node
    n_splits: int
    depth: int
    bins: PipelineModel | None = None  # makes the tree's features, if it doesn't read the common ones

    @classmethod
    def of(cls, tree: DecisionTreeClassificationModel, family: str, splits: list[Split], counts: np.ndarray,
           bins: PipelineModel | None = None) -> CutTree:
        edges = sorted({0, len(counts), *(middle for _, middle, _ in splits)})
        shares = np.zeros(len(counts))
        for start, end in zip(edges, edges[1:]):
            shares[start:end] = counts[start:end, 1].sum() / max(counts[start:end].sum(), 1)
        inside = [sum(a <= start and end <= b for a, _, b in splits) for start, _, end in splits]
        return cls(tree, family, shares.tolist(), len(splits), max(inside, default=0), bins)

    def transform(self, df: DataFrame) -> DataFrame:
        share = F.get(F.array(*map(F.lit, self.shares)), F.col(OWN_COLUMNS["leafCol"]).cast("int"))
        scored = self.tree.transform(self.bins.transform(df) if self.bins else df)
        return (scored.withColumn(f"prob_{self.family}", array_to_vector(F.array(1 - share, share)))
                .drop(*[c for c in scored.columns if c.startswith("_cut_")]))

    def save(self, path: str, spark: SparkSession) -> None:
        self.tree.write().overwrite().save(f"{path}/tree")
        if self.bins:
            self.bins.write().overwrite().save(f"{path}/bins")
        rows = [(leaf, share, self.n_splits, self.depth) for leaf, share in enumerate(self.shares)]
        spark.createDataFrame(rows, "leaf int, share double, n_splits int, depth int").coalesce(1).write.mode("overwrite").parquet(f"{path}/leaves")

    @classmethod
    def load(cls, path: str, family: str, spark: SparkSession) -> CutTree:
        rows = sorted(spark.read.parquet(f"{path}/leaves").collect())
        tree = DecisionTreeClassificationModel.load(f"{path}/tree")
        bins = PipelineModel.load(f"{path}/bins") if tree.getFeaturesCol() == "_cut_x" else None
        return cls(tree, family, [r["share"] for r in rows], rows[0]["n_splits"], rows[0]["depth"], bins)


def grow(train: DataFrame, impurity: str, depth: int, seed: int, **columns: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassifier(impurity=impurity, maxDepth=depth, seed=seed, **GROWTH, **OWN_COLUMNS, **columns).fit(train)


def leaf_counts(tree: DecisionTreeClassificationModel, rows: DataFrame, weight: str = "1") -> np.ndarray:
    """How many rows of label 0 and 1 each leaf of the tree gets; a row may stand for `weight` rows."""
    counts = np.zeros(((tree.numNodes + 1) // 2, 2), np.int64)
    for leaf, label, n in tree.transform(rows).groupBy(OWN_COLUMNS["leafCol"], "label").agg(F.expr(f"sum({weight})")).collect():
        counts[int(leaf), int(label)] = n
    return counts


def in_folds(train: DataFrame, folds: int, seed: int) -> DataFrame:
    """The rows with a random fold from 0, written once so that every reader sees the same folds."""
    return materialize(train.withColumn("_fold", F.floor(F.rand(seed) * folds).cast("int")))


@dataclass
class SizedTrees:
    """A deep tree, its splits in best-first order, and the errors of its trees of every size on seen and unseen rows."""

    tree: DecisionTreeClassificationModel
    order: list[Split]
    counts: np.ndarray
    train_errors: np.ndarray
    cv_errors: np.ndarray
    bins: PipelineModel | None = None

    @property
    def chosen(self) -> int:
        """The size with the fewest errors on unseen rows, the smallest of equally good ones."""
        return int(self.cv_errors.argmin())


def compare_sizes(train: DataFrame, folds: int = 10, depth: int = 12, seed: int = 42) -> SizedTrees:
    """Grow one tree on all rows and one per fold on the others, and count each size's errors.

    Needs the columns features and label (0 or 1). A fold judges the trees grown on the other
    folds; one that ends sooner stands for all larger sizes. depth bounds the deep trees.

    Beyond MANY_ROWS rows, which need the columns of operators.tabular too, numbers are put
    into bins first, as MLlib does for each tree. Rows alike then are counted per fold, and
    the trees grow on these counts, whose number ends with the combinations of bins.
    """
    bins = tabular.fit_bins(train, "_cut_") if train.count() > MANY_ROWS else None
    if bins:
        dealt = bins.transform(train).withColumn("_fold", F.floor(F.rand(seed) * folds).cast("int"))
        rows = materialize(dealt.groupBy("_cut_x", "label").agg(
            F.array(*[F.count_if(F.col("_fold") == k).cast("double") for k in range(folds)]).alias("_in_fold")))
    else:
        rows = in_folds(train, folds, seed)
    columns = {"featuresCol": "_cut_x", "weightCol": "_weight"} if bins else {}

    def part_of(chosen: list[int]) -> DataFrame:
        if not bins:
            return rows.filter(F.col("_fold").isin(chosen))
        return rows.withColumn("_weight", sum(F.col("_in_fold")[k] for k in chosen)).filter("_weight > 0")

    def judge(fold: int | None) -> tuple:
        part, weight = part_of([k for k in range(folds) if k != fold]), "_weight" if bins else "1"
        tree = grow(part, "gini", depth, seed, **columns)
        counts = leaf_counts(tree, part, weight)
        order = best_first(splits_of(tree.toDebugString), counts)
        judged = counts if fold is None else leaf_counts(tree, part_of([fold]), weight)
        return tree, order, counts, errors_by_size(order, counts, judged)

    with ThreadPool(4) as pool:
        whole, *others = pool.map(judge, [None, *range(folds)], chunksize=1)
    sizes = np.arange(len(whole[1]) + 1)
    return SizedTrees(*whole, sum(errors[np.minimum(sizes, len(errors) - 1)] for *_, errors in others), bins)


def fit_best_first_tree(train: DataFrame, folds: int = 10, depth: int = 12, seed: int = 42) -> CutTree:
    """A Gini tree grown best split first, with as many splits as cross-validation finds best."""
    sized = compare_sizes(train, folds, depth, seed)
    return CutTree.of(sized.tree, "best_first_tree", sized.order[:sized.chosen], sized.counts, sized.bins)


def fit_reduced_error_tree(train: DataFrame, folds: int = 10, depth: int = 12, seed: int = 42) -> CutTree:
    """An entropy tree grown on all but one of `folds` parts of the rows and pruned by its errors on that one."""
    rows = in_folds(train, folds, seed)
    grown, judged = rows.filter("_fold > 0"), rows.filter("_fold = 0")
    tree = grow(grown, "entropy", depth, seed)
    counts = leaf_counts(tree, grown)
    return CutTree.of(tree, "reduced_error_tree", reduced_error_splits(splits_of(tree.toDebugString), counts, leaf_counts(tree, judged)), counts)
