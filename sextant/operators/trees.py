"""The ensemble's tree learners on MLlib.

Each family is a classic single-machine tree learner's model family, trained
on Spark's distributed decision trees (not a split-for-split reproduction of
those learners):

* forest: bagged random trees, entropy splits, 3 random features per split;
* best_first_tree: a Gini tree grown best split first, its number of splits chosen by 10-fold cross-validation;
* bayes_tree: a shallow tree with a naive Bayes classifier in each leaf;
* c45_tree: an entropy tree with at least 2 rows per leaf, no reduced-error pruning;
* logistic_tree: a shallow tree whose leaves hold logistic models (one logistic
  regression over the features and their interactions with the leaf);
* functional_tree: a tree that may split on a logistic combination of the features
  (the logistic margin is appended to the features);
* reduced_error_tree: a tree grown on nine tenths of the rows and pruned by its errors on the rest.

Every fitted member reads the `features` column of `operators.tabular` (the
Bayes tree also reads the raw columns) and adds `prob_<family>`, the probability
vector of classes (0, 1).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (Interaction, OneHotEncoder, QuantileDiscretizer, SQLTransformer, VectorAssembler,
                                VectorSlicer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import tabular
from sextant.operators.pruning import GROWTH, CutTree, fit_best_first_tree, fit_reduced_error_tree

FAMILIES = ("forest", "best_first_tree", "bayes_tree", "c45_tree", "logistic_tree", "functional_tree",
            "reduced_error_tree")

# Forest settings: 500 trees, entropy splits, 3 random features per split (log2 of 7, plus 1).
FOREST_TREES, FOREST_SUBSET = 500, "3"
# MLlib grows trees level by level and caps depth at 30; an unbounded 500-tree
# forest does not fit in memory, so depth is a parameter with this default.
FOREST_DEPTH = 8
# Above this many rows, the forest draws packs of alike rows instead of single rows.
FOREST_ROWS = 50_000
SEED = 42


def _cols(family: str) -> dict:
    return {"probabilityCol": f"prob_{family}", "rawPredictionCol": f"raw_{family}",
            "predictionCol": f"pred_{family}"}


def _tmp_cols(family: str) -> dict:
    return {"probabilityCol": f"_{family}_p", "rawPredictionCol": f"_{family}_r", "predictionCol": f"_{family}_y"}


def fit_forest(train: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
               seed: int = SEED) -> PipelineModel:
    """A forest of bagged trees; beyond FOREST_ROWS rows, alike rows are drawn in packs.

    A tree tells numbers apart only by their bins, so rows with equal bins and label are
    alike to it. They are packed by as many as keep the packs near FOREST_ROWS, and a pack
    weighs as much as its rows. Every row counts; only the draws per tree are coarser,
    as varied as those from FOREST_ROWS rows.
    """
    rf = RandomForestClassifier(numTrees=trees, impurity="entropy", featureSubsetStrategy=FOREST_SUBSET,
                                maxDepth=depth, maxBins=tabular.BINS, minInstancesPerNode=1, seed=seed,
                                **GROWTH, **_cols("forest"))
    per_pack = math.ceil(train.count() / FOREST_ROWS)
    if per_pack <= 1:
        return Pipeline(stages=[rf]).fit(train)
    bins = tabular.fit_bins(train, "_forest_")
    inputs = bins.stages[-1].getInputCols()
    alike = PipelineModel(bins.stages[:-1]).transform(train).groupBy(*inputs, "label").agg(F.count("*").alias("_rows"))
    n_packs = F.ceil(F.col("_rows") / per_pack)
    packs = (alike.select("*", (F.col("_rows") / n_packs).alias("_weight"), F.explode(F.sequence(F.lit(1), n_packs)).alias("_pack"))
             .repartition(train.sparkSession.sparkContext.defaultParallelism, *inputs, "label", "_pack")
             .sortWithinPartitions(*inputs, "label", "_pack"))
    forest = rf.setFeaturesCol("_forest_x").setWeightCol("_weight").fit(bins.stages[-1].transform(packs))
    return PipelineModel([*bins.stages, forest])


def fit_c45_tree(train: DataFrame, depth: int = 12, seed: int = SEED) -> PipelineModel:
    dt = DecisionTreeClassifier(impurity="entropy", minInstancesPerNode=2, maxDepth=depth, seed=seed,
                                **GROWTH, **_cols("c45_tree"))
    return Pipeline(stages=[dt]).fit(train)


def fit_logistic_tree(train: DataFrame, depth: int = 2, seed: int = SEED) -> PipelineModel:
    tree = DecisionTreeClassifier(impurity="entropy", maxDepth=depth, seed=seed, leafCol="_lt_leaf",
                                  **_tmp_cols("lt"))
    return Pipeline(stages=[
        tree,
        OneHotEncoder(inputCol="_lt_leaf", outputCol="_lt_leaf_vec", dropLast=False, handleInvalid="keep"),
        Interaction(inputCols=["_lt_leaf_vec", "features"], outputCol="_lt_inter"),
        VectorAssembler(inputCols=["features", "_lt_inter"], outputCol="_lt_x"),
        LogisticRegression(featuresCol="_lt_x", maxIter=100, regParam=0.01, elasticNetParam=0.0,
                           **_cols("logistic_tree")),
    ]).fit(train)


def fit_functional_tree(train: DataFrame, depth: int = 5, seed: int = SEED) -> PipelineModel:
    return Pipeline(stages=[
        LogisticRegression(maxIter=100, regParam=0.01, **_tmp_cols("ft")),
        VectorSlicer(inputCol="_ft_r", outputCol="_ft_margin", indices=[1]),
        VectorAssembler(inputCols=["features", "_ft_margin"], outputCol="_ft_x"),
        DecisionTreeClassifier(featuresCol="_ft_x", impurity="entropy", maxDepth=depth, seed=seed,
                               **GROWTH, **_cols("functional_tree")),
    ]).fit(train)


# Naive Bayes leaves -------------------------------------------------------------

NB_NUMERIC = ("pclass", "age", "sibsp", "parch", "fare")
NB_CATEGORICAL = ("sex_index", "port_index")
NB_BUCKETS = 6


@dataclass
class BayesTreeModel:
    """A shallow tree routing rows to leaves, and per leaf a naive Bayes table.

    The table holds, per (leaf, feature, bin), the log-likelihood of the bin
    under each class with add-one smoothing, and per leaf the log prior of each
    class. Its size is bounded by leaves x features x bins, independent of the
    data, so scoring turns it into one map literal and needs no join.
    """

    router: PipelineModel
    table: list  # rows (leaf, feature, bin, logp0, logp1); feature '' holds the leaf's log priors

    def transform(self, df: DataFrame) -> DataFrame:
        routed = self.router.transform(df)
        entries = {f"{int(leaf)}|{feat}|{int(b)}": (l0, l1) for leaf, feat, b, l0, l1 in self.table}
        keys = list(entries)
        m = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                              F.array(*[F.array(F.lit(entries[k][0]), F.lit(entries[k][1])) for k in keys]))
        leaf = F.col("_nb_leaf").cast("int").cast("string")

        def term(feat: str, b: Column) -> Column:
            return F.try_element_at(m, F.concat_ws("|", leaf, F.lit(feat), b.cast("int").cast("string")))

        parts = [term("", F.lit(0))] + [term(f, _bin(f)) for f in NB_NUMERIC + NB_CATEGORICAL]
        s0 = sum((F.coalesce(p[0], F.lit(0.0)) for p in parts), F.lit(0.0))
        s1 = sum((F.coalesce(p[1], F.lit(0.0)) for p in parts), F.lit(0.0))
        p1 = 1.0 / (1.0 + F.exp(s0 - s1))
        return routed.withColumn("prob_bayes_tree", array_to_vector(F.array(1.0 - p1, p1))).drop(
            *[c for c in routed.columns if c.startswith("_nb_")])

    def save(self, path: str, spark: SparkSession) -> None:
        self.router.write().overwrite().save(f"{path}/router")
        spark.createDataFrame(self.table, "leaf int, feature string, bin int, logp0 double, logp1 double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/table")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> BayesTreeModel:
        table = [tuple(r) for r in spark.read.parquet(f"{path}/table").collect()]
        return cls(PipelineModel.load(f"{path}/router"), table)


def fit_bayes_tree(train: DataFrame, depth: int = 2, buckets: int = NB_BUCKETS, seed: int = SEED) -> BayesTreeModel:
    router = Pipeline(stages=[
        DecisionTreeClassifier(impurity="entropy", maxDepth=depth, seed=seed, leafCol="_nb_leaf", **_tmp_cols("nb")),
        QuantileDiscretizer(inputCols=list(NB_NUMERIC), outputCols=[f"_nb_{c}" for c in NB_NUMERIC],
                            numBuckets=buckets, handleInvalid="keep", relativeError=0.001),
        _categorical_bins(),
    ]).fit(train)
    routed = router.transform(train)
    sizes = {c: buckets + 1 for c in NB_NUMERIC}
    for c in NB_CATEGORICAL:
        meta = train.schema["features"].metadata
        sizes[c] = _category_count(meta, c)
    long = routed.select("_nb_leaf", "label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), _bin(f).alias("bin"))
        for f in NB_NUMERIC + NB_CATEGORICAL])))
    counts = long.groupBy("_nb_leaf", "feature", "bin", "label").count().collect()
    leaf_class = routed.groupBy("_nb_leaf", "label").count().collect()
    n_lc: dict = {}
    for r in leaf_class:
        n_lc[(int(r["_nb_leaf"]), int(r["label"]))] = r["count"]
    leaves = sorted({leaf for leaf, _ in n_lc})
    cnt: dict = {}
    for r in counts:
        cnt[(int(r["_nb_leaf"]), r["feature"], int(r["bin"]), int(r["label"]))] = r["count"]
    table = []
    for leaf in leaves:
        n0, n1 = n_lc.get((leaf, 0), 0), n_lc.get((leaf, 1), 0)
        table.append((leaf, "", 0, math.log((n0 + 1) / (n0 + n1 + 2)), math.log((n1 + 1) / (n0 + n1 + 2))))
        for f in NB_NUMERIC + NB_CATEGORICAL:
            for b in range(sizes[f]):
                l0 = math.log((cnt.get((leaf, f, b, 0), 0) + 1) / (n0 + sizes[f]))
                l1 = math.log((cnt.get((leaf, f, b, 1), 0) + 1) / (n1 + sizes[f]))
                table.append((leaf, f, b, l0, l1))
    return BayesTreeModel(router, table)


def _bin(feature: str) -> Column:
    """The bin of a feature; a numeric value the discretizer leaves null gets the last bin."""
    b = F.col(f"_nb_{feature}").cast("int")
    return F.coalesce(b, F.lit(NB_BUCKETS)) if feature in NB_NUMERIC else b


def _category_count(features_meta: dict, name: str) -> int:
    attrs = features_meta.get("ml_attr", {}).get("attrs", {})
    for a in attrs.get("nominal", []):
        if a.get("name") == name:
            return len(a.get("vals", [])) or int(a.get("num_vals", 0))
    raise ValueError(f"no category count for {name}")


def _categorical_bins() -> SQLTransformer:
    """Copies the categorical indexes into the Bayes tree's bin columns."""
    cols = ", ".join(f"{c} AS _nb_{c}" for c in NB_CATEGORICAL)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


FITTERS = {
    "forest": fit_forest,
    "best_first_tree": fit_best_first_tree,
    "bayes_tree": fit_bayes_tree,
    "c45_tree": fit_c45_tree,
    "logistic_tree": fit_logistic_tree,
    "functional_tree": fit_functional_tree,
    "reduced_error_tree": fit_reduced_error_tree,
}


def positive_probability(family: str) -> Column:
    """Probability of class 1 from a member's probability vector."""
    return F.get(vector_to_array(F.col(f"prob_{family}")), 1)


def score_alike(model: PipelineModel, family: str, rows: DataFrame) -> DataFrame:
    """Per label and kind of row that the member's last stage can tell apart: their number `n_alike` and `y_<family>`."""
    *before, last = model.stages
    alike = PipelineModel(before).transform(rows).groupBy(last.getFeaturesCol(), "label").agg(F.count("*").alias("n_alike"))
    return last.transform(spread(alike)).withColumn(f"y_{family}", (positive_probability(family) > 0.5).cast("int"))


def score_kinds(model: PipelineModel, family: str, rows: DataFrame) -> DataFrame:
    """The rows with `prob_<family>`, computed once for all rows that the member's last stage can't tell apart.

    rows must be a table, not a stream, as it is read twice.
    """
    *before, last = model.stages
    # Spark takes NaN for equal to NaN, and 0.0 to -0.0, when it groups and joins arrays, but not when it groups vectors.
    prepared = PipelineModel(before).transform(rows).withColumn("_kind", vector_to_array(last.getFeaturesCol()))
    kinds = spread(prepared.select("_kind").distinct()).withColumn(last.getFeaturesCol(), array_to_vector("_kind"))
    return prepared.join(last.transform(kinds).select("_kind", f"prob_{family}"), "_kind").drop("_kind")


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt out evenly to all cores, as scoring them by hundreds of trees takes far longer than moving them."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4)


def save_member(model, family: str, path: str, spark: SparkSession) -> None:
    if isinstance(model, (BayesTreeModel, CutTree)):
        model.save(path, spark)
    else:
        model.write().overwrite().save(path)


def load_member(family: str, path: str, spark: SparkSession):
    if family == "bayes_tree":
        return BayesTreeModel.load(path, spark)
    if family in ("best_first_tree", "reduced_error_tree"):
        return CutTree.load(path, family, spark)
    return PipelineModel.load(path)


def describe(model) -> dict:
    """Structure of a fitted member: its final learner, trees, nodes, depth and a one-line summary."""
    if isinstance(model, BayesTreeModel):
        tree = model.router.stages[0]
        return {"learner": "DecisionTree+NaiveBayes", "trees": 1, "nodes": tree.numNodes, "depth": tree.depth,
                "summary": json.dumps({"leaves": len({r[0] for r in model.table}), "table_rows": len(model.table)})}
    if isinstance(model, CutTree):
        return {"learner": "DecisionTree, cut back", "trees": 1, "nodes": 2 * model.n_splits + 1, "depth": model.depth,
                "summary": json.dumps({"splits": model.n_splits, "splits_before": model.tree.numNodes // 2})}
    last = model.stages[-1]
    kind = type(last).__name__.replace("ClassificationModel", "").replace("Model", "")
    if hasattr(last, "trees"):
        return {"learner": kind, "trees": last.getNumTrees, "nodes": last.totalNumNodes,
                "depth": max(t.depth for t in last.trees), "summary": last.toDebugString.splitlines()[0]}
    if hasattr(last, "numNodes"):
        return {"learner": kind, "trees": 1, "nodes": last.numNodes, "depth": last.depth,
                "summary": last.toDebugString.splitlines()[0]}
    return {"learner": kind, "trees": 0, "nodes": 0, "depth": 0,
            "summary": f"{last.numFeatures} coefficients, intercept {last.intercept:.6f}"}
