"""Train, save, load, score and verify the tabular survival models.

The forest and the seven-member ensemble are trained on the current labelled
manifest, saved to a folder given as a parameter, loaded by separate scoring
runs that write the prediction CSV, and verified against reported outcomes with
class priors from the training manifest.

When no folder is given, a model is trained once per session and data folder
and saved under the session's shared checkpoint folder; later jobs of the same
session load that saved copy instead of training again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant import schema
from sextant.operators import ensemble as ens
from sextant.operators import curves, evaluation, pruning, rules, tabular, trees
from sextant.operators.latest import current_passengers, latest_outcomes
from sextant.session import materialize, shared_dir
from sextant.sources.csv import read_prediction_csv, write_prediction_csv
from sextant.sources.tables import read_table

BOARDING_COLUMNS = ("pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked",
                    "listed_at")

PREDICTION_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("pclass", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.DoubleType()),
    T.StructField("parch", T.DoubleType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])
VOTE_SCHEMA = T.StructType([f if f.name != "probability" else T.StructField("votes", T.IntegerType())
                            for f in PREDICTION_SCHEMA.fields])
NOMINAL = ("survived", "sex", "embarked")
DECLARED_DOMAINS = {"survived": ("0", "1"), "sex": ("male", "female"), "embarked": ("Q", "S", "C")}

_saved: dict = {}


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labelled passengers, declared schema, free text dropped, label coded."""
    cur = current_passengers(read_table(spark, data_dir, "passengers"), ["survived", *schema.FEATURES])
    return tabular.training_rows(cur)


def _train_summary(model: ens.TabularModel, train: DataFrame, fam: str) -> DataFrame:
    """Rows, accuracy and share of label 1; rows that the member's last stage sees alike are scored once."""
    scored = trees.score_alike(model.members[fam], fam, model.features.transform(train))
    share = lambda value: F.sum(value * F.col("n_alike")) / F.sum("n_alike")
    return scored.agg(F.sum("n_alike").cast("bigint").alias("n_rows"),
                      share((F.col(f"y_{fam}") == F.col("label")).cast("double")).alias("train_accuracy"),
                      share(F.col("label")).alias("positive_rate"))


def train_forest(spark: SparkSession, data_dir: str, model_dir: str, depth: int = trees.FOREST_DEPTH
                 ) -> tuple[ens.TabularModel, DataFrame]:
    train = training_table(spark, data_dir).persist()
    model = ens.fit_tabular(train, ["forest"], {"forest": lambda t: trees.fit_forest(t, depth=depth)})
    model.save(model_dir, spark)
    _loaded.pop((spark.sparkContext.applicationId, model_dir), None)
    summary = materialize(_train_summary(model, train, "forest").select(
        "n_rows", F.lit(trees.FOREST_TREES).alias("n_trees"), F.lit(7).alias("n_features"),
        "train_accuracy", "positive_rate"))
    train.unpersist()
    return model, summary


def saved_model(spark: SparkSession, data_dir: str, kind: str, model_dir: str | None) -> str:
    if model_dir:
        return model_dir
    key = (spark.sparkContext.applicationId, data_dir, kind)
    if key not in _saved:
        path = shared_dir(spark, f"{kind}-model")
        if kind == "forest":
            train_forest(spark, data_dir, path)
        else:
            train_ensemble(spark, data_dir, path)
        _saved[key] = path
    return _saved[key]


def _remember(spark: SparkSession, data_dir: str, kind: str, path: str) -> None:
    """Let later jobs use a newly trained model; predictions of the one before no longer count."""
    key = (spark.sparkContext.applicationId, data_dir, kind)
    _saved[key] = path
    _written.pop(key, None)


_loaded: dict = {}


def load_model(spark: SparkSession, path: str) -> ens.TabularModel:
    """Load a saved model once per application; later jobs reuse the loaded copy."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _loaded:
        _loaded[key] = ens.TabularModel.load(path, spark)
    return _loaded[key]


def forest_train_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the 500-tree forest on the current labelled manifest and save it."""
    path = model_dir or shared_dir(spark, "forest-model")
    _, summary = train_forest(spark, data_dir, path)
    if not model_dir:
        _remember(spark, data_dir, "forest", path)
    return summary


def forest_retrain_promote(spark: SparkSession, data_dir: str, model_dir: str | None = None, current_dir: str | None = None,
                           cut_off: str = "2026-05-01 00:00:00") -> DataFrame:
    """Retrain the forest with outcomes reported before cut_off, and save the better of it and the current forest.

    Both are measured on the boarding-list passengers whose outcome was reported
    later. The retrained forest is promoted if its area under the ROC curve is higher.
    """
    columns = ["survived", *schema.FEATURES]
    known = training_table(spark, data_dir).select(*columns)
    truth = latest_outcomes(read_table(spark, data_dir, "outcomes")).where("survived is not null")
    reported = (read_table(spark, data_dir, "boarding_list").join(truth, "passenger_id")
                .withColumn("survived", F.col("survived").cast("string")))
    early = F.col("recorded_at") < F.lit(cut_off).cast("timestamp_ntz")
    more = tabular.training_rows(known.unionByName(reported.where(early).select(*columns))).persist()
    models = {"current": load_model(spark, saved_model(spark, data_dir, "forest", current_dir)),
              "retrained": ens.fit_tabular(more, ["forest"])}
    rows = {"current": known.count(), "retrained": more.count()}
    more.unpersist()

    later = reported.where(~early)
    pairs = materialize(reduce(DataFrame.unionByName, [
        model.transform(later, table=True).select(F.lit(name).alias("candidate"), F.col("survived").cast("int").alias("survived"),
                                      F.col("p_forest").alias("score"), (F.col("y_forest") == F.col("survived").cast("int")).alias("right"))
        for name, model in models.items()]))
    accuracy = {r["candidate"]: r for r in pairs.groupBy("candidate").agg(
        F.count("*").alias("n"), F.avg(F.col("right").cast("int")).alias("accuracy")).collect()}
    auc = {r["candidate"]: r["auc"] for r in curves.roc_auc(curves.threshold_counts(pairs, ["candidate"]), ["candidate"]).collect()}
    better = auc.get("retrained") is not None and auc["retrained"] > auc["current"]
    promoted = "retrained" if better else "current"
    model_dir = model_dir or shared_dir(spark, "promoted-forest")
    models[promoted].save(model_dir, spark)
    _loaded.pop((spark.sparkContext.applicationId, model_dir), None)
    return spark.createDataFrame(
        [(name, rows[name], accuracy[name]["n"] if name in accuracy else 0, accuracy[name]["accuracy"] if name in accuracy else None,
          auc.get(name), name == promoted) for name in models],
        "candidate string, train_rows bigint, eval_rows bigint, accuracy double, auc double, promoted boolean")


def score_boarding(spark: SparkSession, data_dir: str, model: ens.TabularModel) -> DataFrame:
    return model.transform(read_table(spark, data_dir, "boarding_list"), table=True)


def forest_batch_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Load the saved forest once, score the boarding list and write the prediction CSV."""
    model = load_model(spark, saved_model(spark, data_dir, "forest", model_dir))
    scored = score_boarding(spark, data_dir, model)
    out = scored.select("passenger_id", F.col("y_forest").cast("string").alias("survived"),
                        F.col("p_forest").alias("probability"), *BOARDING_COLUMNS)
    path = out_dir or shared_dir(spark, "forest-predictions")
    write_prediction_csv(out, path)
    if not model_dir and not out_dir:
        _written[(spark.sparkContext.applicationId, data_dir, "forest")] = path
    return read_prediction_csv(spark, path, PREDICTION_SCHEMA, NOMINAL, DECLARED_DOMAINS)


_written: dict = {}


def _prediction_file(spark: SparkSession, data_dir: str, kind: str, predict) -> str:
    """The prediction file this application's scoring job wrote, writing it first if needed."""
    key = (spark.sparkContext.applicationId, data_dir, kind)
    if key not in _written:
        predict(spark, data_dir)
    return _written[key]


def _verify(spark: SparkSession, data_dir: str, predictions: DataFrame) -> DataFrame:
    truth = latest_outcomes(read_table(spark, data_dir, "outcomes").select("passenger_id", "survived",
                                                                           "recorded_at"))
    pairs = (predictions.select("passenger_id", F.col("survived").cast("int").alias("predicted"),
                                F.col("probability").alias("score"))
             .join(truth, "passenger_id").withColumn("_all", F.lit(0)))
    priors = evaluation.class_priors(current_passengers(read_table(spark, data_dir, "passengers"), ["survived"])
                                     .where(F.col("survived").isNotNull()))
    return evaluation.evaluation_summary(pairs, priors, ["_all"]).drop("_all")


def forest_verify(spark: SparkSession, data_dir: str, predictions_dir: str | None = None) -> DataFrame:
    """Evaluate the forest's written predictions against outcomes, priors from the training manifest."""
    if predictions_dir is None:
        predictions_dir = _prediction_file(spark, data_dir, "forest", forest_batch_predict)
    pred = read_prediction_csv(spark, predictions_dir, PREDICTION_SCHEMA, NOMINAL, DECLARED_DOMAINS)
    return _verify(spark, data_dir, pred)


def model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the boarding list with a fitted forest, save it, load it in a new session, score again."""
    model_dir = model_dir or shared_dir(spark, "forest-roundtrip")
    train = training_table(spark, data_dir)
    model = ens.fit_tabular(train, ["forest"])
    before = score_boarding(spark, data_dir, model).select("passenger_id", F.col("p_forest").alias("probability_before"))
    model.save(model_dir, spark)
    _loaded.pop((spark.sparkContext.applicationId, model_dir), None)
    other = spark.newSession()
    loaded = ens.TabularModel.load(model_dir, other)
    score_boarding(other, data_dir, loaded).select("passenger_id", F.col("p_forest").alias("probability_after")) \
        .write.mode("overwrite").parquet(f"{model_dir}/_scored_after_load")
    after = spark.read.parquet(f"{model_dir}/_scored_after_load")
    joined = before.join(after, "passenger_id", "full")
    return joined.select("passenger_id", "probability_before", "probability_after",
                         F.coalesce(F.col("probability_before") == F.col("probability_after"), F.lit(False))
                         .alias("same"))


def train_ensemble(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[ens.TabularModel, DataFrame]:
    train = schema.weight_columns(training_table(spark, data_dir)).persist()
    model = ens.fit_tabular(train)
    model.save(model_dir, spark)
    _loaded.pop((spark.sparkContext.applicationId, model_dir), None)
    others = ens.TabularModel(model.features, {f: m for f, m in model.members.items() if f != "forest"})
    rows = others.transform(train).agg(F.count("*").cast("bigint").alias("n_rows"), *[
        F.avg((F.col(f"y_{f}") == F.col("label")).cast("double")).alias(f) for f in others.families])
    rows = rows.crossJoin(_train_summary(model, train, "forest").select(F.col("train_accuracy").alias("forest")))
    stacked = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("member"), F.lit(f).alias("family"),
                                          F.col(f).alias("train_accuracy"))
                                 for i, f in enumerate(model.families)]))
    summary = materialize(rows.select("n_rows", stacked).select("member", "family", "n_rows", "train_accuracy"))
    train.unpersist()
    return model, summary


def ensemble_train_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the seven-member ensemble with per-column weights and save it as one model."""
    path = model_dir or shared_dir(spark, "ensemble-model")
    _, summary = train_ensemble(spark, data_dir, path)
    if not model_dir:
        _remember(spark, data_dir, "ensemble", path)
    return summary


def ensemble_batch_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Label every boarding-list passenger by member vote and write the prediction CSV."""
    model = load_model(spark, saved_model(spark, data_dir, "ensemble", model_dir))
    scored = score_boarding(spark, data_dir, model).withColumn("votes", model.votes())
    out = scored.select("passenger_id",
                        F.when(F.col("votes") >= model.min_votes(), "1").otherwise("0").alias("survived"),
                        "votes", *BOARDING_COLUMNS)
    path = out_dir or shared_dir(spark, "ensemble-predictions")
    write_prediction_csv(out, path)
    if not model_dir and not out_dir:
        _written[(spark.sparkContext.applicationId, data_dir, "ensemble")] = path
    return read_prediction_csv(spark, path, VOTE_SCHEMA, NOMINAL, DECLARED_DOMAINS)


def ensemble_verify(spark: SparkSession, data_dir: str, predictions_dir: str | None = None) -> DataFrame:
    """Evaluate the ensemble's written hard votes against outcomes, priors from the training manifest."""
    if predictions_dir is None:
        predictions_dir = _prediction_file(spark, data_dir, "ensemble", ensemble_batch_predict)
    pred = read_prediction_csv(spark, predictions_dir, VOTE_SCHEMA, NOMINAL, DECLARED_DOMAINS)
    pred = pred.withColumn("probability", F.when(F.col("survived") == "1", 1.0).otherwise(0.0))
    return _verify(spark, data_dir, pred)


def _fit_and_score(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    model = ens.fit_tabular(training_table(spark, data_dir), [family])
    scored = score_boarding(spark, data_dir, model)
    return scored.select("passenger_id", F.col(f"p_{family}").alias("probability"),
                         F.col(f"y_{family}").alias("predicted"))


def gini_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-first Gini tree sized by 10-fold cross-validation; probability and label per boarding passenger."""
    return _fit_and_score(spark, data_dir, "best_first_tree")


def bayes_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree with naive Bayes leaves; probability and label per boarding passenger."""
    return _fit_and_score(spark, data_dir, "bayes_tree")


def entropy_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """C4.5-style entropy tree; probability and label per boarding passenger."""
    return _fit_and_score(spark, data_dir, "c45_tree")


def logistic_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree with logistic leaves; probability and label per boarding passenger."""
    return _fit_and_score(spark, data_dir, "logistic_tree")


def functional_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree that may split on a logistic combination of features; probability and label per passenger."""
    return _fit_and_score(spark, data_dir, "functional_tree")


def holdout_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree pruned by its errors on a held-out tenth; probability and label per boarding passenger."""
    return _fit_and_score(spark, data_dir, "reduced_error_tree")


def tree_size_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many splits the best-first tree deserves: errors on seen and unseen passengers at every size."""
    train = training_table(spark, data_dir)
    sized = pruning.compare_sizes(tabular.fit_features(train).transform(train))
    n_rows = int(sized.counts.sum())
    rows = [(s, n_rows, int(seen), int(unseen), s == sized.chosen) for s, (seen, unseen) in enumerate(zip(sized.train_errors, sized.cv_errors))]
    return spark.createDataFrame(rows, "splits int, n_rows bigint, train_errors bigint, cv_errors bigint, chosen boolean")


def survival_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who survives, told by a small tree of readable rules that was pruned on held-out passengers."""
    train = training_table(spark, data_dir)
    return rules.survival_tree(train, tabular.fit_features(train))


def ensemble_describe(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per member of the saved ensemble: its learner, trees, nodes, depth and a one-line summary."""
    model = load_model(spark, saved_model(spark, data_dir, "ensemble", model_dir))
    rows = [(i + 1, fam, *[trees.describe(m)[k] for k in ("learner", "trees", "nodes", "depth", "summary")])
            for i, (fam, m) in enumerate(model.members.items())]
    return spark.createDataFrame(rows, "member int, family string, learner string, trees int, nodes int, "
                                       "depth int, summary string")


def forest_feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Which attributes drive the saved forest: impurity-based importance per feature, summing to 1."""
    model = load_model(spark, saved_model(spark, data_dir, "forest", model_dir))
    forest = model.members["forest"].stages[-1]
    names = list(tabular.FEATURE_NAMES)
    imp = forest.featureImportances.toArray()
    rows = [(i, names[i], float(v)) for i, v in enumerate(imp)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
