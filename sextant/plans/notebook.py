"""Survival model jobs: encode passengers, export features, fit and tune a logistic model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import curves
from sextant.operators.features import PassengerEncoding, active_names, fit_encoding, flatten_features
from sextant.operators.latest import current_passengers
from sextant.operators.pruning import in_folds
from sextant.session import materialize, shared_dir
from sextant.sources.csv import read_raw_csv, write_headerless_csv
from sextant.sources.tables import read_table

# Elastic-net logistic regression settings of the survival model.
MAX_ITER, REG_PARAM, ELASTIC_NET = 10, 0.3, 0.8
#: Penalties that the search compares, the default one first.
PENALTIES = (REG_PARAM, 0.1, 0.03, 0.01, 0.003, 0.0)


def encoded_passengers(spark: SparkSession, data_dir: str) -> tuple[PassengerEncoding, DataFrame]:
    """The fitted encoding and the encoded current passengers, who are found once for all fitted steps."""
    cur = materialize(current_passengers(read_table(spark, data_dir, "passengers"),
                                         ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "cabin"]))
    enc = fit_encoding(cur)
    return enc, enc.transform(cur)


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded current passengers: sex index and the sorted names of the active indicator slots."""
    enc, encoded = encoded_passengers(spark, data_dir)
    return active_names(encoded, enc.slots)


def survival_feature_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature vectors, without label, as a headerless CSV folder and read them back."""
    out_dir = out_dir or shared_dir(spark, "survival-features")
    enc, encoded = encoded_passengers(spark, data_dir)
    width = len(enc.slots)
    write_headerless_csv(flatten_features(encoded, width), out_dir)
    back = read_raw_csv(spark, out_dir)
    return back.select(F.array(*[F.col(f"_c{i}").cast("double") for i in range(width)]).alias("features"))


@dataclass
class TunedLogistic:
    encoding: PassengerEncoding
    model: LogisticRegressionModel
    summary: DataFrame


def fit_tuned_logistic(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> TunedLogistic:
    """Fit the elastic-net logistic model, measure training AUC and tune the threshold for F1.

    The threshold is the score t maximising F1 when score >= t is called
    positive. The saved model uses it as its threshold, so it predicts 1 only
    for scores strictly above t (positives_strict rows).
    """
    enc, encoded = encoded_passengers(spark, data_dir)
    train = encoded.where(F.col("survived").isNotNull()).withColumn("label", F.col("survived").cast("double"))
    train = train.persist()
    lr = LogisticRegression(maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET,
                            standardization=True, fitIntercept=True)
    model = lr.fit(train)
    scored = model.transform(train).select(
        F.lit("logistic").alias("model"), "survived",
        F.get(vector_to_array(F.col("probability")), 1).alias("score"))
    counts = curves.threshold_counts(scored)
    auc = curves.roc_auc(counts)
    best = curves.best_f1_threshold(counts)
    coef = model.coefficients.toArray()
    summary = (auc.join(best, "model", "left").select(
        F.col("positives") + F.col("negatives"),
        F.lit(len(coef)).cast("int").alias("n_features"),
        F.lit(int((coef != 0).sum())).cast("int").alias("n_nonzero"),
        "auc", "best_threshold", "best_f1", "positives_strict"))
    summary = summary.withColumnRenamed(summary.columns[0], "n_rows").withColumn("n_rows", F.col("n_rows").cast("bigint"))
    summary = materialize(summary)
    train.unpersist()
    if model_dir:
        t = summary.select("best_threshold").first()[0]
        enc.model.write().overwrite().save(f"{model_dir}/encoding")
        if t is not None:
            model.setThreshold(float(t))
        model.write().overwrite().save(f"{model_dir}/logistic")
    return TunedLogistic(enc, model, summary)


def survival_logistic_tuning(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Training rows, features, non-zero coefficients, AUC and the F1-best threshold of the survival model."""
    model_dir = model_dir or shared_dir(spark, "survival-logistic")
    return fit_tuned_logistic(spark, data_dir, model_dir).summary


def survival_penalty_search(spark: SparkSession, data_dir: str, model_dir: str | None = None, folds: int = 10) -> DataFrame:
    """How well the survival model ranks unseen passengers under each penalty; the best one's model is saved.

    model_dir is a folder that doesn't exist yet; it gets the encoding and the model
    fitted on all rows. Every passenger is scored by models fitted without their fold.
    """
    enc, encoded = encoded_passengers(spark, data_dir)
    rows = in_folds(encoded.where("survived is not null").select("features", F.col("survived").cast("double").alias("label")), folds, seed=42)
    lr = LogisticRegression(maxIter=MAX_ITER, elasticNetParam=ELASTIC_NET, standardization=True, fitIntercept=True)
    settings = [{lr.regParam: penalty} for penalty in PENALTIES]

    def judge(fold: int) -> DataFrame:
        judged = rows.where(F.col("_fold") == fold)
        for i, model in enumerate(lr.fit(rows.where(F.col("_fold") != fold), settings)):
            judged = model.setProbabilityCol(f"_p{i}").setRawPredictionCol("").setPredictionCol("").transform(judged)
        scores = [F.struct(F.lit(p).alias("regularisation"), F.get(vector_to_array(f"_p{i}"), 1).alias("score")) for i, p in enumerate(PENALTIES)]
        return judged.select("_fold", F.col("label").cast("int").alias("survived"), F.inline(F.array(*scores)))

    with ThreadPool(4) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(judge, range(folds), chunksize=1))
    group = ["regularisation", "_fold"]
    auc = {r["regularisation"]: r["auc"] for r in curves.roc_auc(curves.threshold_counts(scored, group), group)
           .groupBy("regularisation").agg(F.avg("auc").alias("auc")).collect()}
    models = dict(zip(PENALTIES, lr.fit(rows, settings)))
    chosen = max(PENALTIES, key=lambda p: (auc.get(p) or 0.0, p))
    model_dir = model_dir or shared_dir(spark, "survival-penalty")
    enc.model.save(f"{model_dir}/encoding")
    models[chosen].save(f"{model_dir}/logistic")
    n_rows = rows.count()
    return spark.createDataFrame(
        [(p, n_rows, auc.get(p), int((m.coefficients.toArray() != 0).sum()), p == chosen) for p, m in models.items()],
        "regularisation double, n_rows bigint, mean_auc double, n_nonzero int, chosen boolean")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted logistic model's coefficient per feature slot, then its intercept."""
    tuned = fit_tuned_logistic(spark, data_dir)
    coef = [float(x) for x in tuned.model.coefficients.toArray()]
    rows = [(i, name, c) for i, (name, c) in enumerate(zip(tuned.encoding.slots, coef))]
    rows.append((len(coef), "intercept", float(tuned.model.intercept)))
    return spark.createDataFrame(rows, "position int, slot string, coefficient double")


_ENCODED_SQL = """
WITH cur AS (SELECT *, CASE WHEN length(cabin) > 0 THEN substring(cabin, 1, 1) END AS deck FROM passengers
             QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC, source_file DESC) = 1),
     m AS (SELECT max(pclass)::INT AS mp, max(sibsp)::INT AS ms, max(parch)::INT AS mc FROM cur),
     sx AS (SELECT sex FROM cur GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
     ports AS (SELECT list(embarked ORDER BY n DESC, embarked) AS ports
               FROM (SELECT embarked, count(*) AS n FROM cur WHERE embarked IS NOT NULL GROUP BY 1)),
     decks AS (SELECT list(deck ORDER BY n DESC, deck) AS decks
               FROM (SELECT deck, count(*) AS n FROM cur WHERE deck IS NOT NULL GROUP BY 1)),
     enc AS (SELECT passenger_id, survived::INT AS survived,
                    CASE WHEN sex = (SELECT sex FROM sx) THEN 0.0 ELSE 1.0 END AS sex_index,
                    pclass::INT AS pc, least(floor(age / 10), 7)::INT AS ab,
                    CASE WHEN fare < 100 THEN floor(fare / 10)::INT WHEN fare < 200 THEN 10 WHEN fare < 300 THEN 11
                         WHEN fare < 500 THEN 12 ELSE 13 END AS fb,
                    sibsp::INT AS sb, parch::INT AS pa, embarked, deck, mp, ms, mc, ports, decks
             FROM cur, m, ports, decks WHERE age IS NOT NULL AND fare IS NOT NULL)
"""

PASSENGER_FEATURES_SQL = _ENCODED_SQL + """
SELECT passenger_id, survived, sex_index,
       list_sort(list_filter([CASE WHEN pc < mp THEN 'pclass_' || pc END, CASE WHEN ab < 7 THEN 'age_' || ab END,
                              CASE WHEN fb < 13 THEN 'fare_' || fb END, CASE WHEN sb < ms THEN 'sibsp_' || sb END,
                              CASE WHEN pa < mc THEN 'parch_' || pa END,
                              CASE WHEN embarked IS NOT NULL THEN 'port_' || embarked END,
                              CASE WHEN deck IS NOT NULL THEN 'deck_' || deck END], lambda x: x IS NOT NULL)) AS active
FROM enc"""

SURVIVAL_FEATURE_EXPORT_SQL = _ENCODED_SQL + """
SELECT [sex_index] || list_transform(range(mp), lambda k: CASE WHEN pc = k THEN 1.0 ELSE 0.0 END)
       || list_transform(range(7), lambda k: CASE WHEN ab = k THEN 1.0 ELSE 0.0 END)
       || list_transform(range(13), lambda k: CASE WHEN fb = k THEN 1.0 ELSE 0.0 END)
       || list_transform(range(ms), lambda k: CASE WHEN sb = k THEN 1.0 ELSE 0.0 END)
       || list_transform(range(mc), lambda k: CASE WHEN pa = k THEN 1.0 ELSE 0.0 END)
       || list_transform(ports, lambda p: CASE WHEN embarked = p THEN 1.0 ELSE 0.0 END)
       || list_transform(decks, lambda d: CASE WHEN deck = d THEN 1.0 ELSE 0.0 END) AS features
FROM enc"""
