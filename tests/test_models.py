"""Tree learners, the ensemble vote, and saving and loading, on the shared tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sextant.operators import ensemble as ens
from sextant.operators import trees
from sextant.operators.latest import latest_outcomes
from sextant.plans import models
from sextant.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    train = models.training_table(spark, sf_dir).persist()
    model = ens.fit_tabular(train)
    scored = models.score_boarding(spark, sf_dir, model).persist()
    return model, train, scored


def test_every_member_scores_every_row_and_beats_majority(spark, sf_dir, fitted):
    model, _, scored = fitted
    n = read_table(spark, sf_dir, "boarding_list").count()
    truth = latest_outcomes(read_table(spark, sf_dir, "outcomes"))
    majority = truth.agg(F.avg("survived")).first()[0]
    majority = max(majority, 1 - majority)
    assert scored.count() == n
    for fam in trees.FAMILIES:
        p = F.col(f"p_{fam}")
        stats = scored.agg(F.count(p), F.min(p), F.max(p)).first()
        assert stats[0] == n and 0 <= stats[1] and stats[2] <= 1, fam
        acc = scored.join(truth, "passenger_id").agg(
            F.avg((F.col(f"y_{fam}") == F.col("survived")).cast("double"))).first()[0]
        assert acc > majority, (fam, acc, majority)


def test_vote_rule_is_three_of_seven(fitted):
    model, _, scored = fitted
    assert model.min_votes() == 3
    rows = scored.select(model.votes().alias("v"), *[f"y_{f}" for f in model.families]).collect()
    assert all(r["v"] == sum(r[f"y_{f}"] for f in model.families) for r in rows)


def test_saved_ensemble_predicts_the_same(spark, sf_dir, fitted, scratch):
    model, _, scored = fitted
    model.save(scratch, spark)
    loaded = ens.TabularModel.load(scratch, spark.newSession())
    again = models.score_boarding(spark, sf_dir, loaded)
    cols = [f"p_{f}" for f in model.families]
    a = {r["passenger_id"]: tuple(r[c] for c in cols) for r in scored.select("passenger_id", *cols).collect()}
    b = {r["passenger_id"]: tuple(r[c] for c in cols) for r in again.select("passenger_id", *cols).collect()}
    assert a == b


def test_forest_round_trip_exact(spark, data_root):
    out = models.model_save_load(spark, os.path.join(data_root, "sf0.001")).collect()
    assert out and all(r["same"] for r in out)


def test_unseen_values_are_scored(spark, fitted):
    model, _, _ = fitted
    odd = spark.createDataFrame(
        [(1, 3.0, "n", "other", None, 0.0, 9.0, "t", None, "T1", "X")],
        "passenger_id long, pclass double, name string, sex string, age double, sibsp double, parch double, "
        "ticket string, fare double, cabin string, embarked string")
    r = model.transform(odd).first()
    assert all(0 <= r[f"p_{f}"] <= 1 for f in model.families)


def test_feature_importances_cover_the_seven_features(fitted):
    model, _, _ = fitted
    imp = model.members["forest"].stages[-1].featureImportances.toArray()
    assert len(imp) == 7 and abs(imp.sum() - 1) < 1e-9 and (imp >= 0).all()


def test_promotion_keeps_the_better_forest(spark, sf_dir, scratch):
    rows = {r["candidate"]: r for r in models.forest_retrain_promote(spark, sf_dir, model_dir=scratch).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert current["eval_rows"] == retrained["eval_rows"] > 0 and current["train_rows"] < retrained["train_rows"]
    assert retrained["promoted"] == (retrained["auc"] > current["auc"]) != current["promoted"]
    saved = ens.TabularModel.load(scratch, spark)
    truth = latest_outcomes(read_table(spark, sf_dir, "outcomes")).where("recorded_at >= timestamp_ntz'2026-05-01'")
    right = (models.score_boarding(spark, sf_dir, saved).drop("survived").join(truth, "passenger_id")
             .agg(F.avg((F.col("y_forest") == F.col("survived")).cast("int"))).first()[0])
    assert right == pytest.approx((retrained if retrained["promoted"] else current)["accuracy"])


def test_verify_scores_the_predictions_of_a_given_forest(spark, sf_dir, scratch):
    assert models.forest_train_save(spark, sf_dir, model_dir=f"{scratch}/forest").first()["n_trees"] == 500
    written = models.forest_batch_predict(spark, sf_dir, f"{scratch}/forest", f"{scratch}/predictions")
    truth = latest_outcomes(read_table(spark, sf_dir, "outcomes")).withColumnRenamed("survived", "truth")
    right = written.join(truth, "passenger_id").where("survived = truth").count()
    assert models.forest_verify(spark, sf_dir, f"{scratch}/predictions").first()["correct"] == right


def test_a_boarding_list_in_one_file_is_scored_by_all_cores(spark, sf_dir, fitted):
    model, _, _ = fitted
    busy = models.score_boarding(spark, sf_dir, model).select(F.spark_partition_id()).distinct().count()
    assert busy >= spark.sparkContext.defaultParallelism > 1
