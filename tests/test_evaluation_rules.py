"""Evaluation measures on small built tables: the laws each measure promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from sextant.operators import evaluation

PAIRS = "model string, passenger_id long, score double, predicted int, survived int"


def test_kappa_one_when_all_right(spark):
    rows = [("m", i, 0.9 if i % 2 else 0.1, i % 2, i % 2) for i in range(10)]
    r = evaluation.cohen_kappa(spark.createDataFrame(rows, PAIRS)).first()
    assert r["kappa"] == 1.0 and r["po"] == 1.0


def test_kappa_null_when_chance_is_certain(spark):
    rows = [("m", i, 0.9, 1, 1) for i in range(5)]
    assert evaluation.cohen_kappa(spark.createDataFrame(rows, PAIRS)).first()["kappa"] is None


def test_confusion_has_four_cells_summing_to_pairs(spark):
    rows = [("m", 1, 0.9, 1, 1), ("m", 2, 0.8, 1, 1)]
    cells = evaluation.confusion_counts(spark.createDataFrame(rows, PAIRS)).collect()
    assert len(cells) == 4 and sum(c["n"] for c in cells) == 2


def test_priors_cover_domain_and_sum_to_one(spark):
    labelled = spark.createDataFrame([("1",), ("1",)], "survived string")
    pri = {r["class"]: (r["n"], r["prior"]) for r in evaluation.class_priors(labelled).collect()}
    assert pri["0"] == (0, 0.25) and pri["1"] == (2, 0.75)


def test_constant_prior_scores_give_one_hundred_percent(spark):
    labelled = spark.createDataFrame([("1",), ("0",), ("0",)], "survived string")
    priors = evaluation.class_priors(labelled)
    q = 2 / 5
    rows = [("m", i, q, 0, y) for i, y in enumerate([1, 0, 1, 1, 0, 0])]
    r = evaluation.relative_errors(spark.createDataFrame(rows, PAIRS), priors).first()
    assert abs(r["rae_pct"] - 100) < 1e-9 and abs(r["rrse_pct"] - 100) < 1e-9


def test_errors_ordered(spark):
    rows = [("m", i, (i % 7) / 7, 0, i % 2) for i in range(50)]
    r = evaluation.probability_errors(spark.createDataFrame(rows, PAIRS)).first()
    assert 0 <= r["mae"] <= r["rmse"] <= 1


def test_threshold_strict_by_default(spark):
    df = spark.createDataFrame([(0.5,), (0.6,), (None,)], "score double")
    strict = [r["label"] for r in evaluation.apply_threshold(df, 0.5).orderBy(F.col("score").asc_nulls_last()).collect()]
    incl = [r["label"] for r in evaluation.apply_threshold(df, 0.5, True).orderBy(
        F.col("score").asc_nulls_last()).collect()]
    assert strict == [0, 1, None] and incl == [1, 1, None]
