"""A forest on many rows: alike rows are packed, none is lost, and the saved copy scores the same."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import functions as F

from sextant.operators import ensemble, tabular, trees


def test_forest_packs_alike_rows_and_counts_each(spark, scratch, monkeypatch):
    # Passengers made up for the test: those without an age survive, and so do those with fares above 50.
    rows = spark.range(6000).select(
        F.lit(3.0).alias("pclass"), F.lit("male").alias("sex"), F.lit("S").alias("embarked"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 3 + 20.0).alias("age"), F.lit(0.0).alias("sibsp"), F.lit(0.0).alias("parch"),
        (F.col("id") * 37 % 6000 / 60.0).alias("fare"))
    train = rows.withColumn("label", (F.col("age").isNull() | (F.col("fare") > 50)).cast("double"))
    prepared = tabular.fit_features(train).transform(train)
    fitted_on = []
    fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, df, *a: fitted_on.append(df) or fit(self, df, *a))
    monkeypatch.setattr(trees, "FOREST_ROWS", 500)
    forest = trees.fit_forest(prepared, trees=20)
    packs = fitted_on[0]
    assert packs.count() < 1000
    assert abs(packs.agg(F.sum("_weight")).first()[0] - 6000) < 1e-6

    forest.write().save(scratch + "/forest")
    p = trees.positive_probability("forest")
    scored = forest.transform(prepared).select("fare", "label", p.alias("p")).collect()
    assert sum((r["p"] > 0.5) == (r["label"] > 0.5) for r in scored) > 0.97 * 6000
    again = PipelineModel.load(scratch + "/forest").transform(prepared).select("fare", "label", p.alias("p")).collect()
    assert scored == again


def test_alike_rows_are_scored_once_and_counted_each(spark):
    # Passengers made up for the test: 40 kinds, 25 of each.
    rows = spark.range(1000).select(
        F.lit(3.0).alias("pclass"), F.lit("male").alias("sex"), F.lit("S").alias("embarked"), (F.col("id") % 40 + 1.0).alias("age"),
        F.lit(0.0).alias("sibsp"), F.lit(0.0).alias("parch"), F.lit(8.0).alias("fare"), (F.col("id") % 40 > 25).cast("double").alias("label"))
    prepared = tabular.fit_features(rows).transform(rows)
    forest = trees.fit_forest(prepared, trees=10, depth=2)
    scored = trees.score_alike(forest, "forest", prepared).select("n_alike", "label", "y_forest").collect()
    assert [r["n_alike"] for r in scored] == [25] * 40
    each = forest.transform(prepared).where((trees.positive_probability("forest") > 0.5).cast("int") == F.col("label")).count()
    assert sum(r["n_alike"] for r in scored if r["y_forest"] == r["label"]) == each


def test_a_table_is_scored_once_per_kind_of_row(spark, monkeypatch):
    # Passengers made up for the test: 40 kinds, some without age or class, and fares of 0.0 and -0.0.
    rows = spark.range(1000).select(
        "id", F.when(F.col("id") % 40 > 0, 3.0).alias("pclass"), F.lit("male").alias("sex"), F.lit("S").alias("embarked"),
        F.when(F.col("id") % 40 != 7, F.col("id") % 40 + 1.0).alias("age"), F.lit(0.0).alias("sibsp"), F.lit(0.0).alias("parch"),
        F.when(F.col("id") < 500, 0.0).otherwise(F.expr("-0.0D")).alias("fare"), (F.col("id") % 40 > 25).cast("double").alias("label"))
    model = ensemble.fit_tabular(rows.fillna(3.0, ["pclass"]), ["forest"], {"forest": lambda t: trees.fit_forest(t, trees=10, depth=4)})
    expected = {r["id"]: r["p_forest"] for r in model.transform(rows).collect()}
    scored = []
    score = RandomForestClassificationModel.transform
    monkeypatch.setattr(RandomForestClassificationModel, "transform", lambda self, df, *a: scored.append(df) or score(self, df, *a))
    found = [(r["id"], r["p_forest"]) for r in model.transform(rows, table=True).collect()]
    assert len(found) == 1000 and dict(found) == expected
    assert len(set(expected.values())) > 1 and scored[0].count() == 40
