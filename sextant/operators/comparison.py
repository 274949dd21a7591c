"""Compare deployed models with each other, and bring their scores to one scale."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.session import materialize

#: The chi-squared statistic of one degree of freedom that chance exceeds once in twenty times.
SIGNIFICANT = 3.841


def compare_pairs(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """McNemar's test for every two models over the passengers that both predicted and whose outcome is known.

    `scores` holds one row per model and passenger, `outcomes` one per passenger.
    Passengers are first counted by which models were right about them. Pairs of
    models are formed from those few patterns, not from passengers.
    """
    cases = (scores.where("predicted is not null").select("model", "passenger_id", "predicted")
             .join(outcomes.where("survived is not null").select("passenger_id", "survived"), "passenger_id"))
    patterns = (cases.groupBy("passenger_id")
                .agg(F.sort_array(F.collect_list(F.struct("model", (F.col("predicted") == F.col("survived")).alias("right")))).alias("models"))
                .groupBy("models").agg(F.count("*").alias("cases")))
    pairs = (patterns.select("cases", "models", F.posexplode("models").alias("i", "a"))
             .select("cases", "a", F.explode(F.slice("models", F.col("i") + 2, F.size("models"))).alias("b")))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("cases"))), F.lit(0))
    a, b = F.col("a.right"), F.col("b.right")
    counts = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.sum("cases").alias("n"), total(a == b).alias("agree"), total(a & ~b).alias("only_a"), total(b & ~a).alias("only_b"))
    apart = (F.col("only_a") - F.col("only_b")).cast("double")
    better = F.when(apart > 0, F.col("model_a")).otherwise(F.col("model_b"))
    return (counts.withColumn("statistic", F.try_divide(apart * apart, F.col("only_a") + F.col("only_b")))
            .withColumn("better", F.when(F.col("statistic") > SIGNIFICANT, better)))


def recalibrate(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add to each (model, passenger_id, score) the probability of survival that the score stood for so far.

    Per model, the probability is the isotonic regression of outcomes on scores. It
    is fitted to one weighted row per distinct score, and computed once per distinct
    score. Rows without a score are left out; a model without outcomes gives null.
    """
    scores = materialize(scores.where("score is not null"))
    truth = outcomes.where("survived is not null").select("passenger_id", "survived")
    points = materialize(scores.join(truth, "passenger_id", "left").groupBy("model", "score").agg(
        F.avg("survived").alias("rate"), F.count("survived").cast("double").alias("weight")))
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="probability")
    names = [r["model"] for r in points.where("weight > 0").select("model").distinct().collect()]
    known = [fit.fit(own.where("weight > 0")).transform(own) for own in (points.where(F.col("model") == name) for name in names)]
    none = points.limit(0).withColumn("probability", F.lit(None).cast("double"))
    found = reduce(DataFrame.unionByName, known, none).select("model", "score", "probability")
    return scores.join(found, ["model", "score"], "left").select("model", "passenger_id", "score", "probability")
