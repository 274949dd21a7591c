"""Jobs that evaluate the deployed models' reported scores against true outcomes.

Each job reads `model_scores` and `outcomes` (and `passengers` for class
priors), keeps the latest row per key, pairs scores with truths on passenger_id
and reduces the pairs per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import curves, evaluation
from sextant.operators.latest import current_passengers, latest_scores
from sextant.sources.tables import read_table

ENSEMBLE_MEMBERS = ("forest", "best_first_tree", "bayes_tree", "c45_tree",
                    "logistic_tree", "functional_tree", "reduced_error_tree")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scored_pairs(read_table(spark, data_dir, "model_scores"),
                                   read_table(spark, data_dir, "outcomes"))


def _training_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_passengers(read_table(spark, data_dir, "passengers"), ["survived"])
    return evaluation.class_priors(cur.where(F.col("survived").isNotNull()))


def prediction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's scored passengers paired with their latest reported outcome."""
    return evaluation.prediction_labels(read_table(spark, data_dir, "model_scores"),
                                        read_table(spark, data_dir, "outcomes"))


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: pairs, correct and incorrect reported predictions, accuracy."""
    return evaluation.score_accuracy(_pairs(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the 2x2 table of true outcome against reported prediction."""
    return evaluation.confusion_counts(_pairs(spark, data_dir))


def cohen_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model Cohen's kappa between reported predictions and true outcomes."""
    return evaluation.cohen_kappa(_pairs(spark, data_dir))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed distribution of the current training labels."""
    return _training_priors(spark, data_dir)


def probability_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model mean absolute and root mean squared probability error."""
    return evaluation.probability_errors(_pairs(spark, data_dir))


def relative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model errors relative to always predicting the training priors."""
    return evaluation.relative_errors(_pairs(spark, data_dir), _training_priors(spark, data_dir))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the eight reported evaluation measures in one row."""
    return evaluation.evaluation_summary(_pairs(spark, data_dir), _training_priors(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(_pairs(spark, data_dir))


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and distinct score: positives, negatives and running tp, fp from the top."""
    return _counts(spark, data_dir).drop("k")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the exact ROC curve, one point per distinct score plus both ends."""
    return curves.roc_curve(_counts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the exact area under the ROC curve, ties counted half."""
    return curves.roc_auc(_counts(spark, data_dir))


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and candidate threshold: precision, recall and F1 with an inclusive cut-off."""
    return curves.f1_by_threshold(_counts(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the F1-best threshold and how many it calls positive, inclusive and strict."""
    return curves.best_f1_threshold(_counts(spark, data_dir))


def roc_curve_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model an ROC thinned to at most 1000 inner points of the exact curve."""
    return curves.roc_curve_binned(_counts(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the trapezoid area under the thinned ROC."""
    c = _counts(spark, data_dir)
    area = curves.trapezoid_auc(curves.roc_curve_binned(c))
    tot = curves.group_totals(c).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    return tot.join(area, "model").select("model", F.col("n_pos").alias("positives"),
                                          F.col("n_neg").alias("negatives"), "auc")


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per model and score decile: pairs, mean predicted probability and observed survival rate."""
    return evaluation.calibration(_pairs(spark, data_dir), bins=bins)


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                    inclusive: bool = False) -> DataFrame:
    """0/1 labels from each model's latest scores at a cut-off, strict unless inclusive."""
    s = latest_scores(read_table(spark, data_dir, "model_scores").select(
        "model", "passenger_id", "score", "predicted", "scored_at"))
    return evaluation.apply_threshold(s.select("model", "passenger_id", "score"), threshold, inclusive)


def ensemble_vote(spark: SparkSession, data_dir: str, members=ENSEMBLE_MEMBERS) -> DataFrame:
    """The ensemble label from the members' reported predictions.

    A passenger is labelled 1 when at least len(members) // 2 members say 1,
    the ensemble's rule (3 of 7, not a majority). A member whose
    scoring failed casts no vote.
    """
    s = latest_scores(read_table(spark, data_dir, "model_scores")
                      .where(F.col("model").isin(list(members)))
                      .select("model", "passenger_id", "score", "predicted", "scored_at"))
    need = len(members) // 2
    return (s.groupBy("passenger_id")
            .agg(F.count("predicted").cast("int").alias("members"),
                 F.count_if(F.col("predicted") == 1).cast("int").alias("votes"))
            .withColumn("label", (F.col("votes") >= need).cast("int")))


# DuckDB statements stating what the jobs above return, over the same tables.
_LATEST_SQL = """
WITH s AS (SELECT model, passenger_id, score, predicted FROM (SELECT DISTINCT * FROM model_scores)
           QUALIFY row_number() OVER (PARTITION BY model, passenger_id
                                      ORDER BY scored_at DESC, score DESC NULLS LAST, predicted DESC NULLS LAST) = 1),
     t AS (SELECT passenger_id, survived FROM (SELECT DISTINCT * FROM outcomes)
           QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC, survived DESC) = 1),
     lab AS (SELECT s.model, s.passenger_id, s.score, s.predicted, t.survived FROM s JOIN t USING (passenger_id)),
     pr AS (SELECT * FROM lab WHERE score IS NOT NULL)
"""

_PRIORS_SQL = """,
     cur AS (SELECT * FROM passengers QUALIFY row_number() OVER (PARTITION BY passenger_id
                                                               ORDER BY loaded_at DESC, source_file DESC) = 1),
     cnt AS (SELECT count(*) FILTER (WHERE survived = '0') AS n0, count(*) FILTER (WHERE survived = '1') AS n1
             FROM cur WHERE survived IS NOT NULL),
     priors AS (SELECT '0' AS class, n0 AS n, (n0 + 1.0) / (n0 + n1 + 2) AS prior FROM cnt
                UNION ALL SELECT '1', n1, (n1 + 1.0) / (n0 + n1 + 2) FROM cnt)
"""

PREDICTION_LABELS_SQL = _LATEST_SQL + "SELECT * FROM lab"

SCORE_ACCURACY_SQL = _LATEST_SQL + """
SELECT model, count(*) AS n, count(*) FILTER (WHERE predicted = survived) AS correct,
       count(*) FILTER (WHERE predicted IS DISTINCT FROM survived) AS incorrect,
       (count(*) FILTER (WHERE predicted = survived))::DOUBLE / count(*) AS accuracy
FROM pr GROUP BY model"""

CONFUSION_COUNTS_SQL = _LATEST_SQL + """
SELECT m.model, a.actual, p.predicted,
       (SELECT count(*) FROM pr WHERE pr.model = m.model AND pr.survived = a.actual
                                  AND pr.predicted = p.predicted) AS n
FROM (SELECT DISTINCT model FROM pr) m, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)"""

COHEN_KAPPA_SQL = _LATEST_SQL + """,
     c AS (SELECT model, count(*)::DOUBLE AS n,
                  count(*) FILTER (WHERE predicted = survived) / count(*)::DOUBLE AS po,
                  (count(*) FILTER (WHERE survived = 0)::DOUBLE * count(*) FILTER (WHERE predicted = 0)
                   + count(*) FILTER (WHERE survived = 1)::DOUBLE * count(*) FILTER (WHERE predicted = 1))
                  / (count(*)::DOUBLE * count(*)) AS pe
           FROM pr GROUP BY model)
SELECT model, n::BIGINT AS n, po, pe, CASE WHEN pe = 1 THEN NULL ELSE (po - pe) / (1 - pe) END AS kappa FROM c"""

CLASS_PRIORS_SQL = "WITH x AS (SELECT 1)" + _PRIORS_SQL + "SELECT class, n, prior FROM priors"

PROBABILITY_ERRORS_SQL = _LATEST_SQL + """
SELECT model, count(*) AS n, avg(abs(score - survived)) AS mae, sqrt(avg((score - survived) ^ 2)) AS rmse
FROM pr GROUP BY model"""

RELATIVE_ERRORS_SQL = _LATEST_SQL + _PRIORS_SQL + """,
     q AS (SELECT prior AS q FROM priors WHERE class = '1')
SELECT model, count(*) AS n,
       100 * sum(abs(score - survived)) / nullif(sum(abs(q - survived)), 0) AS rae_pct,
       100 * sqrt(sum((score - survived) ^ 2) / nullif(sum((q - survived) ^ 2), 0)) AS rrse_pct
FROM pr, q GROUP BY model"""

EVALUATION_SUMMARY_SQL = _LATEST_SQL + _PRIORS_SQL + """,
     q AS (SELECT prior AS q FROM priors WHERE class = '1'),
     c AS (SELECT model, count(*)::DOUBLE AS n,
                  count(*) FILTER (WHERE predicted = survived) AS correct,
                  (count(*) FILTER (WHERE survived = 0)::DOUBLE * count(*) FILTER (WHERE predicted = 0)
                   + count(*) FILTER (WHERE survived = 1)::DOUBLE * count(*) FILTER (WHERE predicted = 1))
                  / (count(*)::DOUBLE * count(*)) AS pe,
                  avg(abs(score - survived)) AS mae, sqrt(avg((score - survived) ^ 2)) AS rmse,
                  100 * sum(abs(score - survived)) / nullif(sum(abs(q - survived)), 0) AS rae_pct,
                  100 * sqrt(sum((score - survived) ^ 2) / nullif(sum((q - survived) ^ 2), 0)) AS rrse_pct
           FROM pr, q GROUP BY model)
SELECT model, n::BIGINT AS n, correct, (n - correct)::BIGINT AS incorrect, 100 * correct / n AS accuracy_pct,
       CASE WHEN pe = 1 THEN NULL ELSE (correct / n - pe) / (1 - pe) END AS kappa,
       mae, rmse, rae_pct, rrse_pct FROM c"""

_COUNTS_SQL = _LATEST_SQL + """,
     d AS (SELECT model, score, count(*) FILTER (WHERE survived = 1) AS pos,
                  count(*) FILTER (WHERE survived = 0) AS neg FROM pr GROUP BY model, score),
     tc AS (SELECT model, score, pos, neg,
                   sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
                   sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
                   row_number() OVER (PARTITION BY model ORDER BY score DESC) AS k FROM d),
     tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N, count(*) AS n_scores FROM d GROUP BY model)
"""

THRESHOLD_COUNTS_SQL = _COUNTS_SQL + "SELECT model, score, pos, neg, tp::BIGINT AS tp, fp::BIGINT AS fp FROM tc"

ROC_CURVE_SQL = _COUNTS_SQL + """
SELECT model, k::INT AS point, score AS threshold, fp / N AS fpr, tp / P AS tpr
FROM tc JOIN tot USING (model) WHERE P > 0 AND N > 0
UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM tot WHERE P > 0 AND N > 0
UNION ALL SELECT model, (n_scores + 1)::INT, NULL, 1.0, 1.0 FROM tot WHERE P > 0 AND N > 0"""

ROC_AUC_SQL = _LATEST_SQL + """
SELECT model, count(*) FILTER (WHERE survived = 1) AS positives, count(*) FILTER (WHERE survived = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE survived = 1) = 0 OR count(*) FILTER (WHERE survived = 0) = 0 THEN NULL
            ELSE (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
                  FROM pr a JOIN pr b ON a.model = b.model AND a.survived = 1 AND b.survived = 0
                  WHERE a.model = m.model)
                 / (count(*) FILTER (WHERE survived = 1)::DOUBLE * count(*) FILTER (WHERE survived = 0)) END AS auc
FROM pr m GROUP BY model"""

F1_BY_THRESHOLD_SQL = _COUNTS_SQL + """
SELECT model, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall,
       CASE WHEN P = 0 THEN NULL ELSE 2 * tp / (tp + fp + P) END AS f1
FROM tc JOIN tot USING (model)"""

BEST_F1_THRESHOLD_SQL = _COUNTS_SQL + """,
     f AS (SELECT model, score, tp, fp, pos, neg, 2 * tp / (tp + fp + P) AS f1
           FROM tc JOIN tot USING (model) WHERE P > 0)
SELECT model, score AS best_threshold, f1 AS best_f1, (tp + fp)::BIGINT AS positives_inclusive,
       (tp + fp - pos - neg)::BIGINT AS positives_strict
FROM f QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score DESC) = 1"""

ROC_CURVE_BINNED_SQL = _COUNTS_SQL + """,
     c AS (SELECT model, k, score, fp / N AS fpr, tp / P AS tpr,
                  CASE WHEN n_scores <= 1000 THEN k ELSE floor((fp / N + tp / P) / 2 * 999) END AS stretch
           FROM tc JOIN tot USING (model) WHERE P > 0 AND N > 0),
     kept AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY model, stretch ORDER BY k DESC) = 1)
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY k))::INT AS point, score AS threshold, fpr, tpr FROM kept
UNION ALL SELECT DISTINCT model, 0, NULL, 0.0, 0.0 FROM kept
UNION ALL SELECT model, (count(*) + 1)::INT, NULL, 1.0, 1.0 FROM kept GROUP BY model"""

APPLY_THRESHOLD_SQL = """
SELECT model, passenger_id, score, CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT * FROM model_scores)
QUALIFY row_number() OVER (PARTITION BY model, passenger_id
                           ORDER BY scored_at DESC, score DESC NULLS LAST, predicted DESC NULLS LAST) = 1"""

ENSEMBLE_VOTE_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM model_scores)
           WHERE model IN ('forest', 'best_first_tree', 'bayes_tree', 'c45_tree', 'logistic_tree',
                           'functional_tree', 'reduced_error_tree')
           QUALIFY row_number() OVER (PARTITION BY model, passenger_id
                                      ORDER BY scored_at DESC, score DESC NULLS LAST, predicted DESC NULLS LAST) = 1)
SELECT passenger_id, count(predicted)::INT AS members, count(*) FILTER (WHERE predicted = 1)::INT AS votes,
       (count(*) FILTER (WHERE predicted = 1) >= 3)::INT AS label
FROM s GROUP BY passenger_id"""

ROC_AUC_BINNED_SQL = _COUNTS_SQL + """,
     g AS (SELECT model, P, N, n_scores, ceil(n_scores / 1000.0) AS g FROM tot WHERE P > 0 AND N > 0),
     pts AS (SELECT model, (k // g)::INT AS point, fp / N AS fpr, tp / P AS tpr FROM tc JOIN g USING (model)
             WHERE k % g = 0
             UNION ALL SELECT model, 0, 0.0, 0.0 FROM g
             UNION ALL SELECT model, (floor(n_scores / g) + 1)::INT, 1.0, 1.0 FROM g),
     seg AS (SELECT model, fpr, tpr, lag(fpr) OVER w AS f0, lag(tpr) OVER w AS t0
             FROM pts WINDOW w AS (PARTITION BY model ORDER BY point))
SELECT model, P AS positives, N AS negatives, sum(coalesce((fpr - f0) * (tpr + t0) / 2, 0)) AS auc
FROM seg JOIN g USING (model) GROUP BY model, P, N"""

SCORE_CALIBRATION_SQL = _LATEST_SQL + """
SELECT model, least(floor(score * 10), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(survived::DOUBLE) AS observed_rate
FROM pr GROUP BY ALL"""
