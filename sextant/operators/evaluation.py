"""Evaluation measures of scored predictions against true outcomes.

All measures are per group (by default per model) and come from sums and counts
in one hash aggregate, so Spark combines them map-side and the shuffle carries
one small row per group and input task, however skewed the groups are.

Conventions: `score` is the probability of class 1, `predicted` the reported 0/1
label and `survived` the true 0/1 label. Probability errors treat each pair as the
two-class distribution (1 - score, score) against one-hot truth, so the errors
averaged over both classes reduce to |score - survived| and (score - survived)^2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.operators.latest import latest_outcomes, latest_scores

LABEL_DOMAIN = ("0", "1")


def prediction_labels(model_scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pair each model's latest score row with the passenger's latest true outcome.

    Inner join on passenger_id: passengers without truth and truths without
    scores are left out. Adaptive execution picks broadcast or sort-merge from
    the measured sizes of both deduplicated sides.
    """
    scores = latest_scores(model_scores.select("model", "passenger_id", "score", "predicted", "scored_at"))
    truth = latest_outcomes(outcomes.select("passenger_id", "survived", "recorded_at"))
    return (scores.join(truth, "passenger_id", "inner")
            .select("model", "passenger_id", "score", "predicted", "survived"))


def scored_pairs(model_scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pairs that count for evaluation: a truth and a non-null score."""
    return prediction_labels(model_scores, outcomes).where(F.col("score").isNotNull())


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _cells(group: Sequence[str], pairs: DataFrame) -> DataFrame:
    y, p = F.col("survived"), F.col("predicted")
    return pairs.groupBy(*group).agg(
        F.count("*").alias("n"),
        _count((y == 0) & (p == 0)).alias("n00"),
        _count((y == 0) & (p == 1)).alias("n01"),
        _count((y == 1) & (p == 0)).alias("n10"),
        _count((y == 1) & (p == 1)).alias("n11"),
        _count(y == 1).alias("n_pos"),
        _count(y == 0).alias("n_neg"),
        _count(p == 1).alias("np1"),
        _count(p == 0).alias("np0"),
        F.sum(F.abs(F.col("score") - y)).alias("abs_err"),
        F.sum(F.pow(F.col("score") - y, 2)).alias("sq_err"),
    )


def _kappa_parts(n: Column) -> tuple[Column, Column, Column]:
    n = n.cast("double")  # products of counts outgrow a bigint
    correct = F.col("n00") + F.col("n11")
    po = correct / n
    # Chance agreement: product of the truth and prediction marginals per class, over all pairs.
    pe = (F.col("n_neg").cast("double") * F.col("np0") + F.col("n_pos").cast("double") * F.col("np1")) / (n * n)
    kappa = F.when(pe == 1.0, F.lit(None).cast("double")).otherwise((po - pe) / (1.0 - pe))
    return po, pe, kappa


def confusion_counts(pairs: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """The two-by-two table per group; all four cells present even when empty."""
    cells = _cells(group, pairs)
    stacked = F.expr("stack(4, 0, 0, n00, 0, 1, n01, 1, 0, n10, 1, 1, n11) as (actual, predicted, n)")
    return cells.select(*group, stacked).select(
        *group, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint"))


def score_accuracy(pairs: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    cells = _cells(group, pairs)
    correct = F.col("n00") + F.col("n11")
    return cells.select(*group, "n", correct.alias("correct"), (F.col("n") - correct).alias("incorrect"),
                        (correct / F.col("n")).alias("accuracy"))


def cohen_kappa(pairs: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    cells = _cells(group, pairs)
    po, pe, kappa = _kappa_parts(F.col("n"))
    return cells.select(*group, "n", po.alias("po"), pe.alias("pe"), kappa.alias("kappa"))


def probability_errors(pairs: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    cells = _cells(group, pairs)
    return cells.select(*group, "n", (F.col("abs_err") / F.col("n")).alias("mae"),
                        F.sqrt(F.col("sq_err") / F.col("n")).alias("rmse"))


def class_priors(labelled: DataFrame, label: str = "survived",
                 domain: Sequence[str] = LABEL_DOMAIN) -> DataFrame:
    """Add-one smoothed class distribution, one row per declared class.

    Every class of the declared domain gets a row even with no examples, which
    is why this is one aggregate over the domain rather than a group-by.
    """
    counts = labelled.agg(*[_count(F.col(label) == v).alias(f"n{i}") for i, v in enumerate(domain)])
    total = sum((F.col(f"n{i}") for i in range(len(domain))), F.lit(0))
    k = len(domain)
    rows = F.array(*[F.struct(F.lit(v).alias("class"), F.col(f"n{i}").alias("n"),
                              ((F.col(f"n{i}") + 1) / (total + k)).alias("prior"))
                     for i, v in enumerate(domain)])
    return counts.select(F.inline(rows))


def positive_prior(priors: DataFrame, positive: str = "1") -> Column:
    """Prior of the positive class as a scalar subquery, evaluated once by Spark."""
    return priors.where(F.col("class") == positive).select("prior").scalar()


def _relative(q: Column) -> tuple[Column, Column]:
    # Errors of always predicting the prior q, from the class counts alone.
    base_abs = F.col("n_pos") * (1.0 - q) + F.col("n_neg") * q
    base_sq = F.col("n_pos") * F.pow(1.0 - q, 2) + F.col("n_neg") * F.pow(q, 2)
    rae = F.when(base_abs == 0, F.lit(None).cast("double")).otherwise(100.0 * F.col("abs_err") / base_abs)
    rrse = F.when(base_sq == 0, F.lit(None).cast("double")).otherwise(100.0 * F.sqrt(F.col("sq_err") / base_sq))
    return rae, rrse


def _with_prior(cells: DataFrame, priors: DataFrame) -> DataFrame:
    # The prior is projected once so the subquery runs once, not once per use.
    return cells.select("*", positive_prior(priors).alias("_q"))


def relative_errors(pairs: DataFrame, priors: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    cells = _with_prior(_cells(group, pairs), priors)
    rae, rrse = _relative(F.col("_q"))
    return cells.select(*group, "n", rae.alias("rae_pct"), rrse.alias("rrse_pct"))


def evaluation_summary(pairs: DataFrame, priors: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """The eight reported measures per group, from a single aggregate."""
    cells = _with_prior(_cells(group, pairs), priors)
    n = F.col("n")
    correct = F.col("n00") + F.col("n11")
    _, _, kappa = _kappa_parts(n)
    rae, rrse = _relative(F.col("_q"))
    return cells.select(
        *group, "n", correct.alias("correct"), (n - correct).alias("incorrect"),
        (100.0 * correct / n).alias("accuracy_pct"), kappa.alias("kappa"),
        (F.col("abs_err") / n).alias("mae"), F.sqrt(F.col("sq_err") / n).alias("rmse"),
        rae.alias("rae_pct"), rrse.alias("rrse_pct"))


def apply_threshold(scores: DataFrame, threshold: float = 0.5, inclusive: bool = False,
                    score: str = "score", out: str = "label") -> DataFrame:
    """0/1 label from a score: strict `>` by default, `>=` when inclusive; null stays null."""
    s = F.col(score)
    hit = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return scores.withColumn(out, F.when(s.isNull(), F.lit(None)).otherwise(hit.cast("int")).cast("int"))


def calibration(pairs: DataFrame, group: Sequence[str] = ("model",), bins: int = 10) -> DataFrame:
    """Reliability table: per group and equal-width score bin, pairs, mean score and observed positive rate.

    Bin b holds scores in [b / bins, (b + 1) / bins); a score of 1 falls in the last bin.
    """
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (pairs.groupBy(*group, b.alias("bin"))
            .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("survived").cast("double")).alias("observed_rate")))
