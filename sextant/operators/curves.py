"""Threshold curves: running positive/negative counts, ROC, AUC and F1.

The exact curve needs, per group and distinct score, the number of positives
and negatives at or above that score: a running sum in descending score order.
A plain window partitioned by model would put all of a model's distinct scores
in one task. Instead `running_totals` works in two levels:

1. the rows are range-partitioned by group and score, and each range partition
   is a bucket;
2. a window partitioned by (group, bucket) gives running sums inside a bucket;
3. bucket totals (groups x buckets rows) get their own running sum, the
   offset each bucket starts from, which is joined back.

The result is exact wherever the ranges are cut: that only decides how evenly
the work is spread. The number of buckets grows with the rows, so a window task
holds about a million rows however large the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.session import materialize

MIN_BUCKETS, ROWS_PER_BUCKET = 16, 1_000_000


def bucket_count(rows: int) -> int:
    """Range partitions that hold about ROWS_PER_BUCKET rows each."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def running_totals(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
                   n_buckets: int | None = None, prefix: str = "cum_", descending: bool = True,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add `prefix + v` = sum of `v` over rows of the same group up to this row in `order`.

    With `descending` (the default) rows are taken from the highest `order`
    down. Without `tiebreak`, `df` must hold one row per (group, order) value;
    otherwise (order, *tiebreak) must be unique per group. By default the
    bucket count follows the number of rows.
    """
    group = list(group)
    df = materialize(df)
    direction = F.desc if descending else F.asc
    # Written before use: a lost executor must not cut the ranges anew.
    x = materialize(df.repartitionByRange(n_buckets or bucket_count(df.count()), *group, direction(order), *tiebreak)
                    .withColumn("_bucket", F.spark_partition_id()))
    within = (Window.partitionBy(*group, "_bucket").orderBy(direction(order), *[F.asc(t) for t in tiebreak])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.select("*", *[F.sum(v).over(within).alias(f"_in_{v}") for v in values])
    totals = x.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    out = x.join(offsets, group + ["_bucket"])
    return out.select(*df.columns, *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).cast("bigint").alias(prefix + v)
                                     for v in values])


def threshold_counts(pairs: DataFrame, group: Sequence[str] = ("model",), score: str = "score",
                     label: str = "survived", n_buckets: int | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg at the score; tp, fp at or above it; k its rank.

    k is 1 for the highest score of the group.
    """
    group = list(group)
    y = F.col(label)
    dist = (pairs.where(F.col(score).isNotNull())
            .groupBy(*group, F.col(score).alias("score"))
            .agg(F.count_if(y == 1).cast("bigint").alias("pos"),
                 F.count_if(y == 0).cast("bigint").alias("neg"),
                 F.lit(1).cast("bigint").alias("one")))
    run = running_totals(dist, group, "score", ["pos", "neg", "one"], n_buckets)
    return materialize(run.select(*group, "score", "pos", "neg", F.col("cum_pos").alias("tp"),
                                  F.col("cum_neg").alias("fp"), F.col("cum_one").alias("k")))


def group_totals(counts: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Per group: positives n_pos, negatives n_neg and number of distinct scores n_scores."""
    return counts.groupBy(*group).agg(F.sum("pos").cast("bigint").alias("n_pos"),
                                      F.sum("neg").cast("bigint").alias("n_neg"),
                                      F.count("*").cast("bigint").alias("n_scores"))


def _with_totals(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    return counts.join(group_totals(counts, group), list(group))


def roc_curve(counts: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Exact ROC: (0,0), one point per distinct score in descending order, then (1,1).

    Groups with no positives or no negatives give no rows.
    """
    group = list(group)
    c = _with_totals(counts, group).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    middle = c.select(*group, F.col("k").cast("int").alias("point"), F.col("score").alias("threshold"),
                      (F.col("fp") / F.col("n_neg")).alias("fpr"), (F.col("tp") / F.col("n_pos")).alias("tpr"))
    ends = (group_totals(counts, group).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
            .select(*group, F.inline(F.array(
                F.struct(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                         F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")),
                F.struct((F.col("n_scores") + 1).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
                         F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))))))
    return middle.unionByName(ends)


def roc_auc(counts: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Area under the exact ROC; a tie between a positive and a negative counts one half."""
    group = list(group)
    agg = counts.groupBy(*group).agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") * 0.5)).alias("_wins"))
    p, n = F.col("positives"), F.col("negatives")
    auc = F.when((p == 0) | (n == 0), F.lit(None).cast("double")).otherwise(
        F.col("_wins") / (p.cast("double") * n.cast("double")))
    return agg.select(*group, "positives", "negatives", auc.alias("auc"))


def f1_by_threshold(counts: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Precision, recall and F1 when scores at or above each threshold are called positive."""
    group = list(group)
    c = _with_totals(counts, group)
    tp, fp, p = F.col("tp"), F.col("fp"), F.col("n_pos")
    recall = F.when(p == 0, F.lit(None).cast("double")).otherwise(tp / p)
    f1 = F.when(p == 0, F.lit(None).cast("double")).otherwise(2.0 * tp / (tp + fp + p))
    return c.select(*group, F.col("score").alias("threshold"), "tp", "fp",
                    (tp / (tp + fp)).alias("precision"), recall.alias("recall"), f1.alias("f1"))


def best_f1_threshold(counts: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Per group the threshold with the highest F1; equal F1 goes to the higher threshold.

    positives_inclusive counts scores >= the threshold, positives_strict scores > it,
    which is what a strict cut-off at the same value predicts.
    """
    group = list(group)
    c = _with_totals(counts, group).where(F.col("n_pos") > 0)
    f1 = 2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("n_pos"))
    best = c.groupBy(*group).agg(
        F.max(F.struct(f1.alias("f1"), F.col("score").alias("threshold"), "tp", "fp", "pos", "neg")).alias("b"))
    incl = F.col("b.tp") + F.col("b.fp")
    return best.select(*group, F.col("b.threshold").alias("best_threshold"), F.col("b.f1").alias("best_f1"),
                       incl.cast("bigint").alias("positives_inclusive"),
                       (incl - F.col("b.pos") - F.col("b.neg")).cast("bigint").alias("positives_strict"))


def roc_curve_binned(counts: DataFrame, group: Sequence[str] = ("model",), max_points: int = 1000) -> DataFrame:
    """A thinned ROC of at most `max_points` inner points, each a point of the exact curve.

    Up to max_points distinct scores all are kept. Of more, the curve is cut into
    stretches of equal progress, the mean of fpr and tpr, and the last point of
    each is kept. So no two neighbours leave out more than a stretch of the
    rows, however unevenly these are spread over the scores.
    """
    group = list(group)
    c = _with_totals(counts, group).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    c = c.withColumns({"fpr": F.col("fp") / F.col("n_neg"), "tpr": F.col("tp") / F.col("n_pos")})
    stretch = F.when(F.col("n_scores") <= max_points, F.col("k")).otherwise(
        F.floor((F.col("fpr") + F.col("tpr")) / 2 * (max_points - 1)))
    kept = c.groupBy(*group, stretch.alias("_stretch")).agg(F.max_by(F.struct("score", "fpr", "tpr"), "k").alias("p"))
    order = Window.partitionBy(*group).orderBy("_stretch")
    middle = kept.select(*group, F.row_number().over(order).alias("point"), F.col("p.score").alias("threshold"), "p.fpr", "p.tpr")
    last = kept.groupBy(*group).agg((F.count("*") + 1).cast("int").alias("last"))
    ends = last.select(*group, F.inline(F.array(
        F.struct(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                 F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")),
        F.struct(F.col("last").alias("point"), F.lit(None).cast("double").alias("threshold"),
                 F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")))))
    return middle.unionByName(ends)


def trapezoid_auc(curve: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Trapezoid area under a curve of (point, fpr, tpr).

    Only for bounded curves such as `roc_curve_binned`: the window holds one
    group's points in one task.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy("point")
    seg = curve.select(*group, "fpr", "tpr", F.lag("fpr").over(w).alias("f0"), F.lag("tpr").over(w).alias("t0"))
    return seg.groupBy(*group).agg(
        F.sum(F.coalesce((F.col("fpr") - F.col("f0")) * (F.col("tpr") + F.col("t0")) / 2.0, F.lit(0.0))).alias("auc"))
