"""Two-level running sums against a brute-force count, with ties, one-class groups and skew."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sextant.operators import curves


def _pairs(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        model = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "only_pos"])
        score = rnd.choice([0.1, 0.25, 0.5, 0.5, 0.75]) if rnd.random() < 0.3 else round(rnd.random(), 3)
        y = 1 if model == "only_pos" else rnd.randint(0, 1)
        rows.append((model, score, y))
    return rows


def test_threshold_counts_match_brute_force(spark):
    rows = _pairs(7, 600)
    df = spark.createDataFrame(rows, "model string, score double, survived int")
    got = {(r["model"], r["score"]): (r["tp"], r["fp"], r["k"])
           for r in curves.threshold_counts(df, n_buckets=8).collect()}
    for model in {m for m, _, _ in rows}:
        scores = sorted({s for m, s, _ in rows if m == model}, reverse=True)
        for k, s in enumerate(scores, start=1):
            tp = sum(1 for m, x, y in rows if m == model and x >= s and y == 1)
            fp = sum(1 for m, x, y in rows if m == model and x >= s and y == 0)
            assert got[(model, s)] == (tp, fp, k)


def test_auc_is_pairwise_share_and_rank_invariant(spark):
    rows = _pairs(11, 300)
    df = spark.createDataFrame(rows, "model string, score double, survived int")
    auc = {r["model"]: r["auc"] for r in curves.roc_auc(curves.threshold_counts(df)).collect()}
    for model in ("hot", "a", "b"):
        pos = [s for m, s, y in rows if m == model and y == 1]
        neg = [s for m, s, y in rows if m == model and y == 0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert abs(auc[model] - wins / (len(pos) * len(neg))) < 1e-12
    assert auc["only_pos"] is None
    squashed = df.withColumn("score", F.pow(F.col("score"), 3) + 5)
    auc2 = {r["model"]: r["auc"] for r in curves.roc_auc(curves.threshold_counts(squashed)).collect()}
    assert all(abs(auc[m] - auc2[m]) < 1e-12 for m in ("hot", "a", "b"))


def test_roc_curve_ends_and_monotone(spark):
    rows = _pairs(3, 200)
    df = spark.createDataFrame(rows, "model string, score double, survived int")
    curve = curves.roc_curve(curves.threshold_counts(df)).orderBy("model", "point").collect()
    assert not [r for r in curve if r["model"] == "only_pos"]
    for model in ("hot", "a", "b"):
        pts = [r for r in curve if r["model"] == model]
        assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
        assert all(b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"] for a, b in zip(pts, pts[1:]))


def test_binned_curve_is_thinned_exact_curve(spark):
    rnd = random.Random(5)
    rows = [("m", rnd.random(), rnd.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "model string, score double, survived int")
    counts = curves.threshold_counts(df)
    exact = {r["threshold"]: (r["fpr"], r["tpr"]) for r in curves.roc_curve(counts).collect() if r["threshold"]}
    binned = curves.roc_curve_binned(counts, max_points=100).collect()
    inner = [r for r in binned if r["threshold"] is not None]
    assert len(inner) <= 100
    assert all(exact[r["threshold"]] == (r["fpr"], r["tpr"]) for r in inner)
    area = curves.trapezoid_auc(curves.roc_curve_binned(counts, max_points=100)).first()["auc"]
    assert abs(area - curves.roc_auc(counts).first()["auc"]) < 0.01


def test_best_threshold_prefers_higher_on_ties(spark):
    # With 2 positives, thresholds 0.9 (tp 1, fp 0) and 0.6 (tp 2, fp 2) both give F1 = 2/3.
    rows = [("m", 0.9, 1), ("m", 0.8, 0), ("m", 0.7, 0), ("m", 0.6, 1)]
    df = spark.createDataFrame(rows, "model string, score double, survived int")
    f1 = {r["threshold"]: r["f1"] for r in curves.f1_by_threshold(curves.threshold_counts(df)).collect()}
    assert abs(f1[0.9] - f1[0.6]) < 1e-15
    best = curves.best_f1_threshold(curves.threshold_counts(df)).first()
    assert best["best_threshold"] == 0.9
    assert (best["positives_inclusive"], best["positives_strict"]) == (1, 0)


def test_bucket_count_grows_with_the_rows():
    assert curves.bucket_count(10) == curves.MIN_BUCKETS
    assert curves.bucket_count(50_000_000) == 50
    assert curves.bucket_count(10**11) == 100_000
