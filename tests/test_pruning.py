"""Cutting trees back: against enumeration on small trees, and on trees that MLlib grows from made-up rows."""

from __future__ import annotations

import random
from itertools import chain

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sextant.operators import pruning, tabular
from sextant.plans import models


def any_tree(rng: random.Random, start: int, end: int) -> list:
    if end - start == 1:
        return []
    middle = rng.randrange(start + 1, end)
    return [(start, middle, end), *any_tree(rng, start, middle), *any_tree(rng, middle, end)]


def all_cuts(splits: list, start: int, end: int) -> list[list]:
    """Every way to cut the tree below a node back, as the splits that stay."""
    middle = next((m for a, m, b in splits if (a, b) == (start, end)), None)
    if middle is None:
        return [[]]
    return [[]] + [[(start, middle, end), *x, *y] for x in all_cuts(splits, start, middle) for y in all_cuts(splits, middle, end)]


def leaves(cut: list, n: int) -> list[tuple[int, int]]:
    edges = sorted({0, n, *(m for _, m, _ in cut)})
    return list(zip(edges, edges[1:]))


@pytest.mark.parametrize("seed", range(8))
def test_pruned_tree_is_the_smallest_of_the_best_cuts(seed):
    rng = random.Random(seed)
    n = rng.randint(1, 8)
    splits = any_tree(rng, 0, n)
    counts, judged = (np.array([[rng.randint(0, 9), rng.randint(0, 9)] for _ in range(n)]) for _ in range(2))
    errors = lambda cut: sum(pruning.node_errors(counts, judged, *leaf) for leaf in leaves(cut, n))
    best = min((errors(cut), len(cut)) for cut in all_cuts(splits, 0, n))
    kept = pruning.reduced_error_splits(splits, counts, judged)
    assert (errors(kept), len(kept)) == best and set(kept) <= set(splits)
    order = pruning.best_first(splits, counts)
    assert sorted(order) == sorted(splits)
    assert pruning.errors_by_size(order, counts, judged).tolist() == [errors(order[:s]) for s in range(len(order) + 1)]


def greedy_errors(rows: list[tuple]) -> list[int]:
    """Training errors of a tree grown best split first, by trying every threshold at every step."""
    impurity = lambda part: 2 * sum(r[-1] for r in part) * sum(1 - r[-1] for r in part) / max(len(part), 1)
    wrong = lambda part: min(sum(r[-1] for r in part), sum(1 - r[-1] for r in part))

    def best(part):
        cuts = ([[r for r in part if r[c] <= t], [r for r in part if r[c] > t]] for c in range(2) for t in {r[c] for r in part})
        return max(((impurity(part) - impurity(a) - impurity(b), a, b) for a, b in cuts if a and b), key=lambda x: x[0], default=(0, [], []))

    parts, out = [rows], [wrong(rows)]
    while True:
        gain, a, b, place = max((*best(part), i) for i, part in enumerate(parts))
        if gain <= 1e-9:
            return out
        parts[place:place + 1] = [a, b]
        out.append(sum(map(wrong, parts)))


def test_cut_tree_matches_best_first_growth(spark):
    rng = random.Random(5)
    rows = [(float(x), float(y), int(rng.random() < (0.9 if x > 6 else 0.15 if y > 3 else 0.6))) for x, y in
            ((rng.randrange(12), rng.randrange(7)) for _ in range(900))]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(spark.createDataFrame(rows, "x double, y double, label int"))
    sized = pruning.compare_sizes(df, folds=4, depth=5)
    assert sized.train_errors[:3].tolist() == greedy_errors(rows)[:3]
    assert (np.diff(sized.train_errors) <= 0).all() and sized.cv_errors[0] == sized.train_errors[0] and sized.chosen > 0
    for size in (0, 2, len(sized.order)):
        model = pruning.CutTree.of(sized.tree, "best_first_tree", sized.order[:size], sized.counts)
        p = F.get(vector_to_array("prob_best_first_tree"), 1)
        scored = model.transform(df).select((p > 0.5).cast("int").alias("y"), "label", p.alias("p"))
        assert scored.filter("y != label").count() == sized.train_errors[size] and scored.select("p").distinct().count() <= size + 1


def test_sizes_of_the_survival_tree(spark, sf_dir):
    rows = models.tree_size_selection(spark, sf_dir).orderBy("splits").collect()
    labels = dict(models.training_table(spark, sf_dir).groupBy("label").count().collect())
    assert [r.splits for r in rows] == list(range(len(rows))) and {r.n_rows for r in rows} == {sum(labels.values())}
    assert rows[0].train_errors == min(labels.values()) and all(a.train_errors >= b.train_errors for a, b in zip(rows, rows[1:]))
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].splits > 0 and (chosen[0].cv_errors, chosen[0].splits) == min((r.cv_errors, r.splits) for r in rows)


@pytest.mark.parametrize("job", [models.gini_tree_fit, models.holdout_tree_fit])
def test_single_tree_jobs_score_every_row(spark, sf_dir, job):
    got = job(spark, sf_dir).collect()
    ids = [r[0] for r in spark.read.parquet(f"{sf_dir}/boarding_list.parquet").select("passenger_id").collect()]
    assert sorted(r.passenger_id for r in got) == sorted(ids)
    assert all(0 <= r.probability <= 1 and r.predicted == (r.probability > 0.5) for r in got)
    truth = dict(chain.from_iterable([[(r.passenger_id, r.survived)] for r in spark.read.parquet(f"{sf_dir}/outcomes.parquet").collect()]))
    right = [r.predicted == truth[r.passenger_id] for r in got if r.passenger_id in truth]
    share = np.mean(list(truth.values()))
    assert np.mean(right) > max(share, 1 - share)


def test_many_rows_are_counted_before_trees_grow(spark, scratch, monkeypatch):
    # Passengers made up for the test: fares differ in every row, and those above 50 or without an age survive.
    rows = spark.range(6000).select(
        F.lit(3.0).alias("pclass"), F.lit("male").alias("sex"), F.lit("S").alias("embarked"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 3 + 20.0).alias("age"), F.lit(0.0).alias("sibsp"), F.lit(0.0).alias("parch"),
        (F.col("id") * 37 % 6000 / 60.0).alias("fare"))
    train = rows.withColumn("label", (F.col("age").isNull() | (F.col("fare") > 50)).cast("double"))
    prepared = tabular.fit_features(train).transform(train)
    grown_on = []
    grow = pruning.grow
    monkeypatch.setattr(pruning, "grow", lambda rows, *a, **b: grown_on.append(rows.count()) or grow(rows, *a, **b))
    monkeypatch.setattr(pruning, "MANY_ROWS", 500)
    sized = pruning.compare_sizes(prepared, folds=4, depth=5)
    assert len(grown_on) == 5 and max(grown_on) < 500
    assert sized.counts.sum() == 6000 and sized.cv_errors[0] == sized.train_errors[0] == train.where("label = 0").count()

    model = pruning.fit_best_first_tree(prepared, folds=4, depth=5)
    p = F.get(vector_to_array("prob_best_first_tree"), 1)
    scored = model.transform(prepared)
    assert not [c for c in scored.columns if c.startswith("_cut_")]
    assert scored.where((p > 0.5).cast("int") != F.col("label")).count() == sized.train_errors[sized.chosen] < 0.03 * 6000
    model.save(scratch, spark)
    again = pruning.CutTree.load(scratch, "best_first_tree", spark).transform(prepared)
    assert scored.select("fare", p.alias("p")).exceptAll(again.select("fare", p.alias("p"))).isEmpty()
