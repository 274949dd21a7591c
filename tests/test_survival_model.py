"""The tuned logistic model and the single-tree jobs, by the laws that their results keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sextant.operators import rules
from sextant.plans import models, notebook


def test_logistic_summary_matches_its_saved_model(spark, sf_dir, scratch):
    found = notebook.survival_logistic_tuning(spark, sf_dir, scratch).first()
    model = LogisticRegressionModel.load(f"{scratch}/logistic")
    rows = notebook.encoded_passengers(spark, sf_dir)[1].where("survived is not null")
    scored = model.transform(rows).select(F.get(vector_to_array("probability"), 1), F.col("survived").cast("int"), "prediction").collect()
    score, truth, predicted = (np.array(c, float) for c in zip(*scored))
    above = (score[truth == 1][:, None] > score[truth == 0]).mean() + (score[truth == 1][:, None] == score[truth == 0]).mean() / 2
    f1 = {t: 2 * truth[score >= t].sum() / ((score >= t).sum() + truth.sum()) for t in set(score)}
    assert found.n_rows == len(scored) and abs(found.auc - above) < 1e-9
    assert abs(found.best_f1 - max(f1.values())) < 1e-9 and abs(f1[found.best_threshold] - found.best_f1) < 1e-9
    assert found.positives_strict == (score > found.best_threshold).sum() == predicted.sum()

    slots = notebook.model_coefficients(spark, sf_dir).orderBy("position").collect()
    assert [s.coefficient for s in slots[:-1]] == pytest.approx(model.coefficients.toArray().tolist(), abs=1e-9)
    assert slots[-1].slot == "intercept" and slots[0].slot == "sex_index" and len(slots) == found.n_features + 1
    assert sum(s.coefficient != 0 for s in slots[:-1]) == found.n_nonzero


@pytest.mark.parametrize("job", [models.bayes_tree_fit, models.entropy_tree_fit, models.logistic_tree_fit, models.functional_tree_fit])
def test_tree_jobs_beat_the_majority(spark, sf_dir, job):
    got = {r.passenger_id: r for r in job(spark, sf_dir).collect()}
    assert len(got) == spark.read.parquet(f"{sf_dir}/boarding_list.parquet").count()
    assert all(0 <= r.probability <= 1 and r.predicted == (r.probability > 0.5) for r in got.values())
    truth = {r.passenger_id: r.survived for r in spark.read.parquet(f"{sf_dir}/outcomes.parquet").collect()}
    share = np.mean(list(truth.values()))
    assert np.mean([got[i].predicted == y for i, y in truth.items()]) > max(share, 1 - share)


def test_penalty_search_saves_its_choice(spark, sf_dir, scratch):
    found = {r.regularisation: r for r in notebook.survival_penalty_search(spark, sf_dir, f"{scratch}/penalty").collect()}
    default = notebook.survival_logistic_tuning(spark, sf_dir, f"{scratch}/default").first()
    assert set(found) == set(notebook.PENALTIES)
    assert found[notebook.REG_PARAM].n_nonzero == default.n_nonzero and found[0.0].n_rows == default.n_rows
    chosen, = (r for r in found.values() if r.chosen)
    assert chosen.mean_auc == max(r.mean_auc for r in found.values()) > 0.5
    model = LogisticRegressionModel.load(f"{scratch}/penalty/logistic")
    assert (model.coefficients.toArray() != 0).sum() == chosen.n_nonzero


def test_survival_rules_describe_a_pruned_tree(spark, sf_dir):
    nodes = {r.node: r for r in models.survival_rules(spark, sf_dir).collect()}
    leaves_below = lambda n: [n] if n.leaf else [leaf for child in nodes.values() if child.parent == n.node for leaf in leaves_below(child)]
    assert nodes[0].parent is None and nodes[0].condition is None and len(nodes) > 1
    assert nodes[0].train_rows + nodes[0].holdout_rows == models.training_table(spark, sf_dir).count()
    for n in nodes.values():
        children = [c for c in nodes.values() if c.parent == n.node]
        assert len(children) == (0 if n.leaf else 2)
        if children:
            assert n.train_rows == sum(c.train_rows for c in children) and n.holdout_rows == sum(c.holdout_rows for c in children)
            assert n.holdout_errors > sum(leaf.holdout_errors for leaf in leaves_below(n))


def test_conditions_are_readable():
    ports = {"port_index": ["S", "C", "Q"]}
    assert rules.readable("If (feature 6 in {0.0,3.0})", ports) == "embarked is S or missing"
    assert rules.readable("Else (feature 6 not in {0.0,3.0})", ports) == "embarked is C or Q"
    assert rules.readable("If (feature 2 <= 9.5)", ports) == "age <= 9.5 or missing"
    assert rules.readable("If (feature 2 <= -0.4)", ports) == "age is missing"
    assert rules.readable("Else (feature 2 > -0.4)", ports) == "age is known"
