"""Digit jobs: mini-batch laws, IDX validation, network maths and a short training run."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from sextant.operators import digits as dg
from sextant.plans import digits
from sextant.sources.idx import read_idx, write_idx


def test_minibatch_laws(spark, sf_dir):
    mb = digits.digit_minibatches(spark, sf_dir)
    rows = mb.collect()
    slots = {(r["shard"], r["batch"], r["position"]) for r in rows}
    assert len(slots) == len(rows) == mb.select("digit_id").distinct().count()
    for shard in {r["shard"] for r in rows}:
        sizes = {}
        for r in rows:
            if r["shard"] == shard:
                sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(sizes[b] == 50 for b in range(len(sizes) - 1))
    shuffled = digits.minibatches(digits.valid_records(spark, sf_dir).where(F.col("split") == "train")
                                  .repartition(5).orderBy(F.rand(3)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))


def _idx_pair(folder: str, stem: str, n: int, labels: int, magic: int = 2051):
    with open(os.path.join(folder, stem + ".images.idx"), "wb") as f:
        f.write(struct.pack(">iiii", magic, n, 2, 2) + bytes(range(4 * n)))
    with open(os.path.join(folder, stem + ".labels.idx"), "wb") as f:
        f.write(struct.pack(">ii", 2049, labels) + bytes([1] * labels))


def test_idx_reader_splits_ranges_and_checks_headers(spark, scratch):
    _idx_pair(scratch, "a", 5, 5)
    rows = read_idx(spark, scratch, records_per_partition=2).orderBy("record").collect()
    assert [r["record"] for r in rows] == [0, 1, 2, 3, 4]
    assert rows[4]["pixels"] == [16, 17, 18, 19] and rows[0]["label"] == 1
    _idx_pair(scratch, "b", 3, 2)
    with pytest.raises(Exception):
        read_idx(spark, scratch).collect()


def test_idx_reader_rejects_wrong_magic(spark, scratch):
    _idx_pair(scratch, "c", 2, 2, magic=1234)
    with pytest.raises(Exception):
        read_idx(spark, scratch).collect()


def test_idx_writer_allows_tasks_without_files(spark, scratch):
    rows = [(i, i % 10, 1, 2, bytearray([i, 255]), "only.idx") for i in range(50)]
    records = spark.createDataFrame(rows, "digit_id long, label int, n_rows int, n_cols int, pixels binary, source_file string")
    write_idx(records, scratch)
    back = read_idx(spark, scratch).orderBy("record").collect()
    assert [(r["record"], r["label"], r["pixels"]) for r in back] == [(i, i % 10, [i, 255]) for i in range(50)]


def test_fixed_network_probabilities(spark, sf_dir):
    rows = digits.digit_dense_forward(spark, sf_dir).limit(50).collect()
    for r in rows:
        assert abs(sum(r["probs"]) - 1) < 1e-9 and r["top_prob"] == max(r["probs"])


def test_gradient_step_matches_finite_difference():
    rng = np.random.default_rng(0)
    net = dg.DenseNet.from_flat(rng.normal(0, 0.1, dg.DenseNet.initial(0).flat().shape))
    x = rng.random((4, 784))
    y = np.array([1, 3, 3, 9])

    def loss(n):
        p = dg.softmax(n.logits(x))
        return -np.mean(np.log(p[np.arange(4), y]))

    probe = dg.DenseNet([w.copy() for w in net.weights], [b.copy() for b in net.biases])
    vel = [np.zeros_like(a) for pair in zip(net.weights, net.biases) for a in pair]
    dg._sgd_step(probe, vel, x, y, lr=1.0, momentum=0.0, decay=0.0)
    grad_b3 = -(probe.biases[2] - net.biases[2])
    eps = 1e-6
    for k in range(10):
        up = dg.DenseNet([w.copy() for w in net.weights], [b.copy() for b in net.biases])
        up.biases[2][k] += eps
        down = dg.DenseNet([w.copy() for w in net.weights], [b.copy() for b in net.biases])
        down.biases[2][k] -= eps
        assert abs((loss(up) - loss(down)) / (2 * eps) - grad_b3[k]) < 1e-6


def test_short_training_learns(spark, sf_dir, scratch):
    hist = digits.train_network(spark, sf_dir, scratch, epochs=3).orderBy("epoch").collect()
    assert len({(r["train_rows"], r["validation_rows"]) for r in hist}) == 1
    assert hist[-1]["accuracy"] > 0.3
    acc = digits.digit_accuracy(spark, sf_dir, model_dir=scratch).first()
    assert acc["n"] == hist[-1]["validation_rows"] and acc["correct"] == hist[-1]["correct"]


def test_five_thousand_records_teach_most_digits(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.1/digits.parquet")
    # More records than the table has: copies that differ in their number.
    more = records.withColumn("copy", F.explode(F.sequence(F.lit(0), F.when(F.col("split") == "train", 1).otherwise(0))))
    more.withColumn("digit_id", F.col("digit_id") * 2 + F.col("copy")).drop("copy").write.parquet(f"{scratch}/digits.parquet")
    last = digits.digit_mlp_train(spark, scratch, f"{scratch}/network").orderBy(F.desc("epoch")).first()
    assert last["train_rows"] >= 5000 and last["accuracy"] >= 0.8
    saved = dg.network_from_table(spark.read.parquet(f"{scratch}/network/weights"))
    assert any((w != w.astype(np.float32)).any() for w in saved.weights)  # the weights that were measured, not rounded ones


def test_concat_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "train", 3, "f1"), (1, "train", 3, "f1")], "digit_id long, split string, label int, "
                                                                                "source_file string")
    b = spark.createDataFrame([(1, "train", 3, "f1")], a.schema)
    assert digits.concat_batches([a, b]).count() == 3
