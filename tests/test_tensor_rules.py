"""Tensor expressions on built tensors: worked examples, round trips and the random-fill laws."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sextant.functions import tensor as T

SCHEMA = "tensor_id long, dtype string, shape array<int>, data array<double>, pair_key long"


def test_worked_example(spark):
    df = spark.createDataFrame([(1, "float32", [1, 2], [2.0, 3.0], None)], SCHEMA)
    shape_t, data_t = T.transpose2d()
    r = df.select(shape_t.alias("s"), data_t.alias("d"), T.l2_norm().alias("n"), T.as_int32().alias("i")).first()
    assert r["s"] == [2, 1] and r["d"] == [2.0, 3.0] and abs(r["n"] - 3.605551) < 1e-6 and r["i"] == [2, 3]


def test_transpose_and_permute_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i, shape in enumerate([(2, 3), (4, 1), (3, 5), (2, 3, 4), (1, 1, 3), (5, 2, 1)]):
        rows.append((i, "float64", list(shape), [float(x) for x in rng.normal(size=int(np.prod(shape)))], None))
    df = spark.createDataFrame(rows, SCHEMA)
    t_shape, t_data = T.transpose2d()
    p_shape, p_data = T.permute_hwc_to_chw()
    out = df.select("tensor_id", "shape", "data", t_shape.alias("ts"), t_data.alias("td"), p_shape.alias("ps"),
                    p_data.alias("pd")).collect()
    for r in out:
        a = np.array(r["data"]).reshape(r["shape"])
        if a.ndim == 2:
            assert r["ts"] == list(a.T.shape) and np.array_equal(np.array(r["td"]), a.T.ravel())
        else:
            b = a.transpose(2, 0, 1)
            assert r["ps"] == list(b.shape) and np.array_equal(np.array(r["pd"]), b.ravel())


def test_cast_truncates_and_refuses_nan(spark):
    rows = [(1, "float64", [3], [-2.7, 2.7, 1e10], None), (2, "float64", [2], [float("nan"), 1.0], None),
            (3, "float64", [2], [-2.7, 3.9], None)]
    out = {r["tensor_id"]: r for r in spark.createDataFrame(rows, SCHEMA).select(
        "tensor_id", T.as_int32().alias("i"), T.has_nan().alias("nan")).collect()}
    assert out[1]["i"] is None and out[2]["i"] is None and out[2]["nan"] and out[3]["i"] == [-2, 3]


def test_flatten_coordinates(spark):
    df = spark.createDataFrame([(1, "float64", [2, 3], [float(x) for x in range(6)], None)], SCHEMA)
    rows = T.flatten(df).orderBy("position").collect()
    assert [r["coords"] for r in rows] == [[0, 0], [0, 1], [0, 2], [1, 0], [1, 1], [1, 2]]


def test_add_pairs_refuses_mismatch(spark):
    rows = [(1, "float64", [2], [1.0, 2.0], 7), (2, "float64", [2], [3.0, float("nan")], 7),
            (3, "float64", [2], [1.0, 2.0], 8), (4, "float64", [1, 2], [1.0, 2.0], 8),
            (5, "float64", [1], [1.0], 9)]
    out = {r["pair_key"]: r for r in T.add_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[7]["shapes_match"] and out[7]["data"][0] == 4.0 and np.isnan(out[7]["data"][1])
    assert not out[8]["shapes_match"] and out[8]["data"] is None
    assert out[9]["n_tensors"] == 1 and not out[9]["shapes_match"]


def test_uniform_is_seeded_and_uniform(spark):
    df = spark.range(400).select(F.col("id").alias("tensor_id"), F.array(F.lit(3), F.lit(4)).alias("shape"))
    a = df.select("tensor_id", T.uniform("tensor_id", "shape", seed=0).alias("d"))
    b = df.repartition(7).select("tensor_id", T.uniform("tensor_id", "shape", seed=0).alias("d"))
    c = df.select("tensor_id", T.uniform("tensor_id", "shape", seed=1).alias("d"))
    va = {r[0]: r[1] for r in a.collect()}
    assert va == {r[0]: r[1] for r in b.collect()}
    assert va != {r[0]: r[1] for r in c.collect()}
    vals = np.concatenate([np.array(v) for v in va.values()])
    assert vals.min() >= 0 and vals.max() < 2 and abs(vals.mean() - 1) < 0.05
    hist = np.histogram(vals, bins=[0, 0.5, 1, 1.5, 2])[0] / len(vals)
    assert np.all(np.abs(hist - 0.25) < 0.05)

SHAPES = st.lists(st.integers(min_value=0, max_value=5), min_size=2, max_size=3)


@settings(max_examples=5, deadline=None)
@given(st.lists(SHAPES, min_size=1, max_size=25), st.integers(min_value=0, max_value=2**31 - 1))
def test_reshapes_match_numpy_for_generated_tensors(spark, shapes, seed):
    rng = np.random.default_rng(seed)
    rows = [(i, "float64", s, [float(x) for x in rng.normal(size=int(np.prod(s)))], None)
            for i, s in enumerate(shapes)]
    df = spark.createDataFrame(rows, SCHEMA)
    t_shape, t_data = T.transpose2d()
    p_shape, p_data = T.permute_hwc_to_chw()
    out = df.select("tensor_id", "shape", "data", t_shape.alias("ts"), t_data.alias("td"), p_shape.alias("ps"),
                    p_data.alias("pd"), T.l2_norm().alias("n")).collect()
    for r in out:
        a = np.array(r["data"], dtype=float).reshape(r["shape"])
        assert abs(r["n"] - float(np.sqrt((a ** 2).sum()))) < 1e-9
        if a.ndim == 2:
            assert r["ts"] == list(a.T.shape) and np.array_equal(np.array(r["td"], dtype=float), a.T.ravel())
        else:
            b = a.transpose(2, 0, 1)
            assert r["ps"] == list(b.shape) and np.array_equal(np.array(r["pd"], dtype=float), b.ravel())
