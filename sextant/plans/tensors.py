"""Tensor jobs over the `tensors` table: validate, create, reshape, combine and reduce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions import tensor as T
from sextant.sources.tables import read_table


def _tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tensors")


def _valid(spark: SparkSession, data_dir: str, rank: int | None = None) -> DataFrame:
    df = _tensors(spark, data_dir).where(T.is_valid())
    return df if rank is None else df.where(F.size("shape") == rank)


def _renamed(df: DataFrame) -> DataFrame:
    # New columns get temporary names first: an output named like an input
    # would be taken as a lateral alias by the other expressions of the select.
    return df.withColumnsRenamed({"_shape": "shape", "_data": "data"})


def tensor_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tensor checked against its declared shape and element type, with the first failing reason."""
    reason = T.validation_reason()
    return _tensors(spark, data_dir).select(
        "tensor_id", T.declared_size().alias("n_declared"),
        F.when(F.col("data").isNotNull(), F.size("data")).cast("int").alias("n_values"),
        reason.alias("reason"), (reason == "ok").alias("valid"))


def tensor_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tensor of ones with each tensor's shape."""
    return _tensors(spark, data_dir).select("tensor_id", "shape", T.ones().alias("data"))


def tensor_uniform(spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 2.0,
                   seed: int = 0) -> DataFrame:
    """A same-shaped tensor of seeded uniform values in [low, high) for each tensor."""
    return _tensors(spark, data_dir).select("tensor_id", "shape",
                                            T.uniform("tensor_id", "shape", low, high, seed).alias("data"))


def tensor_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transpose of every valid matrix."""
    shape, data = T.transpose2d()
    return _renamed(_valid(spark, data_dir, 2).select("tensor_id", shape.alias("_shape"), data.alias("_data")))


def tensor_permute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rank-3 tensor reordered from height-width-channel to channel-height-width."""
    shape, data = T.permute_hwc_to_chw()
    return _renamed(_valid(spark, data_dir, 3).select("tensor_id", shape.alias("_shape"), data.alias("_data")))


def tensor_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid tensor converted to int32 (truncating) and to float32."""
    return _valid(spark, data_dir).select("tensor_id", "shape", T.as_int32().alias("as_int"),
                                          T.as_float32().alias("as_float"), T.has_nan().alias("had_nan"))


def tensor_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of each pair of tensors, refusing pairs whose shapes disagree."""
    return T.add_pairs(_tensors(spark, data_dir))


def tensor_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 norm of every valid tensor over all its elements."""
    return _valid(spark, data_dir).select("tensor_id", T.l2_norm().alias("norm"))


def tensor_expand_dims(spark: SparkSession, data_dir: str, axis: int = 0) -> DataFrame:
    """Every valid tensor with a new axis of length one inserted at `axis`."""
    return _valid(spark, data_dir).select("tensor_id", T.expand_dims("shape", axis).alias("shape"), "data")


def tensor_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid tensor in long form: flat position, coordinates and value."""
    return T.flatten(_valid(spark, data_dir))


def tensor_demo_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid matrix: its transpose, itself added to itself, its norm and its int32 cast."""
    shape_t, data_t = T.transpose2d()
    doubled = F.zip_with("data", "data", lambda x, y: x + y)
    return _valid(spark, data_dir, 2).select(
        "tensor_id", shape_t.alias("shape_t"), data_t.alias("data_t"), doubled.alias("doubled"),
        T.l2_norm().alias("norm"), T.as_int32().alias("as_int"))


_SIZE = "(CASE WHEN len(shape) = 0 THEN 1 ELSE list_reduce(list_transform(shape, lambda x: x::BIGINT), lambda a, b: a * b) END)"
_VALID = f"(data IS NOT NULL AND len(data) = {_SIZE})"

TENSOR_VALIDATE_SQL = f"""
SELECT tensor_id, {_SIZE} AS n_declared, len(data)::INT AS n_values, reason, reason = 'ok' AS valid
FROM (SELECT *, CASE WHEN data IS NULL THEN 'null_data' WHEN len(data) <> {_SIZE} THEN 'length'
                     WHEN dtype = 'int32' AND len(list_filter(data, lambda x: isnan(x) OR x <> floor(x))) > 0
                     THEN 'not_integer' ELSE 'ok' END AS reason FROM tensors)"""

TENSOR_ONES_SQL = f"""
SELECT tensor_id, shape, list_transform(range({_SIZE}), lambda i: 1.0::DOUBLE) AS data FROM tensors"""

TENSOR_TRANSPOSE_SQL = f"""
SELECT tensor_id, [shape[2], shape[1]] AS shape,
       list_transform(range(shape[1] * shape[2]), lambda k: data[(k % shape[1]) * shape[2] + k // shape[1] + 1]) AS data
FROM tensors WHERE {_VALID} AND len(shape) = 2"""

TENSOR_PERMUTE_SQL = f"""
SELECT tensor_id, [shape[3], shape[1], shape[2]] AS shape,
       list_transform(range(shape[1] * shape[2] * shape[3]),
                      lambda k: data[(k % (shape[1] * shape[2])) * shape[3] + k // (shape[1] * shape[2]) + 1]) AS data
FROM tensors WHERE {_VALID} AND len(shape) = 3"""

TENSOR_CAST_SQL = f"""
SELECT tensor_id, shape,
       CASE WHEN len(list_filter(data, lambda x: isnan(x) OR x >= 2147483648 OR x <= -2147483649)) > 0 THEN NULL
            ELSE list_transform(data, lambda x: trunc(x)::INT) END AS as_int,
       list_transform(data, lambda x: x::FLOAT) AS as_float,
       len(list_filter(data, lambda x: isnan(x))) > 0 AS had_nan
FROM tensors WHERE {_VALID}"""

TENSOR_ADD_SQL = f"""
WITH t AS (SELECT *, {_VALID} AS valid FROM tensors WHERE pair_key IS NOT NULL),
     g AS (SELECT pair_key, count(*)::INT AS n_tensors, arg_min(t, tensor_id) AS a, arg_max(t, tensor_id) AS b
           FROM t GROUP BY pair_key)
SELECT pair_key, n_tensors,
       (n_tensors = 2 AND a.valid AND b.valid AND a.shape = b.shape) AS shapes_match,
       CASE WHEN n_tensors = 2 AND a.valid AND b.valid AND a.shape = b.shape THEN a.shape END AS shape,
       CASE WHEN n_tensors = 2 AND a.valid AND b.valid AND a.shape = b.shape
            THEN list_transform(range(len(a.data)), lambda i: a.data[i + 1] + b.data[i + 1]) END AS data
FROM g"""

TENSOR_NORM_SQL = f"""
SELECT tensor_id, sqrt(coalesce(list_sum(list_transform(data, lambda x: x * x)), 0.0)) AS norm
FROM tensors WHERE {_VALID}"""

TENSOR_EXPAND_DIMS_SQL = f"SELECT tensor_id, [1] || shape AS shape, data FROM tensors WHERE {_VALID}"

TENSOR_FLATTEN_SQL = f"""
WITH e AS (SELECT tensor_id, shape, unnest(range(len(data))) AS position, unnest(data) AS value
           FROM tensors WHERE {_VALID} AND len(data) > 0)
SELECT tensor_id, position::INT AS position,
       list_transform(range(len(shape)), lambda d: ((position // (CASE WHEN d + 1 >= len(shape) THEN 1 ELSE
           list_reduce(list_transform(shape[d + 2:], lambda x: x::BIGINT), lambda a, b: a * b) END)) % shape[d + 1])::INT)
           AS coords, value
FROM e"""

TENSOR_DEMO_CHAIN_SQL = f"""
SELECT tensor_id, [shape[2], shape[1]] AS shape_t,
       list_transform(range(shape[1] * shape[2]), lambda k: data[(k % shape[1]) * shape[2] + k // shape[1] + 1]) AS data_t,
       list_transform(data, lambda x: x + x) AS doubled,
       sqrt(coalesce(list_sum(list_transform(data, lambda x: x * x)), 0.0)) AS norm,
       CASE WHEN len(list_filter(data, lambda x: isnan(x) OR x >= 2147483648 OR x <= -2147483649)) > 0 THEN NULL
            ELSE list_transform(data, lambda x: trunc(x)::INT) END AS as_int
FROM tensors WHERE {_VALID} AND len(shape) = 2"""
