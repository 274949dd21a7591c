"""Tensor columns: one small tensor per row as `shape array<int>` plus row-major `data array<double>`.

Every operation is a native higher-order expression evaluated inside the
executor's JVM, with no Python worker and no shuffle; only pairing tensors
(`add_pairs`) groups rows, and it does so with bounded aggregates.

A tensor is valid when its data is present and holds exactly the product of
its shape (1 for rank 0; a 0 in the shape means no values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -2147483648, 2147483647


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def declared_size(shape: str | Column = "shape") -> Column:
    """Product of the shape's sizes as bigint; 1 for an empty shape."""
    return F.aggregate(_c(shape), F.lit(1).cast("bigint"), lambda acc, x: acc * x.cast("bigint"))


def is_valid(shape: str | Column = "shape", data: str | Column = "data") -> Column:
    d = _c(data)
    return d.isNotNull() & (F.size(d).cast("bigint") == declared_size(shape))


def validation_reason(shape="shape", data="data", dtype="dtype") -> Column:
    """'null_data', 'length', 'not_integer' (int32 with NaN or fractions) or 'ok', first that applies."""
    d = _c(data)
    not_integer = (_c(dtype) == "int32") & F.exists(d, lambda x: F.isnan(x) | (x != F.floor(x)))
    return (F.when(d.isNull(), "null_data")
            .when(F.size(d).cast("bigint") != declared_size(shape), "length")
            .when(not_integer, "not_integer")
            .otherwise("ok"))


def _indices(n: Column) -> Column:
    """0 .. n-1 as an array; empty when n is 0."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def ones(shape: str | Column = "shape") -> Column:
    return F.array_repeat(F.lit(1.0), declared_size(shape).cast("int"))


def uniform(key: str | Column, shape: str | Column = "shape", low: float = 0.0, high: float = 2.0,
            seed: int = 0) -> Column:
    """Seeded uniform values in [low, high) from a hash of (seed, key, position).

    The value depends only on the seed, the row key and the element position,
    never on partitioning or row order.
    """
    span = float(high) - float(low)
    k = _c(key)

    def draw(i: Column) -> Column:
        h = F.xxhash64(F.lit(seed), k, i)
        u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
        return F.lit(float(low)) + F.lit(span) * u

    return F.transform(_indices(declared_size(shape)), draw)


def transpose2d(shape: str | Column = "shape", data: str | Column = "data") -> tuple[Column, Column]:
    """(shape, data) of the transpose of an r x c tensor."""
    s, d = _c(shape), _c(data)
    r, c = F.get(s, 0), F.get(s, 1)
    out = F.transform(_indices(r.cast("bigint") * c), lambda k: F.get(d, (k % r) * c + F.floor(k / r).cast("int")))
    return F.array(c, r), out


def permute_hwc_to_chw(shape: str | Column = "shape", data: str | Column = "data") -> tuple[Column, Column]:
    """(shape, data) with axes (H, W, C) reordered to (C, H, W): out[c, h, w] = in[h, w, c]."""
    s, d = _c(shape), _c(data)
    h, w, ch = F.get(s, 0), F.get(s, 1), F.get(s, 2)
    hw = h * w
    out = F.transform(_indices(hw.cast("bigint") * ch),
                      lambda k: F.get(d, (k % hw) * ch + F.floor(k / hw).cast("int")))
    return F.array(ch, h, w), out


def has_nan(data: str | Column = "data") -> Column:
    return F.exists(_c(data), lambda x: F.isnan(x))


def as_int32(data: str | Column = "data") -> Column:
    """Values truncated toward zero; null for the whole tensor if any is NaN or outside int32."""
    d = _c(data)
    bad = F.exists(d, lambda x: F.isnan(x) | (x >= float(INT_MAX) + 1.0) | (x <= float(INT_MIN) - 1.0))
    return F.when(~bad, F.transform(d, lambda x: x.cast("int")))


def as_float32(data: str | Column = "data") -> Column:
    return F.transform(_c(data), lambda x: x.cast("float"))


def l2_norm(data: str | Column = "data") -> Column:
    """Square root of the sum of squares, in double; 0.0 when empty, NaN when any value is NaN."""
    return F.sqrt(F.aggregate(_c(data), F.lit(0.0), lambda acc, x: acc + x * x))


def expand_dims(shape: str | Column = "shape", axis: int = 0) -> Column:
    return F.array_insert(_c(shape), axis + 1, F.lit(1))


def coordinates(shape: str | Column, position: str | Column) -> Column:
    """Index along each axis of a flat row-major position, last axis fastest."""
    s, p = _c(shape), _c(position)
    rank = F.size(s)

    def coord(size: Column, d: Column) -> Column:
        stride = F.aggregate(F.slice(s, d + 2, rank), F.lit(1).cast("bigint"), lambda a, x: a * x)
        return (F.floor(p / stride) % size).cast("int")

    return F.transform(s, coord)


def flatten(df: DataFrame, key: str = "tensor_id", shape: str = "shape", data: str = "data") -> DataFrame:
    """Long form: one row per element with its flat position and coordinates."""
    long = df.select(key, shape, F.posexplode(data).alias("position", "value"))
    return long.select(key, F.col("position").cast("int").alias("position"),
                       coordinates(shape, "position").alias("coords"), "value")


def add_pairs(df: DataFrame, pair_key: str = "pair_key") -> DataFrame:
    """Element-wise sum of the two tensors sharing each pair key.

    A pair is added only when the key has exactly two rows, both valid, with
    equal shapes. The two tensors are picked with min_by/max_by on tensor_id,
    aggregates that Spark combines map-side, so a key repeated on many rows
    never gathers them in one place.
    """
    t = F.struct("tensor_id", "shape", "data", is_valid().alias("valid"))
    g = (df.where(F.col(pair_key).isNotNull())
         .groupBy(pair_key).agg(F.count("*").cast("int").alias("n_tensors"),
                                F.min_by(t, F.col("tensor_id")).alias("a"),
                                F.max_by(t, F.col("tensor_id")).alias("b")))
    match = ((F.col("n_tensors") == 2) & F.col("a.valid") & F.col("b.valid")
             & (F.col("a.shape") == F.col("b.shape")))
    summed = F.zip_with("a.data", "b.data", lambda x, y: x + y)
    return g.select(pair_key, "n_tensors", match.alias("shapes_match"),
                    F.when(match, F.col("a.shape")).alias("shape"), F.when(match, summed).alias("data"))
