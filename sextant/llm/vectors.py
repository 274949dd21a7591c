"""Vectors of whole numbers, which add up exactly in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: Column, scale: int, shift: int = 0, limit: float = 2.0**28) -> Column:
    """floor(scale * entry) + shift for each entry, as longs.

    Null for vectors that are null or empty, or hold a null, a non-finite entry or
    one of `limit` or more in size, which arithmetic in 64 bits has no room for.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < limit, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def usual_width(vectors: DataFrame, column: str) -> tuple[int, int]:
    """The most frequent length of the vectors and how many have it; the larger one of equally frequent lengths."""
    sizes = vectors.filter(F.col(column).isNotNull()).groupBy(F.size(column).alias("width")).agg(F.count("*").alias("n"))
    best = sizes.agg(F.max(F.struct("n", "width")).alias("best")).first()["best"]
    return (best["width"], best["n"]) if best else (0, 0)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of `width` numbers as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
