"""Fixed-split bucketing as a native expression.

Bucket b holds values from split b up to but excluding split b + 1; the last
bucket also holds its upper end. A null gives a null bucket; NaN or a value
outside the splits fails the job, so bad input is never silently binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age splits 0, 10, ..., 80 (8 buckets) and fare splits 0, 10, ..., 100, 200, 300, 500, 1000 (14 buckets).
AGE_SPLITS = (0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0)
FARE_SPLITS = (0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0, 200.0, 300.0, 500.0, 1000.0)


def bucket(col: str | Column, splits: Sequence[float], name: str | None = None) -> Column:
    """Index of the bucket holding the value, as int."""
    c = F.col(col) if isinstance(col, str) else col
    label = name or (col if isinstance(col, str) else "value")
    bad = F.isnan(c) | (c < F.lit(splits[0])) | (c > F.lit(splits[-1]))
    out = F.when(c.isNull(), F.lit(None).cast("int")).when(
        bad, F.raise_error(F.concat(F.lit(f"{label} outside bucket splits: "), c.cast("string"))))
    for i in range(1, len(splits) - 1):
        out = out.when(c < F.lit(splits[i]), F.lit(i - 1))
    return out.otherwise(F.lit(len(splits) - 2)).cast("int")


def open_bucket(col: str, splits: Sequence[float]) -> Column:
    """As `bucket`, but values below the splits fall into -1 and values above them, or NaN, into one more bucket."""
    c = F.col(col)
    return (F.when(c < splits[0], -1).when(c > splits[-1], len(splits) - 1)
            .otherwise(bucket(F.when(c.between(splits[0], splits[-1]), c), splits, col)))
