"""The declared passenger table: column kinds, nominal domains and column weights.

A declared table fixes, per column, whether it is numeric, nominal (a closed,
ordered domain) or free text. The order of a nominal domain is part of the
declaration: a value's code is its position in the domain, not its frequency.
Kinds, domains and weights travel with the DataFrame as StructField metadata.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC, NOMINAL, STRING = "numeric", "nominal", "string"

# The eleven declared passenger columns, in declared order, with nominal domains in declared order.
PASSENGER_COLUMNS = (
    ("survived", NOMINAL, ("0", "1")),
    ("pclass", NUMERIC, None),
    ("name", STRING, None),
    ("sex", NOMINAL, ("male", "female")),
    ("age", NUMERIC, None),
    ("sibsp", NUMERIC, None),
    ("parch", NUMERIC, None),
    ("ticket", STRING, None),
    ("fare", NUMERIC, None),
    ("cabin", STRING, None),
    ("embarked", NOMINAL, ("Q", "S", "C")),
)

DOMAINS = {name: dom for name, kind, dom in PASSENGER_COLUMNS if kind == NOMINAL}
KINDS = {name: kind for name, kind, _ in PASSENGER_COLUMNS}
TEXT_COLUMNS = tuple(name for name, kind, _ in PASSENGER_COLUMNS if kind == STRING)
FEATURES = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")

# Per-column weights of the tree ensemble: pclass 1.5, sex 2.0, fare 1.5, all others 1.0.
COLUMN_WEIGHTS = {"pclass": 1.5, "sex": 2.0, "fare": 1.5}

PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.StringType()),
    T.StructField("pclass", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.DoubleType()),
    T.StructField("parch", T.DoubleType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])


def declare(df: DataFrame, domains: Mapping[str, tuple] | None = None) -> DataFrame:
    """Attach kind and nominal domain metadata to the declared columns present in `df`."""
    domains = dict(DOMAINS if domains is None else domains)
    for name, kind, _ in PASSENGER_COLUMNS:
        if name in df.columns:
            meta = dict(df.schema[name].metadata)
            meta["kind"] = kind
            if kind == NOMINAL:
                meta["domain"] = list(domains[name])
            df = df.withMetadata(name, meta)
    return df


def weight_columns(df: DataFrame, weights: Mapping[str, float] = COLUMN_WEIGHTS) -> DataFrame:
    """Tag feature columns with a weight in their metadata; rows and row weights are untouched."""
    for name in df.columns:
        if name in KINDS and KINDS[name] != STRING:
            meta = dict(df.schema[name].metadata)
            meta["weight"] = float(weights.get(name, 1.0))
            df = df.withMetadata(name, meta)
    return df


def domain_position(col: str, domain: tuple) -> Column:
    """0-based position of the value in a declared domain; null when null or outside it."""
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), F.col(col))
    return F.when(pos > 0, pos - 1).cast("int")


def text_columns(df: DataFrame) -> list[str]:
    """Columns declared as free text in their metadata (falling back to the declared list)."""
    out = []
    for f in df.schema.fields:
        kind = f.metadata.get("kind", KINDS.get(f.name))
        if kind == STRING:
            out.append(f.name)
    return out
