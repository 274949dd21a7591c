"""Feature preparation for the tabular tree learners.

The learners take pclass, sex, age, sibsp, parch, fare and embarked. No row may
be dropped or fail: sex and port are indexed by frequency with a kept slot for
null or unseen values (so the trees see them as one more category), and a
missing age or fare becomes -1, below every real value, so a single split can
set missing rows apart. The label is survived coded by its position in the
declared domain ('0' -> 0.0, '1' -> 1.0).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant import schema

MISSING = -1.0
FEATURE_COLUMNS = ("pclass", "sex_index", "age_filled", "sibsp_filled", "parch_filled", "fare_filled", "port_index")
NUMBERS = ("pclass", "age_filled", "sibsp_filled", "parch_filled", "fare_filled")
BINS = 32  # values per number that a tree's split can tell apart, MLlib's default
FEATURE_NAMES = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")


def with_label(df: DataFrame) -> DataFrame:
    """Add `label`, survived's 0-based position in its declared domain, as double."""
    return df.withColumn("label", schema.domain_position("survived", schema.DOMAINS["survived"]).cast("double"))


def training_rows(current: DataFrame) -> DataFrame:
    """Labelled training rows: declared schema, free text dropped, non-null label."""
    declared = schema.declare(current)
    text = set(schema.text_columns(declared))
    keep = [c for c in declared.columns if c not in text]
    return with_label(declared.select(*keep)).where(F.col("label").isNotNull())


def feature_pipeline() -> Pipeline:
    fill = ", ".join(f"nanvl(coalesce(CAST({c} AS DOUBLE), {MISSING}), {MISSING}) AS {c}_filled"
                     for c in ("age", "sibsp", "parch", "fare"))
    return Pipeline(stages=[
        StringIndexer(inputCols=["sex", "embarked"], outputCols=["sex_index", "port_index"],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="keep"),
    ])


def fit_features(train: DataFrame) -> PipelineModel:
    return feature_pipeline().fit(train)


def fit_bins(train: DataFrame, prefix: str) -> PipelineModel:
    """Stages that add `<prefix>x`, the features with each number replaced by its bin; their other columns have the prefix too."""
    binned = [f"{prefix}{c}" for c in NUMBERS]
    # The sum makes plain numbers of the bins, which would else be taken for categories without order.
    numbers = ", ".join(f"{c} + 0.0D AS {c}_number" for c in binned)
    inputs = [f"{prefix}{c}_number" if c in NUMBERS else c for c in FEATURE_COLUMNS]
    return PipelineModel([
        Bucketizer(splitsArray=[_bin_edges(train, c) for c in NUMBERS], inputCols=list(NUMBERS), outputCols=binned, handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
        VectorAssembler(inputCols=inputs, outputCol=f"{prefix}x", handleInvalid="keep"),
    ])


def _bin_edges(rows: DataFrame, column: str) -> list[float]:
    """Edges of at most BINS bins: one per value if there are so few, else equally full ones; missing values stay apart."""
    known = rows.select(column).where((F.col(column) > MISSING) & ~F.isnan(column))
    values = sorted(r[0] for r in known.distinct().limit(BINS).collect())
    if len(values) == BINS:
        parts = BINS - 1
        values = sorted({v for v in known.approxQuantile(column, [i / parts for i in range(parts)], 0.001)})
    return [-math.inf, *(values or [0.0]), math.inf]
