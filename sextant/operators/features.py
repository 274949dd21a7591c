"""The survival model's passenger encoding as an MLlib pipeline.

Stages, all fitted on every current passenger before incomplete rows are dropped:

1. sex indexed by falling frequency (a null or unseen sex is an error);
2. port and deck indexed by falling frequency, with a kept slot for null/unseen;
3. age and fare bucketed at fixed splits;
4. pclass, age and fare buckets, sibsp, parch, port and deck one-hot encoded,
   dropping the last category of each (so a kept null is all zeros);
5. after dropping rows without age or fare, everything assembled into one vector:
   sex index, pclass, age, fare, sibsp, parch, port, deck.

A raw numeric column such as pclass gets max + 1 categories, so pclass 1..3 gives
slots pclass_0..pclass_2 and the highest class is all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.functions.buckets import AGE_SPLITS, FARE_SPLITS
from sextant.functions.text import deck

ONE_HOT_INPUTS = ("pclass", "age_bucket", "fare_bucket", "sibsp", "parch", "port_index", "deck_index")
ONE_HOT_PREFIX = ("pclass", "age", "fare", "sibsp", "parch", "port", "deck")


def with_deck(df: DataFrame) -> DataFrame:
    return df.withColumn("deck", deck("cabin"))


def encoding_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="sex", outputCol="sex_index", handleInvalid="error",
                      stringOrderType="frequencyDesc"),
        StringIndexer(inputCols=["embarked", "deck"], outputCols=["port_index", "deck_index"],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        Bucketizer(splitsArray=[list(AGE_SPLITS), list(FARE_SPLITS)], inputCols=["age", "fare"],
                   outputCols=["age_bucket", "fare_bucket"]),
        OneHotEncoder(inputCols=list(ONE_HOT_INPUTS), outputCols=[f"{c}_vec" for c in ONE_HOT_INPUTS],
                      dropLast=True, handleInvalid="error"),
    ])


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["sex_index"] + [f"{c}_vec" for c in ONE_HOT_INPUTS],
                           outputCol="features", handleInvalid="error")


@dataclass
class PassengerEncoding:
    """A fitted encoding and the name of every vector slot."""

    model: PipelineModel
    slots: list[str]

    def transform(self, current: DataFrame) -> DataFrame:
        """Encoded rows with non-null age and fare: passenger_id, survived (int), sex_index, features."""
        enc = self.model.transform(with_deck(current)).where(F.col("age").isNotNull() & F.col("fare").isNotNull())
        out = assembler().transform(enc)
        return out.select("passenger_id", F.col("survived").cast("int").alias("survived"), "sex_index", "features")


def _whole(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def slot_names(model: PipelineModel) -> list[str]:
    sex_idx, cat_idx, _, ohe = model.stages
    ports, decks = cat_idx.labelsArray
    names = ["sex_index"]
    for prefix, size in zip(ONE_HOT_PREFIX, ohe.categorySizes):
        width = size - 1
        if prefix == "port":
            names += [f"port_{v}" for v in ports[:width]]
        elif prefix == "deck":
            names += [f"deck_{v}" for v in decks[:width]]
        else:
            names += [f"{prefix}_{_whole(k)}" for k in range(width)]
    return names


def fit_encoding(current: DataFrame) -> PassengerEncoding:
    """Fit the encoding on all current passengers (incomplete rows included)."""
    model = encoding_pipeline().fit(with_deck(current))
    return PassengerEncoding(model, slot_names(model))


def active_names(encoded: DataFrame, slots: list[str]) -> DataFrame:
    """Sorted names of the indicator slots equal to 1 (slot 0, the sex index, is its own value)."""
    names = F.array(*[F.lit(s) for s in slots])
    arr = vector_to_array(F.col("features"))
    idx = F.filter(F.sequence(F.lit(1), F.lit(len(slots) - 1)), lambda i: F.get(arr, i) == 1.0)
    return encoded.select("passenger_id", "survived", "sex_index",
                          F.array_sort(F.transform(idx, lambda i: F.get(names, i))).alias("active"))


def flatten_features(df: DataFrame, width: int, col: str = "features", keep=()) -> DataFrame:
    """Spread a vector over columns f0..f(width-1), keeping `keep` columns in front."""
    arr = vector_to_array(F.col(col))
    return df.select(*keep, *[F.get(arr, i).alias(f"f{i}") for i in range(width)])
