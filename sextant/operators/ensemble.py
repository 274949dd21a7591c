"""Tree ensemble: fit members on one cached table, vote, save and load as one model.

The vote follows the ensemble's fixed rule: a row is labelled 1 when at
least n // 2 of the n members predict 1 (3 of 7), which is not a majority and
makes a one-member ensemble always say 1. Members are binary classifiers;
each predicts 1 when its probability of class 1 exceeds 0.5.

A saved ensemble is a folder: the fitted feature pipeline, one sub-folder per
member in its own MLlib format, and a small JSON manifest naming the members,
all written through Spark so the folder may live on any Hadoop filesystem.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import tabular, trees
from sextant.session import checkpoint_root


@dataclass
class TabularModel:
    """A feature pipeline plus one or more fitted members."""

    features: PipelineModel
    members: dict = field(default_factory=dict)  # family -> fitted member, in member order

    @property
    def families(self) -> list[str]:
        return list(self.members)

    def transform(self, df: DataFrame, table: bool = False) -> DataFrame:
        """Add `p_<family>` (probability of class 1) and `y_<family>` (0/1) for every member.

        With `table`, for large tables but not for streams, the forest scores rows that it
        can't tell apart once, and the rows are dealt out to all cores.
        """
        out = self.features.transform(df)
        if table:
            out = trees.spread(trees.score_kinds(self.members["forest"], "forest", out) if "forest" in self.members else out)
        for fam, model in self.members.items():
            if not (table and fam == "forest"):
                out = model.transform(out)
            out = out.withColumn(f"p_{fam}", trees.positive_probability(fam))
            out = out.withColumn(f"y_{fam}", (F.col(f"p_{fam}") > 0.5).cast("int"))
        return out

    def votes(self) -> Column:
        return sum((F.col(f"y_{f}") for f in self.families), F.lit(0)).cast("int")

    def min_votes(self) -> int:
        return len(self.members) // 2

    def save(self, path: str, spark: SparkSession) -> None:
        self.features.write().overwrite().save(f"{path}/features")
        for i, (fam, model) in enumerate(self.members.items()):
            trees.save_member(model, fam, f"{path}/members/{i}", spark)
        manifest = [(i, fam) for i, fam in enumerate(self.members)]
        spark.createDataFrame(manifest, "member int, family string").coalesce(1) \
            .write.mode("overwrite").json(f"{path}/manifest")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> TabularModel:
        manifest = sorted((r["member"], r["family"]) for r in spark.read.json(f"{path}/manifest").collect())
        members = {fam: trees.load_member(fam, f"{path}/members/{i}", spark) for i, fam in manifest}
        return cls(PipelineModel.load(f"{path}/features"), members)


def fit_tabular(train: DataFrame, families=trees.FAMILIES, fitters=None) -> TabularModel:
    """Fit the feature pipeline, then every member on the same cached feature table."""
    fitters = {**trees.FITTERS, **(fitters or {})}
    checkpoint_root(train.sparkSession)
    features = tabular.fit_features(train)
    prepared = features.transform(train).persist()
    try:
        members = {fam: fitters[fam](prepared) for fam in families}
    finally:
        prepared.unpersist()
    return TabularModel(features, members)
