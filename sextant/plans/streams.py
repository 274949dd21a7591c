"""Streaming jobs over the boarding list and the outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.trees import spread
from sextant.plans import models
from sextant.session import shared_dir
from sextant.sources.tables import read_table, table_path
from sextant.streaming.jobs import file_stream, pair_outcomes_stream, score_stream


def boarding_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Score passengers with the saved forest as boarding-list files arrive; append to a restartable table."""
    model = models.load_model(spark, models.saved_model(spark, data_dir, "forest", model_dir))
    schema = read_table(spark, data_dir, "boarding_list").schema
    stream = file_stream(spark, table_path(data_dir, "boarding_list"), schema)

    def score(df: DataFrame) -> DataFrame:
        s = model.transform(spread(df))
        return s.select("passenger_id", F.when(F.col("p_forest") > 0.5, "1").otherwise("0").alias("survived"),
                        F.col("p_forest").alias("probability"))

    return score_stream(stream, score, out_dir or shared_dir(spark, "boarding-scores"))


def outcome_stream_pairing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair outcomes, read as a stream, with each model's latest score in a restartable keyed table."""
    schema = read_table(spark, data_dir, "outcomes").schema
    stream = file_stream(spark, table_path(data_dir, "outcomes"), schema)
    return pair_outcomes_stream(stream, read_table(spark, data_dir, "model_scores"),
                                out_dir or shared_dir(spark, "outcome-pairs"))
