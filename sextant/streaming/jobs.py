"""Structured Streaming jobs whose results survive stops and restarts.

* `score_stream`: rows arriving as Parquet files are scored with a saved model
  and appended to a Parquet table through Spark's file sink. The sink's commit
  log and the query checkpoint make a restarted query resume where it stopped:
  no row is lost and none is written twice.
* `pair_outcomes_stream`: outcomes arriving as files are paired with the models'
  latest static scores and upserted into a table keyed by (model, passenger_id).
  Each micro-batch writes its pairs into its own folder, replacing the folder
  if the batch is replayed after a failure; readers take, per key, the pair
  with the latest outcome. Replays, repeats and late older outcomes therefore
  change nothing, and a restart gives the same final table.

Both run with `availableNow` triggers: process what has arrived, then stop.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sextant.operators.latest import latest_outcomes, latest_per_key, latest_scores
from sextant.session import materialize


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1000) -> DataFrame:
    """The Parquet files of a table, be it one file or a folder that gets more of them, read as a stream."""
    # A stream takes a plain path for a folder; a pattern, here one that fits only this path, may also name a file.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def score_stream(stream: DataFrame, score, out_dir: str) -> DataFrame:
    """Append `score(stream)` to the Parquet table at out_dir/table; return the table once caught up."""
    q = (score(stream).writeStream.format("parquet")
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .option("path", f"{out_dir}/table")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return stream.sparkSession.read.parquet(f"{out_dir}/table")


PAIR_COLUMNS = ("model", "passenger_id", "score", "predicted", "survived")


def pair_outcomes_stream(outcomes: DataFrame, model_scores: DataFrame, out_dir: str) -> DataFrame:
    """Upsert (model, passenger) pairs for each arriving outcome; return the current pair table."""
    spark = outcomes.sparkSession
    scores = materialize(latest_scores(model_scores.select("model", "passenger_id", "score", "predicted", "scored_at"))
                         .select("model", "passenger_id", "score", "predicted"))
    table = f"{out_dir}/pairs"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        truth = latest_outcomes(batch.select("passenger_id", "survived", "recorded_at"))
        pairs = scores.join(truth, "passenger_id")
        pairs.select(*PAIR_COLUMNS, "recorded_at").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    q = (outcomes.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_pairs(spark, table)


def current_pairs(spark: SparkSession, table: str) -> DataFrame:
    """Per (model, passenger_id) the pair with the latest outcome across all micro-batches."""
    try:
        log = spark.read.parquet(table).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], "model string, passenger_id bigint, score double, predicted int, "
                                         "survived int")
    return latest_per_key(log, ["model", "passenger_id"], ["recorded_at", "survived"]).select(*PAIR_COLUMNS)
