"""Streaming jobs resume after a stop without losing or doubling rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sextant.operators.evaluation import prediction_labels
from sextant.plans.streams import outcome_stream_pairing
from sextant.sources.tables import read_table
from sextant.streaming.jobs import file_stream, pair_outcomes_stream, score_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_outcome_pairing_restarts_to_the_batch_answer(spark, sf_dir, scratch):
    outcomes = read_table(spark, sf_dir, "outcomes")
    scores = read_table(spark, sf_dir, "model_scores")
    inbox = os.path.join(scratch, "inbox")
    parts = outcomes.randomSplit([0.4, 0.3, 0.3], seed=4)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(inbox, f"d{i}"))
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)

    def publish(i):
        src = os.path.join(inbox, f"d{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(flat, f"outcomes-{i}.parquet"))

    publish(0)
    out = os.path.join(scratch, "pairs")
    first = pair_outcomes_stream(file_stream(spark, flat, outcomes.schema, 1), scores, out)
    assert first.count() > 0
    publish(1)
    parts[2].coalesce(1).write.parquet(os.path.join(inbox, "d2"))
    publish(2)
    pair_outcomes_stream(file_stream(spark, flat, outcomes.schema, 1), scores, out)
    final = pair_outcomes_stream(file_stream(spark, flat, outcomes.schema, 1), scores, out)
    assert _rows(final) == _rows(prediction_labels(scores, outcomes))


def test_scored_stream_has_no_duplicates_after_rerun(spark, sf_dir, scratch):
    bl = read_table(spark, sf_dir, "boarding_list")

    def score(df):
        return df.select("passenger_id", (F.col("fare") > 20).cast("string").alias("flag"))

    for _ in range(2):
        out = score_stream(file_stream(spark, f"{sf_dir}/boarding_list.parquet", bl.schema), score, scratch)
    assert out.count() == bl.count() == out.select("passenger_id").distinct().count()


def test_a_table_in_several_files_streams_like_one_file(spark, sf_dir, scratch):
    for name in ("outcomes", "model_scores"):
        read_table(spark, sf_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert _rows(outcome_stream_pairing(spark, scratch)) == _rows(outcome_stream_pairing(spark, sf_dir))
