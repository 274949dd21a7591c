"""Digit jobs: ingest, IDX files, the fixed dense network, mini-batches, SGD training and accuracy."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import digits as dg
from sextant.operators.curves import running_totals
from sextant.session import shared_dir
from sextant.sources.idx import read_idx, write_idx
from sextant.sources.tables import read_table

# Training settings: SGD with learning rate 0.1, momentum 0.9, weight decay 1e-4,
# mini-batches of 50 shuffled with seed 10, 10 epochs; 4 or more shards averaged per epoch.
LEARNING_RATE, MOMENTUM, DECAY, BATCH, SEED, EPOCHS, SHARDS = 0.1, 0.9, 1e-4, 50, 10, 10, 4
SHARD_ROWS = 50_000

_trained: dict = {}


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = dg.split_records(read_table(spark, data_dir, "digits"))
    return valid


def digit_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode digit records; quarantine byte-count or shape mismatches; drop repeats; write the table."""
    out_dir = out_dir or shared_dir(spark, "digits")
    valid, quarantine = dg.split_records(read_table(spark, data_dir, "digits"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    decoded = dg.unsigned_pixels(valid.select("digit_id", "split", "label", "n_rows", "n_cols", "pixels"))
    decoded.write.mode("overwrite").parquet(f"{out_dir}/digits")
    return spark.read.parquet(f"{out_dir}/digits")


def digit_label_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-file label batches appended along the record axis, every repeated record kept.

    The batches are the table's rows grouped by source_file, so their
    concatenation is one scan of the table: no per-file pass, no de-duplication.
    """
    digits = read_table(spark, data_dir, "digits")
    return concat_batches([digits.select("digit_id", "split", "label", "source_file")])


def concat_batches(batches: list[DataFrame]) -> DataFrame:
    """Union of separately produced batches along the record axis; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def digit_idx_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid digits as IDX pairs per source file and read the folder back in record ranges."""
    out_dir = out_dir or shared_dir(spark, "digits-idx")
    write_idx(valid_records(spark, data_dir), out_dir)
    return read_idx(spark, out_dir)


def _fixed_network(spark: SparkSession, data_dir: str) -> dg.DenseNet:
    return dg.network_from_table(read_table(spark, data_dir, "layer_weights"))


def digit_dense_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and top class of every valid digit under the fixed network."""
    return dg.dense_forward(valid_records(spark, data_dir), _fixed_network(spark, data_dir))


def digit_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top class of the fixed network against the true label, for validation digits."""
    scored = digit_dense_forward(spark, data_dir).where(F.col("split") == "validation")
    return scored.groupBy("label", F.col("top_class").alias("predicted")).agg(F.count("*").alias("n"))


def minibatches(records: DataFrame, key: str = "digit_id", batch: int = BATCH, seed: int = SEED,
                shards: int = SHARDS) -> DataFrame:
    """Seeded shard, batch and position for every key.

    The shard and the order within it come from hashes of (seed, key), so the
    assignment depends only on the seed, the shard count and the set of keys.
    Positions are running counts per shard computed in two levels, never one
    task per shard.
    """
    keyed = records.select(key).distinct()
    h = keyed.select(key, F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(shards)).cast("int").alias("shard"),
                     F.xxhash64(F.lit(seed + 1), F.col(key)).alias("_order"), F.lit(1).cast("bigint").alias("_one"))
    ranked = running_totals(h, ["shard"], "_order", ["_one"], descending=False, tiebreak=[key])
    rn = F.col("cum__one") - 1
    return ranked.select(key, "shard", (rn / batch).cast("int").alias("batch"), (rn % batch).cast("int").alias("position"))


def digit_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training digits assigned to seeded mini-batches of 50 within 4 shards."""
    train = valid_records(spark, data_dir).where(F.col("split") == "train")
    return minibatches(train)


def _accuracy(scored: DataFrame) -> tuple[int, int]:
    r = scored.agg(F.count("*").alias("n"), F.count_if(F.col("top_class") == F.col("label")).alias("c")).first()
    return int(r["n"]), int(r["c"] or 0)


def train_network(spark: SparkSession, data_dir: str, model_dir: str, epochs: int = EPOCHS,
                  shards: int | None = None, seed: int = SEED) -> DataFrame:
    """Train the 784-128-64-10 network by sharded SGD; save its weights; report accuracy per epoch.

    Records are sent to their shard once; an epoch only sorts each shard anew. By default
    there is a shard for every SHARD_ROWS records, SHARDS at least.
    """
    valid = valid_records(spark, data_dir).where(F.length("pixels") == dg.LAYER_SIZES[0])
    train = valid.where(F.col("split") == "train").withColumn("_rid", dg.record_id()).persist()
    val = valid.where(F.col("split") == "validation").persist()
    shards = shards or max(SHARDS, train.count() // SHARD_ROWS)
    shard = F.pmod(F.xxhash64(F.lit(seed), F.col("_rid")), F.lit(shards)).cast("int").alias("shard")
    placed = train.select(shard, "_rid", "label", "pixels").repartitionById(shards, F.col("shard")).persist()
    placed.count()
    train.unpersist()
    net = dg.DenseNet.initial(seed)
    velocity = np.zeros_like(net.flat())
    history = []
    try:
        for epoch in range(1, epochs + 1):
            shuffled = (placed.withColumn("_order", F.xxhash64(F.lit(seed), F.lit(epoch), F.col("_rid")))
                        .sortWithinPartitions("shard", "_order"))
            results = [r.asDict() for r in dg.sgd_epoch(shuffled, net, velocity, LEARNING_RATE, MOMENTUM, DECAY,
                                                        BATCH).collect()]
            net, velocity, n_train = dg.average_shards(results)
            n_val, correct = _accuracy(dg.dense_forward(val, net))
            history.append((epoch, n_train, n_val, correct, correct / n_val if n_val else None))
    finally:
        placed.unpersist()
        val.unpersist()
    dg.network_table(spark, net).coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/weights")
    return spark.createDataFrame(history, "epoch int, train_rows bigint, validation_rows bigint, correct bigint, "
                                          "accuracy double")


def digit_mlp_train(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    shards: int | None = None) -> DataFrame:
    """Train the digit network for 10 epochs and report validation accuracy after each.

    Each shard is one task per epoch. The result depends on their number, which
    follows the number of records unless `shards` fixes it.
    """
    model_dir = model_dir or shared_dir(spark, "digit-network")
    out = train_network(spark, data_dir, model_dir, shards=shards)
    _trained[(spark.sparkContext.applicationId, data_dir)] = model_dir
    return out


def digit_accuracy(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score validation digits with the trained network, each with its label, and report the accuracy."""
    if model_dir is None:
        key = (spark.sparkContext.applicationId, data_dir)
        if key not in _trained:
            digit_mlp_train(spark, data_dir)
        model_dir = _trained[key]
    net = dg.network_from_table(spark.read.parquet(f"{model_dir}/weights"))
    n, c = _accuracy(dg.dense_forward(valid_records(spark, data_dir).where(F.col("split") == "validation"), net))
    return spark.createDataFrame([(n, c, c / n if n else None)], "n bigint, correct bigint, accuracy double")


_VALID_SQL = """
WITH v AS (SELECT DISTINCT * FROM digits WHERE n_rows > 0 AND n_cols > 0 AND octet_length(pixels) = n_rows * n_cols)
"""

DIGIT_LABEL_CONCAT_SQL = "SELECT digit_id, split, label, source_file FROM digits"

DIGIT_INGEST_SQL = _VALID_SQL + """
SELECT digit_id, split, label, n_rows, n_cols,
       list_transform(range(octet_length(pixels)),
                      lambda i: ('0x' || substr(hex(pixels), (2 * i + 1)::INT, 2))::INT) AS pixels
FROM v"""

DIGIT_IDX_SCAN_SQL = _VALID_SQL + """
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY digit_id, label, pixels) - 1)::BIGINT AS record,
       label,
       list_transform(range(octet_length(pixels)),
                      lambda i: ('0x' || substr(hex(pixels), (2 * i + 1)::INT, 2))::INT) AS pixels
FROM v"""

_FORWARD_SQL = _VALID_SQL + """,
     w AS (SELECT DISTINCT layer, unit, weights, bias FROM layer_weights),
     x AS (SELECT digit_id, split, label, md5(pixels::VARCHAR) AS r, i,
                  ('0x' || substr(hex(pixels), (2 * i + 1)::INT, 2))::INT / 256.0 AS v
           FROM v, range(784) t(i) WHERE octet_length(pixels) = 784),
     h1 AS (SELECT x.digit_id, x.split, x.label, x.r, w.unit AS u,
                   greatest(sum(x.v * w.weights[x.i + 1]) + any_value(w.bias), 0) AS v
            FROM x JOIN w ON w.layer = 1 GROUP BY ALL),
     h2 AS (SELECT h1.digit_id, h1.split, h1.label, h1.r, w.unit AS u,
                   greatest(sum(h1.v * w.weights[h1.u + 1]) + any_value(w.bias), 0) AS v
            FROM h1 JOIN w ON w.layer = 2 GROUP BY ALL),
     z AS (SELECT h2.digit_id, h2.split, h2.label, h2.r, w.unit AS u, sum(h2.v * w.weights[h2.u + 1]) + any_value(w.bias) AS z
           FROM h2 JOIN w ON w.layer = 3 GROUP BY ALL),
     s AS (SELECT digit_id, split, label, r, list(z ORDER BY u) AS zs, max(z) AS zmax FROM z GROUP BY ALL),
     p AS (SELECT digit_id, split, label, zs,
                  list_transform(zs, lambda q: exp(q - zmax) / list_sum(list_transform(zs, lambda t: exp(t - zmax)))) AS probs,
                  (list_position(zs, zmax) - 1)::INT AS top_class
           FROM s)
"""

DIGIT_DENSE_FORWARD_SQL = _FORWARD_SQL + """
SELECT digit_id, split, label, probs, top_class, list_max(probs) AS top_prob FROM p"""

DIGIT_CONFUSION_COUNTS_SQL = _FORWARD_SQL + """
SELECT label, top_class AS predicted, count(*) AS n FROM p WHERE split = 'validation' GROUP BY ALL"""
