"""Digit records: validation, a dense network scored in Arrow batches, and data-parallel SGD.

Pixels stay binary until they reach a Python worker, where a whole Arrow batch
becomes one NumPy matrix. Network weights are model state of fixed size (not
data): they travel to executors as a broadcast variable, are unpacked once per
Python worker and reused for every batch.

Training follows parallelised SGD: each epoch, every shard runs mini-batch SGD
with momentum over its own rows in a seeded order, starting from the current
weights; the shards' weights and velocities are then averaged, weighted by
their row counts. Only the S shard results (each the size of the model) reach
the driver, and a retried task recomputes exactly the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.session import ship_package

LAYER_SIZES = (784, 128, 64, 10)
PIXEL_SCALE = 256.0


def record_id() -> Column:
    """A key for one distinct digit record (a digit_id may carry several records)."""
    return F.xxhash64("digit_id", "split", "label", "n_rows", "n_cols", "pixels", "source_file")


def split_records(digits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) over distinct records; quarantine carries a reason."""
    distinct = digits.distinct()
    reason = (F.when((F.col("n_rows") <= 0) | (F.col("n_cols") <= 0), "bad shape")
              .when(F.length("pixels") != F.col("n_rows").cast("bigint") * F.col("n_cols"), "byte count")
              )
    tagged = distinct.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def unsigned_pixels(df: DataFrame, col: str = "pixels") -> DataFrame:
    """Replace binary `col` by array<int> of its unsigned byte values (0xC8 is 200, never -56).

    Works on whole Arrow batches: the binary column's offsets and data buffer
    become a list array's offsets and values without touching single rows.
    """
    import pyarrow as pa
    ship_package(df.sparkSession)
    names = df.columns
    pos = names.index(col)

    def convert(batches):
        for rb in batches:
            arr = rb.column(pos)
            if arr.null_count:
                raise ValueError(f"null {col}")
            offsets = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset:arr.offset + len(arr) + 1]
            data = np.frombuffer(arr.buffers()[2], dtype=np.uint8) if arr.buffers()[2] is not None \
                else np.zeros(0, np.uint8)
            values = data[offsets[0]:offsets[-1]].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(values))
            cols = list(rb.columns)
            cols[pos] = lists
            yield pa.RecordBatch.from_arrays(cols, names=names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != col else f"`{col}` array<int>"
              for f in df.schema.fields]
    return df.mapInArrow(convert, ", ".join(fields))


# Network maths ------------------------------------------------------------------

@dataclass
class DenseNet:
    """Weights W[l] of shape (out, in) and biases b[l], for dense layers with ReLU between them."""

    weights: list
    biases: list

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = x
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            h = h @ w.T + b
            if i < len(self.weights) - 1:
                h = np.maximum(h, 0.0)
        return h

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(self.weights, self.biases)])

    @property
    def sizes(self) -> list[int]:
        """Number of inputs, then of each layer's outputs."""
        return [self.weights[0].shape[1], *(len(w) for w in self.weights)]

    @classmethod
    def from_flat(cls, v: np.ndarray, sizes: Sequence[int] = LAYER_SIZES) -> DenseNet:
        ws, bs, k = [], [], 0
        for i in range(len(sizes) - 1):
            n_in, n_out = sizes[i], sizes[i + 1]
            ws.append(v[k:k + n_in * n_out].reshape(n_out, n_in))
            k += n_in * n_out
            bs.append(v[k:k + n_out])
            k += n_out
        return cls(ws, bs)

    @classmethod
    def initial(cls, seed: int, sizes: Sequence[int] = LAYER_SIZES) -> DenseNet:
        rng = np.random.default_rng(seed)
        ws = [rng.uniform(-1, 1, (sizes[i + 1], sizes[i])) * np.sqrt(6.0 / (sizes[i] + sizes[i + 1]))
              for i in range(len(sizes) - 1)]
        return cls(ws, [np.zeros(s) for s in sizes[1:]])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def pixels_matrix(col: pd.Series, width: int = LAYER_SIZES[0]) -> np.ndarray:
    buf = b"".join(col.tolist())
    return np.frombuffer(buf, dtype=np.uint8).reshape(-1, width).astype(np.float64) / PIXEL_SCALE


def network_from_table(layer_weights: DataFrame, sizes: Sequence[int] | None = None) -> DenseNet:
    """Build the network from a (layer, unit, weights, bias) table of fixed size; copies collapse.

    Layer sizes are read from the table when not given: layer L has as many
    inputs as each of its weight lists and as many outputs as it has units.
    """
    rows = layer_weights.select("layer", "unit", "weights", "bias").distinct().collect()
    if sizes is None:
        layers = sorted({int(r["layer"]) for r in rows})
        first = next(r for r in rows if int(r["layer"]) == layers[0])
        sizes = [len(first["weights"])] + [1 + max(int(r["unit"]) for r in rows if int(r["layer"]) == L)
                                           for L in layers]
    ws = [np.zeros((sizes[i + 1], sizes[i])) for i in range(len(sizes) - 1)]
    bs = [np.zeros(s) for s in sizes[1:]]
    for r in rows:
        layer, unit = int(r["layer"]) - 1, int(r["unit"])
        ws[layer][unit, :] = np.asarray(r["weights"], dtype=np.float64)
        bs[layer][unit] = float(r["bias"])
    return DenseNet(ws, bs)


def network_table(spark: SparkSession, net: DenseNet) -> DataFrame:
    rows = [(li + 1, u, [float(x) for x in w[u]], float(b[u]))
            for li, (w, b) in enumerate(zip(net.weights, net.biases)) for u in range(w.shape[0])]
    return spark.createDataFrame(rows, "layer int, unit int, weights array<double>, bias double")


SCORE_SCHEMA = "digit_id bigint, split string, label int, probs array<double>, top_class int, top_prob double"


def dense_forward(records: DataFrame, net: DenseNet, keep: Sequence[str] = ("digit_id", "split", "label"),
                  schema: str = SCORE_SCHEMA) -> DataFrame:
    """Class probabilities and the top class of each record with as many pixels as the network has inputs, in Arrow batches.

    top_class is the index of the largest logit, the lowest index on a tie.
    """
    spark = records.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(net.flat())
    sizes = net.sizes
    keep = list(keep)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = DenseNet.from_flat(bc.value, sizes)
        for pdf in batches:
            if pdf.empty:
                continue
            z = model.logits(pixels_matrix(pdf["pixels"], sizes[0]))
            p = softmax(z)
            top = z.argmax(axis=1)
            out = pdf[keep].copy()
            out["probs"] = list(p)
            out["top_class"] = top.astype(np.int32)
            out["top_prob"] = p[np.arange(len(p)), top]
            yield out

    sized = records.where(F.length("pixels") == sizes[0]).select(*keep, "pixels")
    return sized.mapInPandas(score, schema)


# Training -----------------------------------------------------------------------

def _sgd_step(net: DenseNet, vel: list, x: np.ndarray, y: np.ndarray, lr: float, momentum: float,
              decay: float) -> None:
    acts = [x]
    h = x
    for i, (w, b) in enumerate(zip(net.weights, net.biases)):
        h = h @ w.T + b
        if i < len(net.weights) - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    p = softmax(acts[-1])
    grad = p
    grad[np.arange(len(y)), y] -= 1.0
    grad /= len(y)
    params = []
    for i in range(len(net.weights) - 1, -1, -1):
        gw = grad.T @ acts[i]
        gb = grad.sum(axis=0)
        if i > 0:
            grad = (grad @ net.weights[i]) * (acts[i] > 0)
        params.append((i, gw, gb))
    for i, gw, gb in params:
        vw, vb = vel[2 * i], vel[2 * i + 1]
        vw *= momentum
        vw -= lr * (gw + decay * net.weights[i])
        vb *= momentum
        vb -= lr * gb
        net.weights[i] += vw
        net.biases[i] += vb


TRAIN_SCHEMA = "shard int, n bigint, params array<double>"


def sgd_epoch(shards: DataFrame, net: DenseNet, velocity: np.ndarray, lr: float, momentum: float,
              decay: float, batch: int) -> DataFrame:
    """One epoch of SGD per shard; one row per shard with its row count and packed (weights, velocity).

    `shards` must be partitioned by shard and sorted by (shard, order) within partitions.
    """
    ship_package(shards.sparkSession)
    bc = shards.sparkSession.sparkContext.broadcast(np.concatenate([net.flat(), velocity]))
    sizes = net.sizes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = bc.value
        half = len(packed) // 2
        state: dict = {}
        pending: dict = {}

        def start(shard: int):
            model = DenseNet.from_flat(packed[:half].copy(), sizes)
            v = DenseNet.from_flat(packed[half:].copy(), sizes)
            vel = [a for pair in zip(v.weights, v.biases) for a in pair]
            return {"net": model, "vel": vel, "n": 0}

        def step(st, x, y):
            _sgd_step(st["net"], st["vel"], x, y, lr, momentum, decay)
            st["n"] += len(y)

        for pdf in batches:
            for shard, part in pdf.groupby("shard", sort=False):
                st = state.setdefault(int(shard), start(int(shard)))
                x = pixels_matrix(part["pixels"], sizes[0])
                y = part["label"].to_numpy(dtype=np.int64)
                px, py = pending.get(int(shard), (None, None))
                if px is not None:
                    x, y = np.vstack([px, x]), np.concatenate([py, y])
                full = (len(y) // batch) * batch
                for k in range(0, full, batch):
                    step(st, x[k:k + batch], y[k:k + batch])
                pending[int(shard)] = (x[full:], y[full:]) if full < len(y) else (None, None)
        rows = []
        for shard, st in state.items():
            px, py = pending.get(shard, (None, None))
            if px is not None and len(py):
                step(st, px, py)
            v = DenseNet([st["vel"][2 * i] for i in range(len(sizes) - 1)],
                         [st["vel"][2 * i + 1] for i in range(len(sizes) - 1)])
            rows.append((shard, st["n"], np.concatenate([st["net"].flat(), v.flat()])))
        if rows:
            yield pd.DataFrame({"shard": [r[0] for r in rows], "n": [r[1] for r in rows],
                                "params": [r[2] for r in rows]})

    return shards.select("shard", "label", "pixels").mapInPandas(run, TRAIN_SCHEMA)


def average_shards(results: list, sizes: Sequence[int] = LAYER_SIZES) -> tuple[DenseNet, np.ndarray, int]:
    """Row-weighted average of the shards' packed (weights, velocity)."""
    total = sum(r["n"] for r in results)
    acc = sum(np.asarray(r["params"]) * r["n"] for r in results) / total
    half = len(acc) // 2
    return DenseNet.from_flat(acc[:half], sizes), acc[half:], total
