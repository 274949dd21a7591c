"""Exact top-k search by inner product over a bit-sliced index.

The index keeps one bitmap per attribute and binary digit, with one bit per row. A
query's scores for all rows of a chunk are the sum of its weights' binary digits times
those bitmaps, added up with bitmap arithmetic; the sum is bit-sliced too. The highest
rows are then picked from the most significant slice downward.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.vectors import matrix, usual_width
from sextant.session import shared_dir, ship_package

Batches = Iterator[pa.RecordBatch]
CHUNK_ROWS = 1 << 14
INDEX = "part int, chunk long, ids binary, lows array<long>, slices binary, place int, vec_id long, weights array<long>"


def add_slices(addends: list[np.ndarray]) -> list[np.ndarray]:
    """Add up numbers given as bitmaps: addends[i] is a stack of bitmaps worth 2**i each. Returns one bitmap per digit.

    Full adders turn three bitmaps into one of the same worth and one of twice the worth.
    """
    total, carries = [], []
    while len(total) < len(addends) or carries:
        stack = np.concatenate(addends[len(total):len(total) + 1] + carries) if carries else addends[len(total)]
        carries = []
        while len(stack) > 1:
            third = max(len(stack) // 3, 1)
            a, b = stack[:third], stack[third:2 * third]
            either = a ^ b
            if len(stack) == 2:
                carries.append(a & b)
                stack = either
                break
            c = stack[2 * third:3 * third]
            carries.append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * third:]])
        total.append(stack[0] if len(stack) else np.zeros(stack.shape[1], np.uint64))
    return total


class Chunk:
    """Up to CHUNK_ROWS rows of the index, in the order of their ids. Entries are stored as their distance from the attribute's lowest."""

    def __init__(self, ids: bytes, lows: list[int], slices: bytes):
        self.ids, self.lows = np.frombuffer(ids, np.int64), np.array(lows)
        words = -(-len(self.ids) // 64)
        planes = np.frombuffer(slices, np.uint64).reshape(len(lows), -1, words)
        self.digits = planes.shape[1]
        self.both = np.stack([planes, ~planes]).reshape(-1, words)  # the second half serves negative digits

    @staticmethod
    def build(ids: np.ndarray, x: np.ndarray) -> dict:
        lows = x.min(0)
        above = np.zeros((-(-len(ids) // 64) * 64, x.shape[1]), np.int64)
        above[:len(ids)] = x - lows
        digits = max(int(above.max()).bit_length(), 1)
        planes = np.stack([np.packbits((above.T >> i & 1).astype(np.uint8), axis=1, bitorder="little") for i in range(digits)], axis=1)
        return {"ids": ids.tobytes(), "lows": lows.tolist(), "slices": planes.tobytes()}

    @cached_property
    def rows(self) -> np.ndarray:
        """A bitmap of the rows that exist."""
        bits = np.zeros(64 * self.both.shape[1], np.uint8)
        bits[:len(self.ids)] = 1
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def scores(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit-sliced inner products of all rows with the weights, and what to add to each of them."""
        half = weights >> 1  # digits of 1 and -1, no two of them side by side, so that few addends are left
        ones, lost = (weights + half) & (half ^ (weights + half)), half & (half ^ (weights + half))
        first = np.arange(len(weights)) * self.digits
        addends = []
        for worth in range(int(np.maximum(ones, lost).max()).bit_length() + self.digits - 1):
            places = [start[(signed >> worth - digit & 1) == 1] + digit for digit in range(min(self.digits, worth + 1))
                      for start, signed in ((first, ones), (first + len(self.both) // 2, lost))]
            addends.append(self.both[np.concatenate(places)])
        # A digit of -1 counts the distance from the highest entry that the slices can hold instead.
        return add_slices(addends), int(weights @ self.lows) - int(lost.sum()) * (2**self.digits - 1)

    def top(self, weights: np.ndarray, k: int, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k highest rows, of equal ones the smaller ids; `own` is the place of a row to leave out."""
        slices, base = self.scores(weights)
        sure, level = np.zeros_like(self.rows), self.rows.copy()
        if own is not None:
            level[own // 64] &= ~np.uint64(1 << own % 64)
        for bits in reversed(slices):
            more = sure | (level & bits)
            n = int(np.bitwise_count(more).sum())
            if n > k:
                level &= bits
            else:
                sure, level = more, level & ~bits
                if n == k:
                    break
        places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        chosen = places(sure)
        chosen = np.concatenate([chosen, places(level)[:k - len(chosen)]])  # the rest of them all have the boundary's score
        found = sum(((bits[chosen // 64] >> (chosen % 64).astype(np.uint64)).astype(np.int64) & 1) << i for i, bits in enumerate(slices))
        return self.ids[chosen], found + base


def build_index(vectors: DataFrame, column: str, queries: Column, width: int, parts: int) -> DataFrame:
    """The index and the queries in one written table, so that each query knows the place of its own row."""
    def build(batches: Batches) -> Batches:
        part, n_chunks, held = TaskContext.get().partitionId(), 0, []

        def chunks(table: pa.Table) -> Batches:
            nonlocal n_chunks
            table = table.sort_by("vec_id").combine_chunks()
            ids, x = table.column("vec_id").to_numpy(), matrix(table.column(column).combine_chunks(), width)
            asked = np.flatnonzero(table.column("asked").to_numpy())
            own = {"part": part, "chunk": (part << 32) + n_chunks}
            yield pa.RecordBatch.from_pylist([own | Chunk.build(ids, x)] + [
                own | {"place": int(i), "vec_id": int(ids[i]), "weights": x[i].tolist()} for i in asked], layout)
            n_chunks += 1

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= CHUNK_ROWS:
                table = pa.Table.from_batches(held)
                yield from chunks(table.slice(0, CHUNK_ROWS))
                held = table.slice(CHUNK_ROWS).to_batches()
        if any(b.num_rows for b in held):
            yield from chunks(pa.Table.from_batches(held))

    layout = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("ids", pa.binary()), ("lows", pa.list_(pa.int64())), ("slices", pa.binary()),
                        ("place", pa.int32()), ("vec_id", pa.int64()), ("weights", pa.list_(pa.int64()))])
    rows = vectors.filter((F.size(column) == width) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), column, F.coalesce(queries, F.lit(False)).alias("asked"))
    path = shared_dir(vectors.sparkSession, "bit-slices")
    rows.repartition(parts).mapInArrow(build, INDEX).write.option("compression", "zstd").parquet(path)
    return vectors.sparkSession.read.schema(INDEX).parquet(path)


def top_k(vectors: DataFrame, column: str, queries: Column, k: int = 10, part_rows: int = 1 << 18, tile_queries: int = 1 << 17) -> DataFrame:
    """For each row that `queries` holds for, the k rows of the table with the highest inner product.

    Vectors are whole numbers. Returns query_id, rank (from 1), vec_id and score; of equal
    scores the smaller vec_id comes first. A query's own row is no candidate, though
    other rows with its vec_id are, and each such row asks for itself. With fewer than
    k other rows, all are returned.

    A task takes the index of one part of the rows, part_rows at most, and tile_queries
    queries or about as many, which it reads one after another. Scores must fit 64
    bits. Null vectors, those of another length than the usual one and rows without a
    vec_id take no part; other columns are ignored, and an empty table gives an empty
    result.
    """
    ship_package(vectors.sparkSession)
    width, n = usual_width(vectors, column)
    parts = max(-(-n // part_rows), min(16, -(-n // 1024)), 1)
    index = build_index(vectors, column, queries, width, parts)
    asked = index.filter("place is not null")
    groups = max(-(-asked.count() // tile_queries), 1)
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    tiles = (index.filter("place is null").withColumn("group", each(groups))
             .unionByName(asked.withColumn("group", F.pmod(F.xxhash64("chunk", "place"), F.lit(groups)).cast("int")).withColumn("part", each(parts)))
             .withColumn("tile", F.col("part") * groups + F.col("group")))

    def search(batches: Batches) -> Batches:
        tile, held = None, {}
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if r["tile"] != tile:
                    tile, held = r["tile"], {}
                if r["place"] is None:
                    held[r["chunk"]] = Chunk(r["ids"], r["lows"], r["slices"])
                    continue
                for key, chunk in held.items():
                    ids, scores = chunk.top(np.array(r["weights"]), k, r["place"] if key == r["chunk"] else None)
                    found += [{"chunk": r["chunk"], "place": r["place"], "query_id": r["vec_id"], "vec_id": i, "score": s}
                              for i, s in zip(ids.tolist(), scores.tolist())]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("chunk", pa.int64()), ("place", pa.int32()), *(
                (c, pa.int64()) for c in ("query_id", "vec_id", "score"))]))

    best = Window.partitionBy("chunk", "place").orderBy(F.desc("score"), "vec_id")
    return (tiles.repartitionById(parts * groups, F.col("tile")).sortWithinPartitions("tile", F.col("place").isNotNull())
            .select("tile", "chunk", "ids", "lows", "slices", "place", "vec_id", "weights")
            .mapInArrow(search, "chunk long, place int, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
