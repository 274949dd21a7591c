"""Harmonic packing of tokenised documents into sequences of one length."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.bpe import SPLIT_PATTERN, read_ranks
from sextant.llm.chunks import ChunkEncoder
from sextant.session import shared_dir, ship_package

PIECE = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]


def fixed_counts(capacity: int) -> list[int]:
    """How many pieces a bin of each class holds: 1 to 16 one by one, then in steps of about an eighth."""
    counts = [1]
    while (more := max(counts[-1] + 1, counts[-1] * 9 // 8)) <= capacity:
        counts.append(more)
    return counts


def cut(n_tokens: int, capacity: int, least: int) -> list[int]:
    """Cut a document into pieces: full bins first, then whole fractions of a bin, and a rest below `least` tokens."""
    pieces = [capacity] * (n_tokens // capacity)
    rest = n_tokens % capacity
    while rest >= least:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return pieces + [rest] * (rest > 0)


class Bins:
    """Open bins, one per class. A class takes pieces up to capacity / count tokens, always `count` of them per bin."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.counts, self.next_id = capacity, fixed_counts(capacity), first_id
        self.open: dict[int, list[dict]] = {}

    def add(self, piece: dict) -> list[dict]:
        """Put a piece into its class's bin; returns the bin's pieces if that fills it."""
        count = self.counts[bisect_right(self.counts, self.capacity // piece["length"]) - 1]
        held = self.open.setdefault(count, [])
        held.append(piece)
        return self.close(self.open.pop(count)) if len(held) == count else []

    def close(self, pieces: list[dict]) -> list[dict]:
        offset = 0
        for piece in pieces:
            piece["sequence_id"], piece["offset"] = self.next_id, offset
            offset += piece["length"]
        self.next_id += 1
        return pieces


def table(pieces: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(pieces, schema)


def pack(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1, least_cut: int = 96) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Each text's ids are followed by end_id. Returns one row per piece: doc_id;
    start, the document's ids before it; length; doc_tokens; ids, as little-endian
    unsigned 32-bit integers; sequence_id; and offset within the sequence.

    A piece belongs to the class of the fraction of a bin that it nearly fills,
    and a bin takes a fixed number of pieces of one class. So each task fills
    bins on its own. What is left in open bins at the end of the tasks is packed
    again, class by class; the last open bins, at most one per class, are then
    merged. The number of classes depends on the capacity alone.

    Null and empty texts consist of end_id. Rows that repeat a doc_id are packed
    as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    layout = f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    end = end_id.to_bytes(4, "little")

    def fill(level: int, pieces: Iterator[dict], schema: pa.Schema, merge: bool = False) -> Iterator[pa.RecordBatch]:
        # Ids are unique: the level and the task are in the high bits, and a retried task gives the same ones again.
        bins = Bins(capacity, (level << 60) + (TaskContext.get().partitionId() << 36))
        out = []
        for piece in pieces:
            out += bins.add(piece)
            if len(out) >= 1000:
                yield table(out, schema)
                out = []
        left = [piece for held in bins.open.values() for piece in held]
        while merge and left:
            room, taken = capacity, []
            for piece in sorted(left, key=lambda p: -p["length"]):
                if piece["length"] <= room:
                    taken.append(piece)
                    room -= piece["length"]
            chosen = set(map(id, taken))
            left = [piece for piece in left if id(piece) not in chosen]
            out += bins.close(taken)
        yield table(out + left, schema)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        encoder = ChunkEncoder(library.encode_ordinary)

        def pieces(batch: pa.RecordBatch) -> Iterator[dict]:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids, start = encoder.text_ids(text or "") + end, 0
                    for length in cut(len(ids) // 4, capacity, least_cut):
                        yield {"doc_id": doc_id, "start": start, "length": length, "doc_tokens": len(ids) // 4,
                               "ids": ids[4 * start:4 * (start + length)]}
                        start += length

        for head in batches:
            schema = pa.schema([head.schema.field(0), *((c, pa.int64()) for c in PIECE[1:4]), ("ids", pa.binary()),
                                *((c, pa.int64()) for c in PIECE[5:])])
            yield from fill(0, (piece for batch in chain([head], batches) for piece in pieces(batch)), schema)

    def again(level: int, merge: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for head in batches:
                left = (piece for batch in chain([head], batches) for piece in batch.to_pylist())
                yield from fill(level, left, head.schema, merge)
        return run

    def written(df: DataFrame) -> DataFrame:
        path = shared_dir(spark, "packed")
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    packed = written(docs.select("doc_id", docs["text"].cast("string")).mapInArrow(first, layout))
    room = F.lit(capacity) / F.col("length")
    size_class = F.array_max(F.filter(F.array(*map(F.lit, fixed_counts(capacity))), lambda count: count <= room))
    refilled = written(packed.filter("sequence_id is null").repartition(size_class).mapInArrow(again(1, False), layout))
    merged = refilled.filter("sequence_id is null").repartition(1).mapInArrow(again(2, True), layout)
    return packed.filter("sequence_id is not null").unionByName(refilled.filter("sequence_id is not null")).unionByName(merged)
