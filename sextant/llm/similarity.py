"""Exact Jaccard join of documents over word shingles.

Similar sets share one of their rarest shingles and have similar sizes, so documents
meet in tiles: those with one rare shingle in common, in bands of similar size. In a
tile, hashed bitmaps bound how much two sets can overlap, and sorted-array
intersection decides about the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.components import connected_components
from sextant.llm.shingles import Shingler, bitmap, overlap_size
from sextant.session import shared_dir, ship_package

BITS = 1024
SLICES = 64
EARLIER = 8
Batches = Iterator[pa.RecordBatch]


def written(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once and outlives its executors."""
    path = shared_dir(df.sparkSession, "similarity")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """In about how many documents each shingle occurs, as a table of counts by hash.

    All documents are counted. The table has 16 counters per document, at most 2**24:
    counters that shingles share only blur the order of rarity, which any order may be.
    """
    size = 1 << min(24, max(12, (16 * docs.count()).bit_length()))
    each = size // SLICES

    def count(batches: Batches) -> Batches:
        shingler, counts = Shingler(width), np.zeros(size, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                counts[(shingler(text.as_py()) % np.uint64(size)).astype(np.int64)] += 1
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(
            [counts[i * each:(i + 1) * each].tobytes() for i in range(SLICES)], pa.binary())})

    def add(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), np.uint32)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()), "counts": pa.array(
            [s.tobytes() for s in sums.values()], pa.binary())})

    layout = "slice int, counts binary"
    slices = docs.select("text").mapInArrow(count, layout).repartition("slice").mapInArrow(add, layout).collect()
    out = np.zeros(size, np.uint32)
    for r in slices:
        out[r["slice"] * each:(r["slice"] + 1) * each] = np.frombuffer(r["counts"], np.uint32)
    return out


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, node (a hash of the whole set), its rarest shingles and a bitmap.

    The rarest shingles are as many as a set may miss and still be similar, plus one.
    Equal sets are one node, and a task gives a node's shingles only once.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def sign(batches: Batches) -> Batches:
        import xxhash
        shingler, rarity, seen = Shingler(width), counts.value, set()
        for batch in batches:
            sizes, nodes, rare, marks = [], [], [], []
            for text in batch.column(1):
                s = shingler(text.as_py())
                node = xxhash.xxh64_intdigest(s.tobytes()) - 2**63 if len(s) else None
                sizes.append(len(s))
                nodes.append(node)
                if node is None or node in seen:
                    rare.append(None)
                    marks.append(None)
                    continue
                seen.add(node)
                rank = (rarity[(s % np.uint64(len(rarity))).astype(np.int64)].astype(np.uint64) << np.uint64(32)) | (s >> np.uint64(32))
                last = len(s) - -(-percent * len(s) // 100)
                rare.append(s[rank <= np.partition(rank, last)[last]].view(np.int64))
                marks.append(bitmap(s, BITS))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).cast(pa.int64()), "size": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                "rare": pa.array(rare, pa.list_(pa.int64())), "marks": pa.array(marks, pa.binary())})

    return written(docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, size long, node long, rare array<long>, marks binary"))


def size_bands(percent: int) -> Callable[[Batches], Batches]:
    """Keep the rows of tiles that hold several nodes, each with the hub of its size band: the band's smallest set.

    Rows come sorted by (tile, size, node). A band ends where sets are too large
    to be similar to its hub.
    """
    def run(batches: Batches) -> Batches:
        held, before = np.zeros((0, 3), np.int64), None
        tile = hub = hub_size = None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            rows = held if batch is None else np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            rows = rows[np.append(True, np.any(rows[1:] != rows[:-1], axis=1))] if len(rows) else rows
            if batch is not None:  # whether the last row is alone in its tile isn't known yet
                rows, held = rows[:-1], rows[-1:]
            if not len(rows):
                continue
            like_next = rows[1:, 0] == rows[:-1, 0]
            follows = batch is not None and held[0, 0] == rows[-1, 0]
            chosen = rows[np.append(like_next, follows) | np.append(before == rows[0, 0], like_next)]
            before, hubs = rows[-1, 0], []
            for key, size, node in chosen.tolist():
                if key != tile or 100 * hub_size < percent * size:
                    tile, hub, hub_size = key, node, size
                hubs.append(hub)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in chosen.T), pa.array(hubs, pa.int64())],
                                             ["tile", "size", "node", "hub"])
    return run


def bit_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def may_be_similar(size_a, size_b, marks_a, marks_b, percent: int) -> np.ndarray:
    """Whether two sets can still be similar: each bit that only one of them has is a shingle the other lacks."""
    most = np.minimum(size_a - np.bitwise_count(marks_a & ~marks_b).sum(-1, dtype=np.int64),
                      size_b - np.bitwise_count(marks_b & ~marks_a).sum(-1, dtype=np.int64))
    return (100 + percent) * most >= percent * (size_a + size_b)


def bounded(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs (a, b) whose bitmaps show that they overlap too little."""
    def run(batches: Batches) -> Batches:
        for b in batches:
            if b.num_rows:
                keep = may_be_similar(b.column(2).to_numpy(), b.column(3).to_numpy(), bit_rows(b.column(4)), bit_rows(b.column(5)), percent)
                yield b.select([0, 1]).filter(pa.array(keep))
    end = lambda x: nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("marks").alias(f"marks_{x}"))
    return (pairs.join(end("a"), "a").join(end("b"), "b").select("a", "b", "size_a", "size_b", "marks_a", "marks_b")
            .mapInArrow(run, "a long, b long"))


def similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar, by intersecting the sorted sets."""
    def run(batches: Batches) -> Batches:
        shingler, last, kept = Shingler(width), None, None
        for b in batches:
            links = []
            for one, other, text_one, text_other in zip(*(c.to_pylist() for c in b.columns)):
                if one != last:
                    last, kept = one, shingler(text_one)
                s = shingler(text_other)
                same = overlap_size(kept, s)
                links.append(100 * same >= percent * (len(kept) + len(s) - same))
            yield b.select([0, 1]).filter(pa.array(links, pa.bool_()))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "doc_id")
    texts = docs.select("doc_id", "text").join(ends, "doc_id").select("node", "text")
    end = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(end("b"), "b").join(end("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def across(percent: int, most_pairs: int = 100_000) -> Callable[[Batches], Batches]:
    """Pairs of nodes in different components that may be similar, tile by tile.

    Rows come sorted by (tile, low, high), the two blocks of a tile to compare. Each has
    the last of its node's tiles that come before this one: a pair that shares one of
    them is left to that tile, so that near copies aren't reported for every shingle.
    """
    def compare(rows: pa.Table, ends: np.ndarray) -> Batches:
        """Compare each row with the later ones of its group, which ends at ends[row], about most_pairs at a time."""
        low, high, block, size, node, component = (rows.column(i).to_numpy() for i in range(1, 7))
        marks, before = bit_rows(rows.column(7)), rows.column(8).combine_chunks()
        known = np.arange(EARLIER) < pc.list_value_length(before).to_numpy()[:, None]
        earlier = np.repeat(rows.column(0).to_numpy()[:, None], EARLIER, axis=1)  # no earlier tile is this one
        earlier[known] = before.flatten().to_numpy()
        partners = ends - np.arange(len(ends)) - 1
        total, start = np.cumsum(partners), 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(total, total[start] - partners[start] + most_pairs, "right")))
            n = partners[start:stop]
            i = np.repeat(np.arange(start, stop), n)
            j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
            start = stop
            for passes in (lambda: (component[i] != component[j]) & ((low[i] == high[i]) | (block[i] != block[j])),
                           lambda: 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j]),
                           lambda: may_be_similar(size[i], size[j], marks[i], marks[j], percent),
                           lambda: ~((earlier[i][:, :, None] == earlier[j][:, None]) & known[i][:, :, None]).any((1, 2))):
                kept = passes()
                i, j = i[kept], j[kept]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[i], node[j])), pa.array(np.maximum(node[i], node[j]))], ["a", "b"])

    def run(batches: Batches) -> Batches:
        held = None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            rows = pa.Table.from_batches([b for b in (*(held.to_batches() if held else ()), batch) if b]) if batch or held else None
            if rows is None:
                return
            rows = rows.combine_chunks()
            keys = np.stack([rows.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = np.append(np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1, rows.num_rows)
            if batch:  # the last group may go on
                cuts = cuts[:-1]
                held = rows.slice(cuts[-1] if len(cuts) else 0)
            if len(cuts):
                yield from compare(rows.slice(0, cuts[-1]), np.repeat(cuts, np.diff(cuts, prepend=0)))
    return run


def with_components(tiles: DataFrame, labels: DataFrame) -> DataFrame:
    return (tiles.select("tile", "size", "node").join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links; those found so far stand for their own links."""
    return connected_components(links.unionByName(labels.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def other_hubs(tiles: DataFrame, labels: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of one more hub per tile, drawn anew each turn, and the tile's nodes outside the hub's component."""
    rows = with_components(tiles, labels)
    hubs = rows.groupBy("tile").agg(F.max_by(F.struct("node", "size", "component"), F.xxhash64("node", F.lit(turn))).alias("hub"))
    return (rows.join(hubs, "tile").filter("component != hub.component")
            .filter(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
            .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())


def few_pairs_left(tiles: DataFrame, labels: DataFrame, per_row: int = 10) -> bool:
    """Whether comparing all sets of a tile across components takes at most per_row pairs per row of the tiles."""
    n = F.col("n").cast("double")
    parts = with_components(tiles, labels).groupBy("tile", "component").agg(F.count("*").alias("n"))
    left = (parts.groupBy("tile").agg(F.sum(n).alias("n"), F.sum(n * n).alias("inside"))
            .agg(F.sum(n * n - F.col("inside")) <= 2 * per_row * F.sum("n")).first()[0])
    return left is None or left


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80, more_hubs: int = 3, block_rows: int = 1000) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of `percent` or more over shingles of `width` words.

    Returns one row per input row: doc_id, n_shingles, and component_id, the
    smallest doc_id that links lead to. The grouping is exact: no link between
    different texts is missed.

    1. Documents meet in a tile for each of their rarest shingles. In a tile, each
       set is compared with the smallest set of its size band, not with all others.
    2. The links found make components. Where a tile holds several, another hub is
       tried, more_hubs times at most, unless few pairs are left to compare.
    3. Where a tile still holds several components, all sets are compared across
       them, in blocks of about block_rows.

    So a large group of near copies costs a few comparisons per copy. Equal sets
    are one node throughout. Fewer words than `width` form one shingle; null and
    blank texts have none, and are linked with nothing. doc_id must identify the
    text: rows that repeat both are one document. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    signed = signatures(docs, width, percent)
    nodes = written(signed.filter("marks is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("marks").alias("marks"), F.first("rare").alias("rare")))
    tiles = written(signed.select(F.explode("rare").alias("tile"), "size", "node").repartition("tile")
                    .sortWithinPartitions("tile", "size", "node")
                    .mapInArrow(size_bands(percent), "tile long, size long, node long, hub long"))
    near = tiles.filter("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = written(similar(written(bounded(near, nodes, percent)), docs, nodes, width, percent))

    labels = connected_components(links)
    for turn in range(more_hubs):
        if few_pairs_left(tiles, labels):
            break
        found = written(similar(written(bounded(other_hubs(tiles, labels, percent, turn), nodes, percent)), docs, nodes, width, percent))
        if found.isEmpty():
            break
        labels = merged(labels, found)

    labelled = with_components(tiles, labels)
    mixed = (labelled.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .filter("low != high").select("tile", F.ceil(F.col("n") / block_rows).alias("blocks")))
    place = F.array_position("rare", F.col("tile")).cast("int")
    blocks = (labelled.join(mixed, "tile").join(nodes.select("node", "marks", "rare"), "node")
              .withColumn("before", F.slice("rare", F.greatest(place - EARLIER, F.lit(1)), F.least(place - 1, F.lit(EARLIER))))
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "size", "node", "component", "marks", "before"))
    rest = (blocks.repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high")
            .mapInArrow(across(percent), "a long, b long").distinct())
    rest = written(rest.join(near, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        labels = merged(labels, written(similar(rest, docs, nodes, width, percent)))

    classes = (signed.select("doc_id", F.col("size").alias("n_shingles"), "node")
               .join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = classes.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (classes.join(first, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
