"""Sharding by proportional stratified interleaving: every shard holds the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.text import filled
from sextant.session import materialize


def running_position(rows: DataFrame, group: str, order: list[str], slice_col: str) -> DataFrame:
    """Add position, a gapless rank from 0 within `group` by (slice_col, *order).

    Slices must follow the order and be small: rows are ranked slice by slice, and
    the slices' sizes, a small table, give each slice its first position. So no
    task ranks a whole group, however many rows the group holds.
    """
    sizes = rows.groupBy(group, slice_col).agg(F.count("*").alias("n_slice"))
    before = Window.partitionBy(group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(group, slice_col, F.coalesce(F.sum("n_slice").over(before), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy(group, slice_col).orderBy(*order))
    return (rows.withColumn("rank", rank).join(first, [group, slice_col])
            .withColumn("position", F.col("first") + F.col("rank") - 1).drop("first", "rank"))


def slice_of(fraction: Column, slices: int) -> Column:
    """Number of the equal slice of [0, 1] that a fraction falls into."""
    return F.least(F.floor(fraction * slices), F.lit(slices - 1))


def mixture_shards(docs: DataFrame, n_shards: int, seed: int = 17, slice_rows: int = 20_000) -> DataFrame:
    """Deal documents into shards so that each has the corpus's mixture of sources, row counts at most one apart.

    Rows are put in a seeded random order within their source and get the fraction
    of the source that lies before them. Sorted by that fraction, any stretch of
    the corpus holds every source in proportion, so the sorted rows are cut into
    n_shards equal stretches. Returns doc_id, size (UTF-8 bytes of the text plus
    16 for the record), text_crc32, shard, and slot, gapless from 0 in each shard.

    Null sources form one source; null texts count as empty. Rows that repeat a
    doc_id are dealt as rows of their own. With fewer rows than shards, some
    shards stay empty. Other columns are ignored.
    """
    n = docs.count()
    slices = max(1, -(-n // slice_rows))
    shuffled = materialize(docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("stratum"),
        (F.octet_length(filled(F.col("text"))) + 16).cast("long").alias("size"),
        F.crc32(filled(F.col("text"))).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"))
        .withColumn("part", slice_of(F.col("lot") / F.lit(2.0**64) + 0.5, slices)))
    totals = shuffled.groupBy("stratum").agg(F.count("*").alias("n_stratum"))
    order = ["lot", "doc_id", "text_crc32"]
    ranked = (running_position(shuffled, "stratum", order, "part").join(totals, "stratum")
              .withColumn("fraction", (F.col("position") + 0.5) / F.col("n_stratum"))
              .select("doc_id", "size", "text_crc32", "stratum", "lot", "fraction",
                      slice_of(F.col("fraction"), slices).alias("stretch"), F.lit(0).alias("corpus")))
    placed = running_position(materialize(ranked), "corpus", ["fraction", "stratum", *order], "stretch")
    cut = placed.withColumn("shard", F.expr(f"int(position * {n_shards} div {max(n, 1)})"))
    start = F.expr(f"(shard * {n}L + {n_shards - 1}) div {n_shards}")
    return cut.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - start).alias("slot"))
