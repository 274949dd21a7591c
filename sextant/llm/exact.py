"""Exact deduplication by progressive refinement: length, then a prefix hash, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.text import single_spaced
from sextant.session import materialize


def exact_duplicates(docs: DataFrame, prefix_chars: int = 256, digest: bool = False) -> DataFrame:
    """Find documents whose texts are equal once runs of white space count as one space.

    Returns one row per input row: doc_id; keep_id, the smallest doc_id among the
    equal texts; group_size, their number of rows; kept, whether this row stays.
    With digest, text_sha256 of every normalised text is added.

    A first aggregate counts rows per length and prefix hash. Only texts that share
    both with another row are hashed whole; a group of copies of any size is
    summed up inside each task before it is shuffled, and never sits in one task.

    Null texts count as empty and equal each other. If rows repeat a doc_id and its
    text, all of them carry that id and count towards group_size. An empty table
    gives an empty result; other columns are ignored.
    """
    keyed = (docs.select("doc_id", single_spaced(F.col("text")).alias("body"))
             .select("doc_id", "body", F.octet_length("body").alias("n_bytes"),
                     F.xxhash64(F.substring("body", 1, prefix_chars)).alias("prefix")))
    shared = (keyed.groupBy("n_bytes", "prefix").agg(F.count("*").alias("n"))
              .filter("n > 1").select("n_bytes", "prefix", F.lit(True).alias("shared")))
    whole = F.sha2("body", 256)
    hashed = materialize(
        keyed.join(shared, ["n_bytes", "prefix"], "left")
        .select("doc_id", F.coalesce("shared", F.lit(False)).alias("shared"),
                (whole if digest else F.when(F.col("shared"), whole)).alias("text_sha256")))
    groups = (hashed.filter("shared").groupBy("text_sha256")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    out = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept")]
    out += ["text_sha256"] if digest else []
    alone = hashed.filter("not shared").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return hashed.filter("shared").join(groups, "text_sha256").select(out).unionByName(alone.select(out))
