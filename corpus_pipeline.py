"""Prepare a corpus for training: drop poor documents and copies, remove secrets, and pack what is left.

Each stage takes (spark, docs, data_dir) and returns a table, which is written and
read again as the next stage's docs. The first stage gives every row a row_id, since
a doc_id can be null or stand on several rows; the others decide by it. All but the
last return the columns of documents and row_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.exact import exact_duplicates
from sextant.llm.jobs import tokenizer_file
from sextant.llm.packing import pack
from sextant.llm.quality import quality_rules
from sextant.llm.secrets import BASE_RULES, FORMAT_RULES, redact
from sextant.llm.similarity import similarity_classes
from sextant.session import materialize, shared_dir
from sextant.sources.tables import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique row_id, written once so that each row keeps its own."""
    path = shared_dir(spark, "numbered")
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with row_id in place of doc_id, for operators that tell documents apart by doc_id."""
    return docs.withColumn("doc_id", F.col("row_id"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row_id isn't among the dropped ones."""
    return docs.join(dropped.select("row_id"), "row_id", "left_anti").select(docs.columns)


def first_of_each(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Keep one row of each group of copies: the one with the smallest doc_id, or any if all are null.

    copies has a row (row_id, head) for every member of a group but its head, which is a row_id too.
    """
    copies = materialize(copies)
    heads = copies.select(F.col("head").alias("row_id"), "head").distinct()
    members = materialize(copies.unionByName(heads).join(docs.select("row_id", "doc_id"), "row_id"))
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")
    first = members.groupBy("head").agg(F.min(place).alias("first")).select("first.row_id")
    return without(docs, members.join(first, "row_id", "left_anti"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number the rows and drop documents that fail the quality rules of their language and source."""
    docs = numbered(spark, docs)
    return without(docs, quality_rules(by_row(docs)).filter("not kept").select(F.col("doc_id").alias("row_id")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    return first_of_each(docs, exact_duplicates(by_row(docs)).filter("not kept").select(
        F.col("doc_id").alias("row_id"), F.col("keep_id").alias("head")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of documents linked by a similarity of 0.8 over shingles of five words."""
    return first_of_each(docs, similarity_classes(by_row(docs), width=5, percent=80).filter("doc_id != component_id").select(
        F.col("doc_id").alias("row_id"), F.col("component_id").alias("head")))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind; all documents stay."""
    own = docs.withColumnsRenamed({"doc_id": "given_id", "row_id": "doc_id"})
    return redact(own, BASE_RULES + FORMAT_RULES).withColumnsRenamed({"doc_id": "row_id", "given_id": "doc_id"})


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.tiktoken", None))


STAGES = [
    ("quality rules", keep_good),
    ("exact deduplication", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("secret removal", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
