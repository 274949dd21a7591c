"""Jobs over a folder of tables: each applies one corpus operator and adds the digests that identify its output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.bitslices import top_k
from sextant.llm.encoding import encode_texts
from sextant.llm.exact import exact_duplicates
from sextant.llm.language import held_out, identify_languages, language_samples
from sextant.llm.licenses import find_licenses, train_licenses
from sextant.llm.packing import pack
from sextant.llm.phrases import collocations
from sextant.llm.quality import quality_rules
from sextant.llm.secrets import BASE_RULES, FORMAT_RULES, find_secrets, spelled
from sextant.llm.shards import mixture_shards
from sextant.llm.similarity import similarity_classes
from sextant.llm.vectors import fixed_point
from sextant.llm.whitening import fit_whitening, identity_error, whiten
from sextant.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, with the digest of its normalised text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), digest=True)


def shard_by_mixture(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard and slot; shards hold equal numbers of rows."""
    return (mixture_shards(read_table(spark, data_dir, "documents"), n_shards)
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets as spans, with counts and a digest of those that the base rules find."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, BASE_RULES + FORMAT_RULES)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(spelled(base), 256).alias("base_sha256"),
                        spelled(F.col("secrets")).alias("spans"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks, decode=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return pack(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs, samples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies: a Jaccard similarity of 0.9 over shingles of three words."""
    return similarity_classes(read_table(spark, data_dir, "documents"), width=3, percent=90)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices: how many, and the families they name."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs, train_licenses(docs))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_distinct("notices.family"), ",").alias("families"), "notices")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows, by integer inner product, to every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 1024).alias("x"))
    return top_k(vectors, "x", F.col("vec_id") % 100 == 0)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 strongest components, with the fit's own measures."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    model = fit_whitening(vectors, "x")
    rows = whiten(vectors, "x", model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, "x", model)).alias("identity_error"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read_table(spark, data_dir, "documents"))
