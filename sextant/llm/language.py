"""Language identification by compression: text is shortest with the dictionary of its own language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.session import ship_package

SEPARATORS = re.compile(r"[^\w\s]+")

#: Matches of 4 bytes are short enough for word parts, which tell languages apart in little text.
CODING = {"window_log": 17, "hash_log": 16, "chain_log": 16, "search_log": 3, "min_match": 4, "target_length": 8,
          "strategy": zstandard.STRATEGY_LAZY, "write_content_size": 0, "write_dict_id": 0}


def plain(text: str) -> bytes:
    """The text in lower case without punctuation, which says little about the language."""
    return SEPARATORS.sub(" ", text.lower()).encode()


def language_samples(labelled: DataFrame, docs_per_lang: int = 40, chars_per_doc: int = 1000) -> dict[str, bytes]:
    """Raw dictionary content per language: the first characters of about docs_per_lang labelled documents each.

    Both parameters bound the sample, whatever the size of the table. Documents
    are picked by a hash of their id. Texts under 100 characters are passed over
    unless a language has too few longer ones; up to ten of them then stand in for
    each that is missing. The counts, one row per language, are broadcast, so that
    no text is shuffled before it is picked.
    """
    usable = labelled.filter("lang is not null and length(text) > 0").withColumn("short", F.length("text") < 100)
    counts = usable.groupBy("lang").agg(F.count_if(~F.col("short")).alias("n_long"), F.count_if("short").alias("n_short"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1_000_000)) / 1_000_000
    missing = F.greatest(docs_per_lang - F.col("n_long"), F.lit(0))
    chosen = F.when(F.col("short"), share * F.col("n_short") < 10 * missing).otherwise(share * F.col("n_long") < docs_per_lang)
    picked = (usable.join(F.broadcast(counts), "lang").filter(chosen)
              .select("lang", "short", "doc_id", F.substring("text", 1, chars_per_doc).alias("text"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("short", "doc_id", "text"))).alias("docs")))
    most = lambda docs: 2 * docs_per_lang * (10 if docs[-1]["short"] else 1)
    return {r["lang"]: plain("\n".join(d["text"] for d in r["docs"][:most(r["docs"])])) for r in picked.collect()}


def identify_languages(docs: DataFrame, samples: dict[str, bytes], narrow: float = 0.01, block_bytes: int = 4096) -> DataFrame:
    """Predict each document's language from its text alone.

    The whole text is compressed block by block with every language's dictionary,
    so a long text can't become its own dictionary; the language with the
    smallest sum wins, at equal sums the first by name. Returns doc_id, lang_pred,
    score and accepted. The margin is how much shorter the best encoding is than
    the next one; a margin of `narrow` gives score 0.5, and predictions below that
    are not accepted.

    Null texts and texts without any letter are `und` with score 0, as are all
    texts if samples is empty. With a single language the score is 1. Rows that
    repeat a doc_id are predicted each on its own; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dict(sorted(samples.items())))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, coding = {}, zstandard.ZstdCompressionParameters(**CODING)
        for lang, content in shared.value.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=coding)
            coders[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=coding)

        def one(text: str | None) -> tuple[str, float]:
            if not coders or not text or not any(map(str.isalpha, text)):
                return "und", 0.0
            raw = plain(text)
            blocks = [raw[i:i + block_bytes] for i in range(0, len(raw), block_bytes)]
            sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())
            if len(sizes) == 1:
                return sizes[0][1], 1.0
            return sizes[0][1], 1 - 0.5 ** ((1 - sizes[0][0] / sizes[1][0]) / narrow)

        for batch in batches:
            found = [one(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64()),
                "accepted": pa.array([score >= 0.5 for _, score in found], pa.bool_())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: those whose id's checksum is a multiple of `folds`."""
    return F.crc32(doc_id.cast("string")) % folds == 0
