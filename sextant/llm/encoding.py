"""Encode documents with byte-level BPE and decode them again."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sextant.llm.bpe import SPLIT_PATTERN, Transducer, compile_merges, decode_stream, read_ranks
from sextant.llm.chunks import ChunkEncoder
from sextant.session import ship_package


@lru_cache(maxsize=1)
def encoder_for(merges: Broadcast) -> ChunkEncoder:
    """The encoder of this worker process; its tables stay warm from one task to the next."""
    transducer, split = Transducer(merges.value), regex.compile(SPLIT_PATTERN)
    return ChunkEncoder(lambda text: [i for part in split.findall(text) for i in transducer.encode(part.encode())])


def encode_texts(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Encode every whole text by a rank file, without special tokens.

    Returns one row per input row: doc_id and ids, the token ids as little-endian
    unsigned 32-bit integers. With decode, `decoded` is the text read back from
    the ids. Null and empty texts have no ids. Rows that repeat a doc_id are
    encoded each on its own; other columns are ignored.

    The compiled vocabulary, whose size doesn't depend on the data, is broadcast.
    Each task works through its rows one by one with tables of bounded size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    merges = spark.sparkContext.broadcast(compile_merges(read_ranks(ranks_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(merges)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.text_ids(text or "") for text in part.column(1).to_pylist()]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(["".join(decode_stream(np.frombuffer(x, "<u4").tolist(), merges.value.tokens))
                                                   for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        encode, f"doc_id {kind}, ids binary" + (", decoded string" if decode else ""))
