"""Collocations: phrases whose words occur together more often than their parts would by chance.

Every position of a text starts a suffix, the words from there on. Suffixes are sent to
tasks by their leading words and sorted there by multikey three-way quicksort; a run of
suffixes that are equal so far is a phrase, and its size is the phrase's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.session import shared_dir, ship_package

Batches = Iterator[pa.RecordBatch]
Flush = tuple[np.ndarray, np.ndarray, list[bytes], list[str]]

#: Pieces of text end at these characters; words lie between spaces and tabs. A-Z count as a-z.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TIDY = bytes.maketrans(PIECE_ENDS + bytes(range(65, 91)), b"." * len(PIECE_ENDS) + bytes(range(97, 123)))
FACTORS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]
SLICES = 64


def word_numbers(batches: Batches, most_words: int = 1_000_000) -> Iterator[Flush]:
    """Number the words of (lang, text) rows, about most_words at a time.

    Gives the word numbers of all texts in a row with a 0 after each piece of text, each
    place's language number, the words by number, and the languages by number.
    """
    known, langs, runs, owners, total = {b".": 0}, {}, [], [], 0

    def flush() -> Flush:
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        return np.concatenate(runs), np.repeat(np.array(owners), sizes), list(known), list(langs)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode().translate(TIDY).replace(b".", b" . ").split()
            if not words:
                continue
            words.append(b".")
            for word in set(words).difference(known):
                known[word] = len(known)
            runs.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            owners.append(langs.setdefault(lang, len(langs)))
            total += len(words)
            if total >= most_words:
                yield flush()
                known, langs, runs, owners, total = {b".": 0}, {}, [], [], 0
    if runs:
        yield flush()


def run_hashes(flush: Flush) -> list[np.ndarray]:
    """Hashes of the one, two and three words that start at each place, by language; 0 where a piece ends before."""
    ids, owners, words, langs = flush
    seeds = np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in langs], np.uint64)[owners]
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)[ids]
    out, inside = [], ids > 0
    run = seeds
    for width, factor in enumerate(FACTORS):
        following = np.append(hashes[width:], np.zeros(width, np.uint64))
        inside = inside & np.append(ids[width:] > 0, np.zeros(width, bool))
        run = (run ^ following) * factor
        run = run ^ (run >> np.uint64(29))
        out.append(np.where(inside, run | np.uint64(1), np.uint64(0)))
    return out


def run_counts(texts: DataFrame, size: int) -> np.ndarray:
    """Upper bounds for how often each run of one to three words occurs, as `size` counters by hash that stop at 65,535."""
    each = size // SLICES

    def slices(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        packer = zstandard.ZstdCompressor(level=1)
        return pa.RecordBatch.from_pydict({"slice": pa.array(list(counts), pa.int32()), "counts": pa.array(
            [packer.compress(np.minimum(c, 65_535).astype(np.uint16).tobytes()) for c in counts.values()], pa.binary())})

    def unpacked(packed: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(packed), np.uint16)

    def count(batches: Batches) -> Batches:
        counts = np.zeros(size, np.uint32)
        for flush in word_numbers(batches):
            for hashes in run_hashes(flush):
                places, n = np.unique(hashes[hashes > 0] >> np.uint64(64 - size.bit_length() + 1), return_counts=True)
                counts[places.astype(np.int64)] += n.astype(np.uint32)
        yield slices({i: counts[i * each:(i + 1) * each] for i in range(SLICES)})

    def add(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = np.minimum(sums.get(part, 0) + unpacked(counts.as_py()).astype(np.uint32), 65_535)
        yield slices(sums)

    layout = "slice int, counts binary"
    out = np.zeros(size, np.uint16)
    for r in texts.mapInArrow(count, layout).repartition(SLICES, "slice").mapInArrow(add, layout).collect():
        out[r["slice"] * each:(r["slice"] + 1) * each] = unpacked(r["counts"])
    return out


def distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each distinct row of the columns, and how often the row occurs."""
    codes = columns[0]
    for column in columns[1:]:
        _, codes = np.unique(codes * (column.max() + 1) + column, return_inverse=True)
    _, first, n = np.unique(codes, return_index=True, return_counts=True)
    return first, n


def three_way_quicksort(columns: np.ndarray, weights: np.ndarray, known: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Sort rows column by column, and give each run that is equal up to a column and weighs `least` or more.

    Runs come as (a row of the run, depth, weight), for depths of known[row] and more. Lighter runs
    are dropped unsorted. A column's 0 ends a row.
    """
    waiting = [(np.arange(len(weights)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        values = columns[depth][rows]
        pivot = values[len(values) // 2]
        for part, equal in ((rows[values < pivot], False), (rows[values > pivot], False), (rows[values == pivot], True)):
            weight = int(weights[part].sum())
            if weight < least:
                continue
            if not equal:
                waiting.append((part, depth))
            elif pivot:
                if depth + 1 >= known[part[0]]:
                    yield int(part[0]), depth + 1, weight
                if depth + 1 < len(columns):
                    waiting.append((part, depth + 1))


def packed(table: pa.Table) -> bytes:
    """A table of suffixes as compressed bytes; in the order of their words they take little room."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def suffix_table(flush: Flush, bounds: np.ndarray, most_words: int, least: int, crowded: int, buckets: int) -> pa.Table:
    """The distinct suffixes of some texts that can still be frequent, with how often each occurs and the bucket it goes to.

    A suffix ends where a run in it is too rare. It goes to a bucket by its two leading
    words, or by more of them where a beginning occurs more than `crowded` times; shorter
    beginnings are then counted apart. `known` is the number of words that decided.
    """
    ids, owners, words, langs = flush
    hashes = run_hashes(flush)
    often = [np.where(h > 0, bounds[(h >> np.uint64(64 - len(bounds).bit_length() + 1)).astype(np.int64)], 0) for h in hashes]
    at = lambda array, by: np.append(array[by:], np.zeros(by, array.dtype))
    length = (often[0] >= least).astype(np.int64)
    for width in range(2, most_words + 1):  # a run of that many words is as rare as the rarest run in it
        run = at(often[min(width, 3) - 1], max(width - 3, 0))
        length += (length == width - 1) & (run >= least)
    lead = np.where(often[1] <= crowded, 2, np.where(often[2] <= crowded, 3, most_words))
    keys = [np.zeros_like(hashes[0]), *hashes] + [hashes[2] ^ at(hashes[2], by) * FACTORS[0] for by in range(1, most_words - 2)]
    tables = []
    for width in range(most_words + 1):
        chosen = np.flatnonzero(ids > 0) if width == 0 else np.flatnonzero((length >= width) & ((width < lead) | (length == width)))
        if not len(chosen):
            continue
        known = np.minimum(lead[chosen], width)
        first, n = distinct_rows([owners[chosen], known, *(ids[chosen + j] for j in range(width))])
        places, known = chosen[first], known[first]
        bucket = np.choose(known, [key[places] for key in keys]) % np.uint64(buckets)
        tables.append(pa.table({
            "bucket": pa.array(bucket.astype(np.int64)), "lang": pa.array([langs[i] for i in owners[places].tolist()], pa.string()),
            "words": pa.array([b" ".join([words[j] for j in run]).decode() for run in ids[places[:, None] + np.arange(width)].tolist()], pa.string()),
            "known": pa.array(known.astype(np.int8)), "n": pa.array(n, pa.int64())}))
    return pa.concat_tables(tables).sort_by([("bucket", "ascending"), ("lang", "ascending"), ("words", "ascending")])


def frequent_phrases(suffixes: pa.Table, most_words: int, least: int) -> pa.RecordBatch:
    """The phrases of whole buckets of suffixes that occur `least` times or more, with their counts."""
    lang, known, n = suffixes["lang"].combine_chunks(), suffixes["known"].to_numpy().astype(np.int64), suffixes["n"].to_numpy()
    text = suffixes["words"].combine_chunks()
    split = pc.split_pattern(text, " ")
    sizes = np.where(pc.equal(text, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
    starts, codes = split.offsets.to_numpy()[:-1], split.flatten().dictionary_encode().indices.to_numpy() + 1
    words = [np.where(sizes > j, codes[np.minimum(starts + j, len(codes) - 1)], 0) for j in range(most_words)]
    leading = lang.dictionary_encode().indices.to_numpy() * (most_words + 1) + known + 1
    found = list(three_way_quicksort([leading, *words], n, known + 1, least))
    rows = pa.array([row for row, _, _ in found], pa.int64())
    phrases = [" ".join(w[:depth - 1]) for w, (_, depth, _) in zip(split.take(rows).to_pylist(), found)]
    return pa.RecordBatch.from_pydict({
        "lang": lang.take(rows), "phrase": pa.array(phrases, pa.string()), "n_words": pa.array([depth - 1 for _, depth, _ in found], pa.int32()),
        "count": pa.array([count for _, _, count in found], pa.int64())})


def phrase_counts(docs: DataFrame, most_words: int, least: int, crowded: int = 50_000) -> DataFrame:
    """How often each phrase of up to most_words words occurs within pieces of text, per language, if `least` times or more.

    Returns lang, phrase (its words, joined by a space), n_words and count. A first pass
    bounds the counts of short runs from above, which leaves out most suffixes. Equal
    suffixes are added up before they are sent, and sent in compressed blocks, one for
    each bucket. A bucket holds what comes from about 16 MB of text. The empty phrase
    counts all words of a language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = spark.sparkContext.broadcast(run_counts(texts, 1 << min(25, max(12, (n_bytes // 16).bit_length()))))
    buckets = max(64, n_bytes >> 24)

    def suffixes(batches: Batches) -> Batches:
        for flush in word_numbers(batches):
            table = suffix_table(flush, counts.value, most_words, least, crowded, buckets)
            found, starts = np.unique(table["bucket"].to_numpy(), return_index=True)
            ends = np.append(starts[1:], table.num_rows)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(found), "block": pa.array(
                [packed(table.slice(a, b - a).drop_columns("bucket")) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})

    def count(batches: Batches) -> Batches:
        rows = ((bucket, block) for b in batches for bucket, block in zip(b.column(0).to_pylist(), b.column(1)))
        for _, blocks in groupby(rows, key=lambda row: row[0]):
            yield frequent_phrases(pa.concat_tables([pa.ipc.open_stream(block.as_buffer()).read_all() for _, block in blocks]), most_words, least)

    path = shared_dir(spark, "phrases")
    (texts.mapInArrow(suffixes, "bucket long, block binary").repartition("bucket").sortWithinPartitions("bucket")
     .mapInArrow(count, "lang string, phrase string, n_words int, count long").write.parquet(path))
    return spark.read.parquet(path)


def collocations(docs: DataFrame, most_words: int = 5, least: int = 100, top: int = 2000, crowded: int = 50_000) -> DataFrame:
    """The phrases of each language whose words belong together most, from 2 to most_words words long.

    A phrase that occurs a times among a language's n words is cut in two where that
    explains it best: its score is the lowest of floor(1000 * a * n / (l * r)) over its
    cuts into parts that occur l and r times, at equal scores the first cut. Phrases
    that occur fewer than `least` times are no candidates, nor are those that only
    occur inside one longer candidate. Returns lang, rank, phrase, a, l, r, n and score
    of each language's first `top` phrases by score, then count, then phrase.

    Counts cover all texts and are exact. Null languages count as `und`, null texts as
    empty; repeated rows count each time, other columns are ignored, and an empty table
    gives an empty result.
    """
    counted = phrase_counts(docs, most_words, least, crowded)
    words = F.split("phrase", " ")
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    long = counted.filter("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    parts = counted.filter("n_words > 0").select("lang", "phrase", "count")
    part = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    totals = counted.filter("n_words = 0").select("lang", F.col("count").alias("n"))

    inner = (long.filter("n_words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
             .groupBy("lang", join(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    candidates = long.join(inner, ["lang", "phrase"], "left").filter("longer is null or longer < a")

    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cut = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
           .withColumns({"left": join(F.lit(1), F.col("cut")), "right": join(F.col("cut") + 1, F.col("n_words") - F.col("cut"))})
           .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
           .withColumns({"above": exact("a") * exact("n") * 1000, "below": exact("l") * exact("r")})
           .withColumn("score", F.expr("above div below")))
    best = (cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
            .select("lang", "phrase", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
