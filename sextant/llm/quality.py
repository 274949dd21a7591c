"""Quality rules whose thresholds follow each language and source instead of being fixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.text import filled, words
from sextant.session import materialize

#: Measures that get a threshold per language and source, with the least spread that counts as usual.
#: The spread keeps a group in which nearly all documents agree from rejecting small differences.
ADAPTIVE = {"symbol_share": 0.02, "mean_word_chars": 1.0, "dup_line_share": 0.2, "repeat_share": 0.1}


def repeated_words(tokens: str) -> tuple[list[dict], Column]:
    """Count words inside 3-word windows that occur twice or more in one text.

    Returns columns to add one after the other, and the count. Windows are
    compared by 64-bit hashes. Only a text whose hashes repeat gets them sorted
    with their places; each repeated window covers three words, less where the
    next one starts sooner.
    """
    windows = F.when(F.size(tokens) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(F.col(tokens), i), F.get(F.col(tokens), i + 1), F.get(F.col(tokens), i + 2))))
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    hash_at = lambda k: F.get(F.col("placed"), k)["h"]
    starts = F.sort_array(F.filter(F.transform("placed", lambda w, k: F.when(
        w["h"].eqNullSafe(hash_at(k + 1)) | ((k > 0) & w["h"].eqNullSafe(hash_at(k - 1))), w["i"])), lambda i: i.isNotNull()))
    covered = F.aggregate(F.transform("starts", lambda s, k: F.least(
        F.lit(3), F.coalesce(F.get(F.col("starts"), k + 1) - s, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return ([{"windows": windows}, {"placed": placed}, {"starts": starts}], F.coalesce(covered, F.lit(0)).cast("long"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: words, characters in words, symbols, repeated lines, words in repeated windows, and shares of them."""
    text = filled(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select("doc_id", "lang", "source", words(F.col("text")).alias("tokens"), lines.alias("lines"),
                     (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"))
    steps, n_repeat_words = repeated_words("tokens")
    for step in steps:
        df = df.withColumns(step)
    df = df.select("doc_id", "lang", "source", F.size("tokens").cast("long").alias("n_words"),
                   F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"), "n_symbols",
                   F.size("lines").cast("long").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   n_repeat_words.alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return df.withColumns({"symbol_share": share("n_symbols", "word_chars"),
                           "mean_word_chars": share("word_chars", "n_words"),
                           "dup_line_share": share("n_dup_lines", "n_lines"),
                           "repeat_share": share("n_repeat_words", "n_words")})


def usual_ranges(measures: DataFrame, least_rows: int, fence: float) -> DataFrame:
    """Per language and source, the highest (and for word length also the lowest) value that still counts as usual.

    Each group's values go into one quantile sketch per measure. A group of fewer
    than least_rows documents takes the ranges of its language, from the merged
    sketches of the language's sources, and a language of fewer those of the whole
    corpus; nothing is read again for that. Word length differs between languages,
    so what is usual within such a small language counts as usual too.

    The spread is twice the distance from the median to the nearer quartile. Junk
    of one kind lies on one side of the median, so it can't widen the range that
    it is judged by unless it is half of the group. The limit lies half a spread
    plus `fence` spreads from the median.
    """
    names = list(ADAPTIVE)
    groups = materialize(measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in names)))
    langs = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("lang_n"), *(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in names))
    corpus = groups.agg(*(F.kll_merge_agg_double(m).alias(f"corpus_{m}") for m in names))
    levels = groups.join(langs, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(corpus)
    small = F.col("lang_n") < least_rows

    def ends(sketch: Column, least: float) -> tuple[Column, Column]:
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        reach = (0.5 + fence) * F.greatest(2 * F.least(middle - low, high - middle), F.lit(least))
        return middle - reach, middle + reach

    cols = []
    for m, least in ADAPTIVE.items():
        low, high = ends(F.when(F.col("n") >= least_rows, F.col(m)).otherwise(F.col(f"lang_{m}")), least)
        corpus_low, corpus_high = ends(F.col(f"corpus_{m}"), least)
        if m == "mean_word_chars":
            corpus_low, corpus_high = F.least(low, corpus_low), F.greatest(high, corpus_high)
        cols += [F.when(small, corpus_high).otherwise(high).alias(f"max_{m}"),
                 F.when(small, corpus_low).otherwise(low).alias(f"min_{m}")]
    return levels.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *cols)


def quality_rules(docs: DataFrame, least_words: int = 50, most_repeated_percent: int = 50,
                  least_rows: int = 100, fence: float = 3.0) -> DataFrame:
    """Judge every document by base rules and by how unusual it is for its language and source.

    Returns one row per input row: doc_id, the measures of text_measures,
    base_failed (fewer than least_words words, or over most_repeated_percent of
    them in repeated 3-word windows), kept, and reason: why a document isn't kept.
    A document that passes the base rules is kept unless its share of symbols,
    of repeated lines or of repeated words is far above, or its mean word length
    far outside, what is usual in its group.

    Null texts have no words and fail. Null languages and sources are groups of
    their own. Where a whole language has fewer than least_rows documents, the
    corpus says what is usual. Rows that repeat a doc_id are judged each by its
    own text. Other columns are ignored.
    """
    measures = materialize(text_measures(docs).withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))))
    ranges = usual_ranges(measures.filter("not base_failed"), least_rows, fence)
    judged = measures.join(ranges, F.col("lang").eqNullSafe(F.col("for_lang"))
                           & F.col("source").eqNullSafe(F.col("for_source")), "left")
    reason = F.when(F.col("base_failed"), "base")
    for m in ADAPTIVE:
        reason = reason.when(F.col(m) > F.col(f"max_{m}"), m)
    reason = reason.when(F.col("mean_word_chars") < F.col("min_mean_word_chars"), "mean_word_chars")
    return (judged.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())
            .select(*measures.columns, "kept", "reason"))
