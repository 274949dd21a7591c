"""Collocations against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sextant.llm.phrases import collocations

SCHEMA = "doc_id long, lang string, text string, count long, n long"


def plain_collocations(rows: list[tuple], most_words: int, least: int, top: int) -> list[tuple]:
    words, often = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            often.update((lang or "und", tuple(w[i:i + k])) for k in range(1, most_words + 1) for i in range(len(w) - k + 1))
    candidates = {key: a for key, a in often.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in candidates.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longer[lang, p[i:i + k]] = max(longer[lang, p[i:i + k]], a)
    ranked: dict[str, list] = {}
    for (lang, p), a in candidates.items():
        if longer[lang, p] < a:
            score, cut = min((1000 * a * words[lang] // (often[lang, p[:k]] * often[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), often[lang, p[:cut]], often[lang, p[cut:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for lang, found in ranked.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(found)[:top]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["a", "b", "C", "é", "É", "日本", "x-y", "\x00", "und", "z\x1cz"]
    texts = [" ".join(rng.choices(vocabulary, range(10, 0, -1), k=rng.randint(1, 120))) for _ in range(80)]
    texts = [re.sub(" ", lambda m: rng.choice([" "] * 12 + ["\t ", ", ", "\n", ". "]), t) for t in texts]
    texts += ["New York city hall"] * 30 + ["new york"] * 5 + [None, "", " .. ,\n", "a b " * 5000, "one"]
    return [(rng.choice(["en", "de", None]), t) for t in texts]


@pytest.mark.parametrize(("most_words", "least", "top", "crowded"), [(5, 10, 2000, 50_000), (5, 10, 40, 30), (3, 4, 7, 200)])
def test_collocations_match_a_plain_count(spark, rows, most_words, least, top, crowded):
    docs = spark.createDataFrame([(None, lang, t, 1, 2) for lang, t in rows], SCHEMA).repartition(5)
    got = collocations(docs, most_words, least, top, crowded).collect()
    assert got and sorted(map(tuple, got)) == plain_collocations(rows, most_words, least, top)


def test_scores_beyond_64_bits_are_exact(spark):
    from pyspark.sql import functions as F
    a, n, left, right = 3 * 10**12, 7 * 10**13, 4 * 10**12 + 1, 5 * 10**12 + 3
    row = spark.range(1).select(*(F.lit(v).cast("decimal(19,0)").alias(c) for c, v in zip("anlr", (a, n, left, right))))
    assert row.selectExpr("(a * n * 1000) div (l * r)").first()[0] == 1000 * a * n // (left * right)


def test_no_texts_give_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", None, 1, 1)], SCHEMA)).count() == 0
