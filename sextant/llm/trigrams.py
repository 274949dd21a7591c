"""Trigram index over texts, and the Boolean trigram query that a regular expression implies."""

from __future__ import annotations

from re import IGNORECASE, _constants, _parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.text import filled

#: Most strings that one stretch of a pattern is spelled out into; beyond that it sets no condition.
MOST_SPELLINGS = 64


def spellings(items) -> set[str] | None:
    """All strings that a piece of a parsed pattern matches, in lower case, or None if too many."""
    out = {""}
    for op, arg in items:
        if op is _constants.LITERAL:
            more = {chr(arg).lower()}
        elif op is _constants.IN and all(kind is _constants.LITERAL for kind, _ in arg):
            more = {chr(c).lower() for _, c in arg}
        elif op is _constants.SUBPATTERN:
            more = spellings(arg[3])
        elif op is _constants.BRANCH:
            each = [spellings(branch) for branch in arg[1]]
            more = None if None in each else set().union(*each)
        elif op is _constants.MAX_REPEAT and arg[1] <= 4:
            once, more = spellings(arg[2]), set()
            for n in range(arg[0], arg[1] + 1) if once is not None else ():
                more |= {s * n for s in once} if len(once) == 1 or n < 2 else set()
                if n > 1 and len(once) > 1:
                    return None
            more = more if once is not None else None
        elif op is _constants.AT:
            more = {""}
        else:
            more = None
        if more is None or len(out) * len(more) > MOST_SPELLINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that any match of `pattern` must hold, in lower case.

    The result is a list of conditions that all hold for a matching text; each is
    a list of trigram sets of which one at least is in the text whole. An empty
    list means that the pattern demands no trigram, so texts must be scanned.
    """
    conditions, run = [], {""}

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            conditions.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))

    for item in _parser.parse(pattern, IGNORECASE):
        more = spellings([item])
        joined = more and {a + b for a in run for b in more}
        if joined and len(joined) <= MOST_SPELLINGS:
            run = joined
        else:
            close()
            run = more or {""}
    close()
    return conditions


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index (trigram, doc_id) of the given trigrams over whole texts, in lower case."""
    low = F.lower(filled(F.col("text")))
    found = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(F.col("low"), g))
    return docs.select("doc_id", low.alias("low")).select(F.explode(found).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, patterns: dict[str, str]) -> tuple[DataFrame | None, list[str]]:
    """Documents that may match each pattern, as (doc_id, rules), and the patterns that no trigram narrows down.

    Postings of the trigrams in a condition's sets are intersected by counting
    them per document; a document is a candidate if it meets all conditions.
    """
    queries = {rule: trigram_query(p) for rule, p in patterns.items()}
    unindexed = [rule for rule, q in queries.items() if not q]
    wanted = [(g, rule, c, s, len(grams)) for rule, q in queries.items() for c, sets in enumerate(q)
              for s, grams in enumerate(sets) for g in sorted(grams)]
    if not wanted:
        return None, unindexed
    asked = docs.sparkSession.createDataFrame(wanted, "trigram string, rule string, condition int, option int, n_grams int")
    sizes = F.create_map(*(F.lit(x) for rule, q in queries.items() if q for x in (rule, len(q))))
    met = (postings(docs, sorted({w[0] for w in wanted})).distinct().join(asked, "trigram")
           .groupBy("doc_id", "rule", "condition", "option").agg(F.count("*").alias("n"), F.first("n_grams").alias("n_grams"))
           .filter("n = n_grams").groupBy("doc_id", "rule").agg(F.count_distinct("condition").alias("met"))
           .filter(F.col("met") == F.element_at(sizes, F.col("rule"))))
    return met.groupBy("doc_id").agg(F.collect_set("rule").alias("rules")), unindexed
