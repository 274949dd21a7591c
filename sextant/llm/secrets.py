"""Secret scans: a trigram index names candidate documents per rule, whose whole texts are then searched."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.text import filled
from sextant.llm.trigrams import candidates


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of the pattern's groups (0: the whole match)."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of hex digits are as long as they can be, so asking for 32 in the pattern finds the same ones.
    Rule("hex", r"[0-9a-f]{32,}"),
]

#: A private key from its BEGIN line to its END line, with anything in between but another key's BEGIN or END. Where the END
#: line is missing, the key goes on as far as runs of base64 do, with quotes or comment marks around them, and a short last line.
KEY_FILE = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
            r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
            r"|(?:\s*+(?:Proc-Type|DEK-Info): [^\n\\]*+)*+(?:(?:[\s\"'>#*|]|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++"
            r"(?:(?:\r?\n|\\n)[ \t\"'>#*|]*+[A-Za-z0-9+/=]{1,15}+(?![^\r\n\\\"']))?+)?+")

#: Published token formats of code hosts, chat and payment services, web tokens and key files.
FORMAT_RULES = [
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("key_file", KEY_FILE),
]


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's matches, leftmost first and not overlapping; code points, end exclusive."""
    between = F.split(text, rule.pattern)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    hits = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(done: Column, hit: Column) -> Column:
        start = done["at"] + F.length(hit["gap"])
        end = start + F.length(hit["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(hit["part"]) >= rule.least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(
        hits, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add secrets, an array of (start, order, kind, end) by start, then by the rules' order, to every document.

    Each rule's pattern is turned into the trigrams that a match must hold. The
    inverted index of these trigrams yields each rule's candidates, and only their
    texts are searched with the pattern. A rule that demands no trigram, such as
    a run of hex digits, searches every text. Positions are code points, the end
    exclusive.

    A null text has no secrets. Rows that repeat a doc_id, or have none, are searched
    each by its own text. Other columns are kept; a column named secrets is replaced. An
    empty table gives an empty result.
    """
    found, unindexed = candidates(docs, {r.kind: r.pattern for r in rules})
    text = filled(F.col("text"))
    if found is not None:
        marked = docs.drop("secrets").join(found.select(F.col("doc_id").alias("_doc_id"), F.col("rules").alias("_rules")),
                                           F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").drop("_doc_id")
    else:
        marked = docs.drop("secrets").withColumn("_rules", F.lit(None).cast("array<string>"))
    spans = [matches(text, r, i) if r.kind in unindexed else
             F.when(F.array_contains("_rules", r.kind), matches(text, r, i)) for i, r in enumerate(rules)]
    return marked.withColumn("secrets", F.sort_array(F.flatten(F.filter(
        F.array(*spans), lambda s: s.isNotNull())))).drop("_rules")


def redact(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Replace each secret in text by its kind in brackets; overlapping secrets become one. Updates n_chars if present."""
    found = find_secrets(docs, rules)
    text = filled(F.col("text"))

    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        mark = F.concat(F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], mark)).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    out = found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def spelled(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
