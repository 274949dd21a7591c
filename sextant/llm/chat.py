"""Chat formatting with a grammar whose rendered text always parses back to the source turns.

A conversation is its turns one after the other, each

    ### role: text</turn>

and a line break. Inside roles and texts a control string gets one backslash more
than it has, so reading takes one away; all other content stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.text import filled

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"

#: Control strings inside texts, as the parts around the backslashes that they may carry.
TEXT_CONTROLS = [("#", "## "), ("<", "/turn>")]
ROLE_CONTROLS = [*TEXT_CONTROLS, (":", " ")]


def escape(text: Column, controls: list[tuple[str, str]]) -> Column:
    for start, end in controls:
        text = F.regexp_replace(text, rf"{start}(\\*){end}", rf"{start}\\$1{end}")
    return text


def unescape(text: Column, controls: list[tuple[str, str]]) -> Column:
    for start, end in reversed(controls):
        text = F.regexp_replace(text, rf"{start}\\(\\*){end}", rf"{start}$1{end}")
    return text


def parse(formatted: Column) -> Column:
    """Read turns back from formatted text, as an array of (role, text)."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), AFTER_ROLE, 1)
        body = F.substr(piece, F.length(role) + len(OPEN) + len(AFTER_ROLE) + 1)
        return F.struct(unescape(role, ROLE_CONTROLS).alias("role"), unescape(body, TEXT_CONTROLS).alias("text"))
    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def rendered(role: Column, text: Column) -> Column:
    """The turn as (role, text) to write: as they are, or escaped if they conflict with the template.

    They conflict if the turn doesn't parse back to itself, or holds a second opening mark.
    """
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    def written(r: Column, t: Column) -> Column:
        return F.concat(F.lit(OPEN), r, F.lit(AFTER_ROLE), t, F.lit(CLOSE))
    tries = [(role, text), (escape(role, ROLE_CONTROLS), escape(text, TEXT_CONTROLS))]
    fits = None
    for r, t in tries:
        turn = written(r, t)
        same = (parse(turn) == source) & (F.size(F.split(turn, OPEN)) == 2)
        fits = (fits.when if fits is not None else F.when)(same, F.struct(r.alias("role"), t.alias("text")))
    return fits


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format each conversation as one text that parses back to exactly its turns.

    Takes rows of conv_id, turn, role, text. Returns per conversation: conv_id,
    n_turns, formatted, and loss_spans, an array of (start, length) in code points
    of `formatted`: the texts of trained_role, which a model is trained to write.

    Every turn is first written as it is and parsed; content that doesn't come
    back identical is escaped. The whole conversation is then parsed and compared
    with its source, and the job fails rather than return a text that differs.

    Null roles and texts count as empty. Turns are ordered by turn, nulls first;
    rows that share a turn stand in order of role, then text, and repeated rows
    are kept. Other columns are ignored; an empty table gives an empty result. A
    conversation is one output value, so its turns meet in one task.
    """
    role, text = F.col("role"), F.col("text")
    rows = (turns.select("conv_id", "turn", filled(role).alias("role"), filled(text).alias("text"))
            .withColumn("out", rendered(role, text)))
    head = F.length("out.role") + len(OPEN) + len(AFTER_ROLE)
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (rows.withColumn("n_chars", head + F.length("out.text") + len(CLOSE))
            .withColumn("place", F.row_number().over(ordered))
            .withColumn("end", F.sum("n_chars").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.struct((F.col("end") - F.col("n_chars") + head).alias("start"), F.length("out.text").cast("long").alias("length"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", "role", "text", "out", F.when(role == trained_role, span).alias("span")))).alias("t"))
    formatted = F.array_join(F.transform("t", lambda t: F.concat(
        F.lit(OPEN), t["out"]["role"], F.lit(AFTER_ROLE), t["out"]["text"], F.lit(CLOSE))), "")
    source = F.transform("t", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation doesn't parse back: "), F.col("conv_id").cast("string"))))
    return (chats.select("conv_id", F.size("t").cast("long").alias("n_turns"), formatted.alias("formatted"),
                         source.alias("source"), F.filter(F.transform("t", lambda t: t["span"]),
                                                          lambda s: s.isNotNull()).alias("loss_spans"))
            .select("conv_id", "n_turns", checked.alias("formatted"), "loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]), TEXT_CONTROLS)), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted texts: turns and trained texts."""
    chats = (format_chats(turns).withColumn("turns", parse(F.col("formatted")))
             .withColumn("loss_text", loss_text(F.col("formatted"), F.col("loss_spans"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
