"""Text column expressions for passenger fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix(col: str | Column, n: int = 1) -> Column:
    """First `n` characters; null when the value is null or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > 0, F.substring(c, 1, n))


def deck(cabin: str | Column = "cabin") -> Column:
    """Deck letter of a cabin field: its first character as stored ('F G73' gives 'F')."""
    return prefix(cabin, 1)


def strip_double_quotes(col: str | Column) -> Column:
    """Remove every double-quote character; all other characters are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, '"', "")


def escaped_text(text: Column) -> Column:
    """Text on one line that can't be taken for a comment, a declaration or a missing value."""
    for plain, mark in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return F.regexp_replace(text, r"^(\s*)([%@?])", r"$1\\$2")


def unescaped_text(text: Column) -> Column:
    def piece(p: Column) -> Column:
        for plain, mark in (("\n", "\\n"), ("\r", "\\r"), ("", "\\")):
            p = F.replace(p, F.lit(mark), F.lit(plain))
        return p
    return F.array_join(F.transform(F.split(text, r"\\\\"), piece), "\\")
