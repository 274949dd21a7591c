"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space is a space, tab, line feed, vertical tab, form feed or carriage return; all else belongs to words.
SPACES = r"[\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a text, in order; empty for null and blank texts."""
    return F.array_remove(F.split(filled(text), SPACES), "")


def single_spaced(text: Column) -> Column:
    """The text with each run of white space as one space. Runs that already are one space aren't rewritten."""
    return F.regexp_replace(filled(text), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
