"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return, as a pattern.
WHITE_SPACE = "[ \\t-\\r]+"


def whole(text: Column) -> Column:
    """The text, a missing one as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(whole(text), WHITE_SPACE, "")


def words_of(text: Column) -> Column:
    """The words of a text: its maximal runs of anything but white space."""
    return F.array_remove(F.split(whole(text), WHITE_SPACE), "")
