"""Column functions for the free text of client and document exports.

Exports arrive with every field as text.  Staff type names and contact data
by hand, so the same value comes with stray quotes, tabs, line breaks,
no-break spaces and placeholder words for "nothing".  These helpers turn such
text into comparable keys while staying inside Spark's own expressions (no
Python UDF), so they run in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that an export uses for a missing value; matched exactly.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# Characters that broke the old database loader: NUL, line feed, carriage
# return, tab, single quote, double quote, backslash, percent, underscore and
# semicolon.  Each one is replaced by exactly one space.
BREAKING_CHARS = "\x00\n\r\t'\"\\%_;"

# Unicode whitespace as Python's str.isspace defines it (29 code points).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# The same set as a Java regular-expression character class body.
WHITESPACE_CLASS = "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """NULL where the text is one of NULL_TOKENS, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def sanitize(c: Column | str) -> Column:
    """Replace each breaking character by one space; no trimming.

    Keeps the length of the value, so it is idempotent and reversible in
    length.  NULL stays NULL.
    """
    return F.translate(_col(c), BREAKING_CHARS, " " * len(BREAKING_CHARS))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (not only U+0020)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean(c: Column | str) -> Column:
    """sanitize, then strip Unicode whitespace from both ends."""
    return strip_whitespace(sanitize(c))


def clean_name(c: Column | str) -> Column:
    """The business key of a raw export name: null tokens, then clean."""
    return clean(null_tokens(c))


def is_blank(c: Column | str) -> Column:
    """True where a (cleaned) name is NULL or empty."""
    c = _col(c)
    return c.isNull() | (c == "")


def fold_case(c: Column | str) -> Column:
    """Full lower-casing, used to spot names typed in another case."""
    return F.lower(_col(c))


def normalize_spacing(c: Column | str) -> Column:
    """Lower-case, collapse every run of Unicode whitespace to one space, strip."""
    collapsed = F.regexp_replace(F.lower(_col(c)), f"[{WHITESPACE_CLASS}]+", " ")
    return strip_whitespace(collapsed)
