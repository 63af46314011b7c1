"""Email address predicates used by the contact lists.

The rules are deliberately simple and match what the mailing tool accepts:
an address is *valid* when it is present, holds at most one '@' and uses only
letters, digits, '.', '@', '_' and '-'.  An address without '@', and the empty
string, count as valid; '+' and spaces do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import _col

# Any character outside the allowed set a-z, A-Z, 0-9, '.', '@', '_', '-'.
BAD_CHAR_PATTERN = r"[^a-zA-Z0-9.@_-]"

# Allowed characters on both sides of exactly one '@'.
USABLE_PATTERN = r"\A[a-zA-Z0-9._-]+@[a-zA-Z0-9._-]+\z"


def is_usable_email(c: Column | str) -> Column:
    """Present, with allowed characters on both sides of exactly one '@'; never NULL."""
    return F.coalesce(_col(c).rlike(USABLE_PATTERN), F.lit(False))


def has_bad_chars(c: Column | str) -> Column:
    """Present and holding a comma, a space or any other disallowed character."""
    c = _col(c)
    return c.isNotNull() & c.rlike(BAD_CHAR_PATTERN)


def has_multiple_at(c: Column | str) -> Column:
    """Present and holding '@' at least twice."""
    c = _col(c)
    return c.isNotNull() & c.like("%@%@%")


def is_valid_email(c: Column | str) -> Column:
    """Present, at most one '@', and only allowed characters."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(BAD_CHAR_PATTERN) & ~c.like("%@%@%")
