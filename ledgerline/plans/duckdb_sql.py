"""Expression builders for the reference SQL of the jobs, in DuckDB's dialect.

Several jobs carry a reference query next to their code: plain SQL over the
same tables, written independently of the DataFrame plan, that the test suite
runs in DuckDB and compares with the job's result.  These helpers spell the
shared rules (null tokens, cleaning, conversions, email rules) once.
"""

from __future__ import annotations

from ledgerline.functions.parse import AMOUNT_PATTERN, ISO_PATTERN, MDY_PATTERN
from ledgerline.functions.text import BREAKING_CHARS, NULL_TOKENS, WHITESPACE


def _chars(text: str) -> str:
    return "||".join(f"chr({ord(c)})" for c in text)


WS = f"({_chars(WHITESPACE)})"
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def nt(x: str) -> str:
    """Null tokens read as NULL."""
    return f"(CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END)"


def sanitize(x: str) -> str:
    return f"translate({x}, {_chars(BREAKING_CHARS)}, '{' ' * len(BREAKING_CHARS)}')"


def clean(x: str) -> str:
    return f"trim({sanitize(x)}, {WS})"


def clean_name(x: str) -> str:
    return clean(nt(x))


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def amount(x: str) -> str:
    t = strip(x)
    return f"(CASE WHEN regexp_matches({t}, '{AMOUNT_PATTERN}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{MDY_PATTERN}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_matches({x}, '{ISO_PATTERN}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def failed_amount(x: str) -> str:
    return f"({nt(x)} IS NOT NULL AND {amount(nt(x))} IS NULL)"


def failed_date(x: str) -> str:
    return f"({nt(x)} IS NOT NULL AND {date(nt(x))} IS NULL)"


def month(x: str) -> str:
    return f"strftime({x}, '%Y-%m')"


def bad_chars(x: str) -> str:
    return f"({x} IS NOT NULL AND regexp_matches({x}, '[^a-zA-Z0-9.@_-]'))"


def multi_at(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} LIKE '%@%@%')"


def valid_email(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT regexp_matches({x}, '[^a-zA-Z0-9.@_-]') AND {x} NOT LIKE '%@%@%')"
