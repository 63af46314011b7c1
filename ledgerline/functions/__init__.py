"""Column-level functions: text cleaning, type conversion and email rules."""

from ledgerline.functions.email import has_bad_chars, has_multiple_at, is_valid_email
from ledgerline.functions.parse import failed, month_key, month_label, parse_amount, parse_date
from ledgerline.functions.text import (
    NULL_TOKENS,
    clean,
    clean_name,
    fold_case,
    is_blank,
    normalize_spacing,
    null_tokens,
    sanitize,
    strip_whitespace,
)

__all__ = [
    "NULL_TOKENS",
    "clean",
    "clean_name",
    "failed",
    "fold_case",
    "has_bad_chars",
    "has_multiple_at",
    "is_blank",
    "is_valid_email",
    "month_key",
    "month_label",
    "normalize_spacing",
    "null_tokens",
    "parse_amount",
    "parse_date",
    "sanitize",
    "strip_whitespace",
]
