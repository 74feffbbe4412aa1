"""Column-level building blocks: text casts and quality rules."""

from quarry.functions.casts import (
    cast_columns,
    cast_failed,
    cast_text,
    normalize_missing,
    to_date,
    to_double,
    to_int,
    to_timestamp,
)
from quarry.functions.rules import Rule, after, any_null, negative, null_in

__all__ = [
    "Rule",
    "after",
    "any_null",
    "cast_columns",
    "cast_failed",
    "cast_text",
    "negative",
    "normalize_missing",
    "null_in",
    "to_date",
    "to_double",
    "to_int",
    "to_timestamp",
]
