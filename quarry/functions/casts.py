"""Casting landed text cells to declared types.

Landed cells are text exactly as written in the file.  Every cast first trims
spaces and then accepts only a strict textual shape; anything else becomes
NULL (never an error), so one bad cell cannot fail a whole load:

* int: optional sign and digits, optionally '.' and digits; the integer part
  is kept ('12.0' -> 12, '1.9' -> 1) and values outside the int range are NULL.
* double: a decimal number with an optional exponent ('N/A', '1,084.27' are
  NULL).  NaN and infinity are treated as missing (see ``normalize_missing``).
* date: 'YYYY-MM-DD', alone or followed by a space or 'T' and a time, or the
  short forms 'YYYY' and 'YYYY-MM' (first day); '14/03/2025' is NULL.
* timestamp: 'YYYY-MM-DD' with an optional 'HH:MM:SS' after a space or 'T',
  read as wall-clock time.

All casts are built-in column expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# Accepted text shapes, one per declared type. They end with \z: $ would let a final line break pass.
INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_TEXT = r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
DATE_TEXT = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{TIME_TEXT})?\z|^[0-9]{{4}}(-[0-9]{{2}})?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _trimmed(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def _integer_part(t: Column) -> Column:
    # Only called on text that matched INT_TEXT: the integer part is everything before '.'.
    return F.substring_index(t, ".", 1)


def to_int(c: Column | str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(INT_TEXT), _integer_part(t).try_cast("int"))


def to_long(c: Column | str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(INT_TEXT), _integer_part(t).try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    t = _trimmed(c)
    return normalize_missing(F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double")))


def to_date(c: Column | str) -> Column:
    t = _trimmed(c)
    # Text matching DATE_TEXT starts with YYYY, YYYY-MM or YYYY-MM-DD: its first
    # ten characters are exactly the date part.
    return F.when(t.rlike(DATE_TEXT), F.substring(t, 1, 10).try_cast("date"))


def to_timestamp(c: Column | str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp"))


def normalize_missing(c: Column | str) -> Column:
    """NaN and +/-infinity become SQL NULL, so null rules and aggregates treat them as missing."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def cast_text(c: Column | str, dtype: DataType) -> Column:
    """Cast one text cell to ``dtype`` under the rules above; strings pass unchanged."""
    if isinstance(dtype, StringType):
        return F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, IntegerType):
        return to_int(c)
    if isinstance(dtype, LongType):
        return to_long(c)
    if isinstance(dtype, DoubleType):
        return to_double(c)
    if isinstance(dtype, DateType):
        return to_date(c)
    if isinstance(dtype, TimestampType):
        return to_timestamp(c)
    raise TypeError(f"no text cast for {dtype.simpleString()}")


def cast_failed(c: Column | str, dtype: DataType) -> Column:
    """TRUE when a non-blank cell does not survive ``cast_text`` (its value is lost as NULL)."""
    raw = F.col(c) if isinstance(c, str) else c
    return raw.isNotNull() & (F.trim(raw) != "") & cast_text(raw, dtype).isNull()


def cast_columns(df: DataFrame, declared: list[tuple[str, DataType]],
                 keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One ``select`` casting declared columns by name; ``keep`` columns pass through first.

    Columns bind by name, so file column order does not matter; a declared
    column absent from the input fails with an error naming it.
    """
    missing = [name for name, _ in declared if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    return df.select(*[F.col(k) for k in keep],
                     *[cast_text(name, dtype).alias(name) for name, dtype in declared])
