"""Row-level quality rules.

A rule is a boolean column that is TRUE for a *bad* row.  Rules compose into
one flat CASE expression (see ``quarry.operators.quality.first_failure``), so
checking any number of them costs a single projection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(*columns: str) -> Column:
    """TRUE when any listed column is NULL; never NULL itself."""
    if not columns:
        return F.lit(False)
    cond = F.col(columns[0]).isNull()
    for name in columns[1:]:
        cond = cond | F.col(name).isNull()
    return cond


def null_in(*columns: str) -> Column:
    """Second spelling of ``any_null`` with the identical truth table."""
    return any_null(*columns)


def negative(column: str) -> Column:
    """TRUE when the value is below zero; zero, NULL and NaN do not fire."""
    x = F.col(column)
    return F.coalesce(~F.isnan(x) & (x < 0), F.lit(False))


def after(column: str, as_of: dt.date | Column | None = None) -> Column:
    """TRUE when the date lies after ``as_of`` (default: today); NULL dates do not fire."""
    bound = F.current_date() if as_of is None else (
        as_of if isinstance(as_of, Column) else F.lit(as_of))
    return F.coalesce(F.col(column) > bound, F.lit(False))


@dataclass(frozen=True)
class Rule:
    """A named quality rule; ``build(as_of)`` returns the TRUE-when-bad column."""

    reason: str
    build: Callable[[dt.date | None], Column]

    def column(self, as_of: dt.date | None) -> Column:
        return self.build(as_of)


def required(reason: str, *columns: str) -> Rule:
    return Rule(reason, lambda _as_of: any_null(*columns))


def not_negative(reason: str, column: str) -> Rule:
    return Rule(reason, lambda _as_of: negative(column))


def not_after_today(reason: str, column: str) -> Rule:
    return Rule(reason, lambda as_of: after(column, as_of))
