"""Tagging rows with the first rule they break, and splitting on that tag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import existence_flag
from quarry.spec import DatasetSpec

REASON = "_rejection_reason"


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first TRUE check, NULL when none fires (or the list is empty).

    One flat CASE: a check that evaluates to NULL simply does not fire.
    """
    if not checks:
        return F.lit(None).cast("string")
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def rule_checks(spec: DatasetSpec, as_of: dt.date | None) -> list[tuple[Column, str]]:
    return [(rule.column(as_of), rule.reason) for rule in spec.rules]


def tag_rows(df: DataFrame, spec: DatasetSpec, as_of: dt.date | None,
             parents: dict[str, DataFrame] | None = None,
             parent_rows: dict[str, int] | None = None) -> DataFrame:
    """``df`` plus ``_rejection_reason``: rules first, in order, then foreign keys in order.

    ``parents`` maps a parent dataset name to its stored table (only the key
    column is read); ``parent_rows`` optionally bounds their sizes without a
    scan.  A row breaking a rule is never reported as an orphan, and a row
    missing several parents gets the first foreign key's reason.
    """
    checks = rule_checks(spec, as_of)
    flags = []
    for i, fk in enumerate(spec.foreign_keys):
        if parents is None or fk.parent not in parents:
            raise ValueError(f"{spec.name} needs the stored {fk.parent} table as a parent")
        flag = f"_has_parent_{i}"
        df = existence_flag(df, parents[fk.parent], fk.column, fk.parent_column, flag,
                            parent_rows=(parent_rows or {}).get(fk.parent))
        flags.append(flag)
        checks.append((~F.col(flag), fk.reason))
    return df.withColumn(REASON, first_failure(checks)).drop(*flags)


def split_valid_rejected(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the tag, rejected rows with it); no row is in both."""
    valid = tagged.where(F.col(REASON).isNull()).drop(REASON)
    rejected = tagged.where(F.col(REASON).isNotNull())
    return valid, rejected


def union_rejects(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack reject sets of different shapes by column name, adding a ``dataset`` column.

    Duplicates are kept and a column missing from one side is NULL there.
    """
    out = None
    for name, df in frames.items():
        df = df.select(F.lit(name).alias("dataset"), *df.columns)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
