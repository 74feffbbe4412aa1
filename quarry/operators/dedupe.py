"""Keeping one row per key: within an upload, and across uploads.

Both use ``row_number() == 1`` over a window, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: a key repeated millions of
times is cut to one row per map task before it moves, so a hot key cannot
swamp a reducer.  A row with a NULL key never matches another row; it is
windowed in a group of its own (the key plus the row's identity), so NULL
keys are all kept and spread over the shuffle instead of collapsing into one
huge group - and the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _group(key: str, identity: list[str]) -> list[Column]:
    """Window partition: the key, plus the row identity when the key is NULL."""
    null_key = F.col(key).isNull()
    return [F.col(key)] + [F.when(null_key, F.col(c)) for c in identity]


def _keep_first(df: DataFrame, partition: list[Column], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_by_key(df: DataFrame, key: str, order_columns: list[str], row_column: str,
                  within: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per (``within``, non-NULL ``key``): the least by ``order_columns``
    ascending with NULLs last, then by ``row_column``.  Every NULL-key row is kept.

    The key leads the window: rows are sorted by it before they are ranked, and it tells
    most rows apart at once, where ``within`` has few values.
    """
    order = [F.col(c).asc_nulls_last() for c in order_columns] + [F.col(row_column).asc()]
    partition = _group(key, [row_column]) + [F.col(c) for c in within]
    return _keep_first(df, partition, order)


def latest_per_key(df: DataFrame, key: str,
                   recency: tuple[str, ...] = ("modified_at", "file_id"),
                   identity: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """The most recent row of every non-NULL key, by ``recency`` descending.

    Applying uploads one after another in ``recency`` order and replacing a
    key's row each time leaves exactly this row.  NULL keys never match, so
    each such row (told apart by ``identity``) stays on its own.
    """
    order = [F.col(c).desc() for c in recency]
    return _keep_first(df, _group(key, list(identity)), order)
