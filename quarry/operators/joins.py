"""Join helpers that keep their shuffle and broadcast behaviour explicit.

* ``checked_broadcast`` broadcasts a side only after measuring it against a
  row bound (``quarry.broadcast.maxRows``, default 2,000,000) and a byte bound
  (``quarry.broadcast.maxBytes``, default 256 MB); above either the join stays a shuffle join, where adaptive execution can split skewed
  partitions.
* ``existence_flag`` adds a boolean "has a parent" column without ever
  multiplying child rows.  When the parent is too large to broadcast the join
  is a sort-merge left join; a hot child key (or a flood of NULL keys) lands
  in one shuffle partition of the child side, which adaptive execution's
  skew-join handling splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
FIXED_CELL_BYTES = 16


def broadcast_row_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("quarry.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """TRUE when ``df`` is within the row bound and its cells are within the byte bound.

    One cheap action on the small side: it stops at the row bound, and reads
    only the columns whose cells differ in size.
    """
    limit = broadcast_row_limit(df) if max_rows is None else max_rows
    conf = df.sparkSession.conf.get("quarry.broadcast.maxBytes", None)
    size = F.lit(FIXED_CELL_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            column = F.to_json(F.struct(column))
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(column), F.lit(0))
    rows, total = df.limit(limit + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= limit and (total or 0) <= (int(conf) if conf else DEFAULT_BROADCAST_BYTES)


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it fits (see ``fits_broadcast``), else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def existence_flag(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
                   flag: str, parent_unique: bool = True, parent_rows: int | None = None) -> DataFrame:
    """``child`` plus ``flag``: TRUE when ``child_col`` equals some ``parent_col`` value.

    The parent key set is deduplicated unless ``parent_unique`` says it already
    is (a curated table is unique by key), so the left join never multiplies
    child rows.  Strategy, cheapest first:

    1. the parent key set is small: broadcast it;
    2. the parent is large but the child's distinct keys are few (an
       incremental batch against a table that keeps growing): broadcast the
       child's keys to cut the parent down to the keys that can match, then
       broadcast that remainder - the parent is scanned (one column) but
       never shuffled;
    3. both are large: sort-merge left join, with adaptive skew handling.

    ``parent_rows``, an upper bound of the parent's rows known without a scan
    (for a stored table, from its load metrics), replaces counting the parent.
    """
    limit = broadcast_row_limit(child)
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    if not parent_unique:
        keys = keys.distinct()
    if parent_rows is None or isinstance(keys.schema[0].dataType, StringType):
        parent_large = not fits_broadcast(keys)
    else:
        parent_large = parent_rows > limit
    if parent_large:
        wanted = child.select(F.col(child_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
        if fits_broadcast(wanted):
            keys = F.broadcast(keys.join(F.broadcast(wanted), "_parent_key", "left_semi"))
    else:
        keys = F.broadcast(keys)
    keys = keys.withColumn("_parent_hit", F.lit(True))
    return (
        child.join(keys, child[child_col] == keys["_parent_key"], "left")
        .withColumn(flag, F.coalesce(F.col("_parent_hit"), F.lit(False)))
        .drop("_parent_key", "_parent_hit")
    )


def semi(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Children whose key exists in the parent; never multiplies rows."""
    keys = checked_broadcast(parent.select(F.col(parent_col).alias("_parent_key")))
    return child.join(keys, child[child_col] == keys["_parent_key"], "left_semi")


def anti(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Children whose key has no parent; a NULL key is an orphan."""
    keys = checked_broadcast(parent.select(F.col(parent_col).alias("_parent_key")))
    return child.join(keys, child[child_col] == keys["_parent_key"], "left_anti")
