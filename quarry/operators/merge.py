"""Key-based merge of a batch into a table, as pure DataFrame algebra."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import checked_broadcast


def merge_frames(target: DataFrame, source: DataFrame, keys: list[str], replaced: DataFrame | None = None) -> DataFrame:
    """Target rows whose key is not in the source (or in ``replaced``, if given), plus every source row.

    A match replaces all columns (NULLs included); keys compare with ``=``, so
    NULL keys never match.  Applying the same source twice gives the same
    result.  A batch small enough to broadcast (checked) removes its matches
    from the target without shuffling the target.
    """
    kept = target.join(checked_broadcast(source.select(*keys) if replaced is None else replaced), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Source keys (non-NULL) that occur more than once."""
    nonnull = source
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    return nonnull.groupBy(*keys).count().where(F.col("count") > 1)


def change_kinds(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Each source row with ``change``: inserted, updated or unchanged.

    'updated' means some column differs, NULL equal to NULL and different from
    a value.
    """
    values = [c for c in source.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values],
                      F.lit(True).alias("_matched"))
    joined = source.join(t, keys, "left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (F.when(F.col("_matched").isNull(), F.lit("inserted"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    return joined.select(*source.columns, change.alias("change"),
                         *[F.col(f"_old_{c}") for c in values])
