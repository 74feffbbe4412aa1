"""Corrections of stored tables: rejected lines that turn out good, and uploads that turn out bad."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.operators.joins import checked_broadcast
from quarry.operators.quality import REASON, tag_rows
from quarry.plans import load
from quarry.plans.retail import LOAD_ORDER, SPECS
from quarry.session import path_exists
from quarry.sinks.erasures import without_erased
from quarry.sinks.quarantine import add_rejects, quarantined_rows, take_out
from quarry.sinks.tables import newest_rows, upsert_table
from quarry.sinks.warehouse import Warehouse
from quarry.sources.folder import FileZone
from quarry.sources.raw import RawZone
from quarry.spec import ORIGIN, ORIGIN_NAMES, DatasetSpec


def retry_orphans(spark: SparkSession, wh: Warehouse, spec: DatasetSpec, label: str) -> DataFrame:
    """Load quarantined rows of ``spec`` whose missing parents are stored by now; return them.

    A row comes back only if no stored row with its key is from a later upload; of several rows with one key
    the latest counts.  What comes back leaves the quarantine, everything else stays there.  ``label`` names this retry: the
    recovered rows are kept under it, and repeating a retry that stopped under its label completes it.
    """
    path = f"{wh.root}/recovered/{spec.name}-{label}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        orphans = quarantined_rows(wh, spec).where(F.col(REASON).isin([fk.reason for fk in spec.foreign_keys]))
        checked = tag_rows(orphans.withColumnRenamed(REASON, "_reason"), spec, None, load.parent_tables(wh, spec, SPECS),
                           {fk.parent: wh.row_bound(fk.parent) for fk in spec.foreign_keys})
        good = latest_per_key(checked.where(F.col(REASON).isNull()), spec.key, load.RECENCY, ("file_id", spec.row_column))
        good = good.drop(REASON).withColumnRenamed("_reason", REASON)
        good = good.select("*", *[F.col(c).alias(f.name) for c, f in zip(load.RECENCY, ORIGIN)])
        newest_rows(good, wh.stored(spec), [spec.key], ORIGIN_NAMES).write.mode("overwrite").parquet(path)
    recovered = spark.read.parquet(path)
    upsert_table(spark, recovered.select(*spec.stored_schema.fieldNames()), wh.table_path(spec.name), spec.stored_schema,
                 [spec.key], spec.partition_by, wh.staging(f"{spec.name}-retry"), check_unique=False, recency=ORIGIN_NAMES)
    take_out(wh, spec, recovered.select("file_id", spec.row_column))
    return recovered


def retract_uploads(spark: SparkSession, zone: RawZone | FileZone, wh: Warehouse, bad: DataFrame, as_of: dt.date,
                    label: str) -> DataFrame:
    """Bring the tables into the state they would have had without the uploads ``bad`` (file_id); return the changes.

    The result has a row for each stored row that goes or gets other values: dataset, row_key and change
    ('removed' or 'restored').  Only rows from ``bad``, and rows whose parent goes, are looked at: their keys get
    the next best row of another upload, read from ``zone``, or none.  Rejects of ``bad`` leave the quarantine,
    rows that lost their parent enter it.  The rows as they were are kept under ``label``, so repeating a
    retraction that stopped completes it, and repeating a complete one changes nothing.
    """
    bad = checked_broadcast(bad.select("file_id").distinct())
    root = f"{wh.root}/retractions/{label}"
    if path_exists(spark, f"{root}/changes/_SUCCESS"):
        return spark.read.parquet(f"{root}/changes")
    gone: dict[str, DataFrame] = {}
    changes = None
    for name in LOAD_ORDER:
        spec = SPECS[name]
        before = f"{root}/{name}/before"
        if not path_exists(spark, f"{before}/_SUCCESS"):
            stored = wh.stored(spec)
            hit = stored.join(bad.select(F.col("file_id").alias("_file_id")), "_file_id", "left_semi").select(spec.key)
            for fk in spec.foreign_keys:
                orphaned = checked_broadcast(gone[fk.parent].select(F.col(fk.parent_column).alias(fk.column)))
                hit = hit.unionByName(stored.join(orphaned, fk.column, "left_semi").select(spec.key))
            stored.join(checked_broadcast(hit.distinct()), spec.key, "left_semi").write.mode("overwrite").parquet(before)
        old = spark.read.schema(spec.stored_schema).parquet(before)

        uploads = wh.manifest().where(F.col("dataset") == name).dropDuplicates(["file_id"]).join(bad, "file_id", "left_anti")
        landed = load.conform(zone.rows(spec, uploads), uploads, spec)
        rows = load.dedupe(landed.join(checked_broadcast(old.select(spec.key)), spec.key, "left_semi").select(*landed.columns), spec)
        parents = load.parent_tables(wh, spec, SPECS) if spec.foreign_keys else None
        after = f"{root}/{name}/after"
        without_erased(wh, load.tag(rows, spec, as_of, parents)).write.mode("overwrite").parquet(after)
        tagged = spark.read.parquet(after)
        new = load.stored_rows(tagged, spec)
        upsert_table(spark, new, wh.table_path(name), spec.stored_schema, [spec.key], spec.partition_by,
                     wh.staging(f"{name}-retract"), check_unique=False, gone=old.select(spec.key))

        take_out(wh, spec, bad)
        orphans = tagged.where(F.col(REASON).isin([fk.reason for fk in spec.foreign_keys]))
        known = quarantined_rows(wh, spec).where(F.col("run") != label).select("file_id", spec.row_column)
        fresh = load.reject_rows(orphans, spec).join(known, ["file_id", spec.row_column], "left_anti")
        if spec.foreign_keys and not fresh.isEmpty():
            add_rejects(wh, spec, fresh.join(uploads.select("file_id", "batch"), "file_id"), label)

        gone[name] = old.select(spec.key).join(new.select(spec.key), spec.key, "left_anti")
        changed = changed_rows(old, new, spec).select(F.lit(name).alias("dataset"), F.col(spec.key).alias("row_key"), "change")
        changes = changed if changes is None else changes.unionByName(changed)
    changes.write.mode("overwrite").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes")


def changed_rows(old: DataFrame, new: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Keys of ``old`` that ``new`` lacks ('removed') or holds with another value ('restored')."""
    values = lambda df, name: df.select(spec.key, F.struct(*spec.non_key_columns).alias(name))
    joined = values(old, "_old").join(values(new, "_new"), spec.key, "left")
    return joined.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        spec.key, F.when(F.col("_new").isNull(), "removed").otherwise("restored").alias("change"))
