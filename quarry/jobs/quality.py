"""Data-quality monitors beyond the load itself: catalogue consistency, reject trends, late lines."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.casts import cast_text
from quarry.jobs.common import RUN_DATE, table, warehouse, zone
from quarry.operators.joins import checked_broadcast
from quarry.operators.quality import REASON
from quarry.plans import load
from quarry.plans.retail import ORDER_ITEMS, ORDERS, RAW_TABLES, SPECS


def department_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """department_id values that map to more than one department text in the curated catalogue.

    department_id does not determine department in the source; this lists each
    id with the distinct texts it carries (exact text, sorted) and the number of
    products per id, so the catalogue owner can reconcile them.
    """
    products = table(spark, source_dir, "products").where(F.col("department_id").isNotNull())
    return (products.groupBy("department_id")
            .agg(F.countDistinct("department").alias("departments"),
                 F.array_sort(F.collect_set("department")).alias("department_texts"),
                 F.count(F.lit(1)).alias("products"))
            .where(F.col("departments") > 1)
            .select("department_id", F.col("departments").cast("bigint"), "department_texts",
                    F.col("products").cast("bigint")))


def reject_rate_by_upload_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload day and dataset: surviving rows, rejected rows and the rejected share in percent."""
    z = zone(spark, source_dir)
    metrics = warehouse(spark, source_dir).committed_metrics()
    days = checked_broadcast(z.uploads(SPECS).select("file_id", F.to_date("modified_at").alias("upload_day")))
    per_day = (metrics.join(days, "file_id", "inner")
               .groupBy("upload_day", "dataset")
               .agg(F.sum(F.col("rows_valid") + F.col("rows_rejected")).alias("rows_surviving"),
                    F.sum("rows_rejected").alias("rows_rejected")))
    pct = F.when(F.col("rows_surviving") > 0,
                 F.round(F.col("rows_rejected").cast("decimal(20,0)") * 100
                         / F.col("rows_surviving").cast("decimal(20,0)"), 2).cast("double"))
    return per_day.select("upload_day", "dataset", F.col("rows_surviving").cast("bigint"),
                          F.col("rows_rejected").cast("bigint"), pct.alias("reject_pct"))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that arrived before any valid copy of their order, per line date.

    For each surviving line passing the row rules, compare its upload time with
    the first upload holding a valid row of its order.  ``lines_early`` counts
    lines whose order came later (they are orphans to a load that runs between
    the two uploads); ``max_wait_days`` is the longest such gap, which bounds
    how long an orphan check should wait before rejecting.
    """
    z = zone(spark, source_dir)
    uploads = z.uploads(SPECS)
    orders = load.tagged_rows(z.table("raw_orders"), uploads, ORDERS, RUN_DATE)
    first_valid = (orders.where(F.col(REASON).isNull()).groupBy("order_id")
                   .agg(F.min("modified_at").alias("_order_arrival")))
    lines = load.tagged_rows(z.table("raw_order_items"), uploads,
                             dataclasses.replace(ORDER_ITEMS, foreign_keys=()), RUN_DATE)
    lines = lines.where(F.col(REASON).isNull()).select("order_id", "date", "modified_at")
    joined = lines.join(first_valid, "order_id", "inner").where(F.col("_order_arrival") > F.col("modified_at"))
    wait = F.datediff(F.to_date("_order_arrival"), F.to_date("modified_at"))
    return (joined.groupBy("date").agg(F.count(F.lit(1)).alias("lines_early"), F.max(wait).alias("max_wait_days"))
            .select("date", F.col("lines_early").cast("bigint"), F.col("max_wait_days").cast("int")))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the text cells, each led by its length, so that only rows with equal cells agree; NULL is no empty text."""
    cells = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def duplicate_copy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload: rows read, rows that exactly repeat another row of the same upload, and their share.

    A repeat has every text cell equal (NULL equal to NULL) to another row of
    the upload; tracking the share over time shows an exporter going wrong.
    One aggregation per raw table with a distinct count of the rows' SHA-256 digests, which take
    less memory than the rows.
    """
    z = zone(spark, source_dir)
    uploads = checked_broadcast(z.uploads(SPECS).select("file_id", "dataset"))
    parts = []
    for name, spec in SPECS.items():
        raw = z.table(RAW_TABLES[name])
        row = row_digest([c for c in raw.columns if c not in ("file_id", spec.row_column)])
        per = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"),
                                         F.countDistinct(row).alias("_distinct"))
        parts.append(per.join(uploads.where(F.col("dataset") == name), "file_id", "inner"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    repeats = F.col("rows_read") - F.col("_distinct")
    pct = F.round(repeats.cast("decimal(20,0)") * 100 / F.col("rows_read").cast("decimal(20,0)"), 2)
    return out.select("file_id", "dataset", F.col("rows_read").cast("bigint"),
                      repeats.cast("bigint").alias("exact_repeats"), pct.cast("double").alias("repeat_pct"))


def conflicting_copy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload: keys with several rows that agree, keys with rows that disagree, and both shares.

    Agreeing copies come from an exporter that sends rows twice, disagreeing ones from corrections within an
    upload.  Rows agree when the least and the greatest of them are equal in all declared columns after casting.
    """
    z = zone(spark, source_dir)
    parts = None
    for name, spec in SPECS.items():
        typed = z.table(RAW_TABLES[name]).select("file_id", *[cast_text(c, t).alias(c) for c, t in spec.columns])
        values = F.struct(*spec.non_key_columns)
        keys = typed.where(F.col(spec.key).isNotNull()).groupBy("file_id", spec.key).agg(
            F.count(F.lit(1)).alias("copies"), (~F.min(values).eqNullSafe(F.max(values))).alias("conflict"))
        part = keys.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("key_count"), F.count_if((F.col("copies") > 1) & ~F.col("conflict")).alias("repeated_keys"),
            F.count_if("conflict").alias("conflicting_keys")).withColumn("dataset", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    counts = ["key_count", "repeated_keys", "conflicting_keys"]
    found = z.uploads(SPECS).select("file_id", "dataset").join(parts, ["file_id", "dataset"], "left").fillna(0, counts)
    share = lambda c: F.when(F.col("key_count") > 0, F.col(c) / F.col("key_count"))
    return found.select(F.col("file_id").cast("bigint"), "dataset", *counts, share("repeated_keys").alias("repeated_share"),
                        share("conflicting_keys").alias("conflicting_share"))
