"""Incremental-run jobs: merging a batch, what it changes, and the table maintenance around it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import RUN_DATE, reject_schema, warehouse, zone
from quarry.operators.merge import change_kinds
from quarry.operators.quality import REASON
from quarry.plans import corrections, erasure, load
from quarry.plans.replay import replay_warehouse
from quarry.plans.retail import ORDER_ITEMS, ORDERS, PRODUCTS, SPECS
from quarry.plans.runs import fresh_warehouse, pending_uploads, run_loads
from quarry.plans.runs import register_tables as register
from quarry.sinks import tables
from quarry.sinks import rejects as reject_files
from quarry.sources import uploads as up
from quarry.sources.raw import RawZone


def recorded_and_pending(z: RawZone) -> tuple[DataFrame, DataFrame]:
    """Uploads the manifest (``processed_files``) records, and the ones still pending."""
    discovered = z.uploads(SPECS)
    recorded = discovered.join(z.manifest.select(*up.IDENTITY), up.IDENTITY, "left_semi")
    pending = up.pending_files(discovered, z.manifest)
    return recorded, pending


def orders_target_and_source(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Orders as earlier runs stored them (target) and the pending uploads' rows (source)."""
    z = zone(spark, source_dir)
    recorded, pending = recorded_and_pending(z)
    raw = z.table("raw_orders")
    target = load.curated_rows(load.tagged_rows(raw, recorded, ORDERS, RUN_DATE), ORDERS)
    source = load.curated_rows(load.tagged_rows(raw, pending, ORDERS, RUN_DATE), ORDERS)
    return target, source


def upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the orders table from earlier runs' uploads, merge the pending ones, read it back."""
    target, source = orders_target_and_source(spark, source_dir)
    wh = fresh_warehouse(spark, "upsert")
    path = wh.table_path("orders")
    tables.upsert_table(spark, target, path, ORDERS.schema, [ORDERS.key], ORDERS.partition_by,
                        wh.staging("create"))
    tables.upsert_table(spark, source, path, ORDERS.schema, [ORDERS.key], ORDERS.partition_by,
                        wh.staging("merge"))
    return tables.read_table(spark, path, ORDERS.schema)


def merge_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the pending batch changes the orders table: inserted, updated, unchanged keys."""
    target, source = orders_target_and_source(spark, source_dir)
    kinds = change_kinds(target, source, [ORDERS.key])
    return kinds.groupBy("change").agg(F.count(F.lit(1)).alias("row_count"))


def partition_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders the pending batch moves to another date partition."""
    target, source = orders_target_and_source(spark, source_dir)
    old = target.select("order_id", F.col("date").alias("old_date"))
    return (source.select("order_id", F.col("date").alias("new_date")).join(old, "order_id", "inner")
            .where(~F.col("old_date").eqNullSafe(F.col("new_date")))
            .select("order_id", "old_date", "new_date"))


def load_multi_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every stored order: the upload that supplied it, and how many uploads carried it."""
    z = zone(spark, source_dir)
    tagged = load.tagged_rows(z.table("raw_orders"), z.uploads(SPECS), ORDERS, RUN_DATE) \
        .where(F.col("order_id").isNotNull())
    latest_valid = F.max(F.when(F.col(REASON).isNull(), F.struct(*load.RECENCY)))
    return (tagged.groupBy("order_id").agg(latest_valid.alias("supplier"), F.count(F.lit(1)).alias("uploads_seen"))
            .where(F.col("supplier").isNotNull())
            .select("order_id", F.col("supplier.file_id").cast("bigint").alias("file_id"), "uploads_seen"))


def write_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the final orders table afresh, partitioned by date, and count each partition read back."""
    orders = warehouse(spark, source_dir).table(ORDERS)
    wh = fresh_warehouse(spark, "partitioned")
    path = wh.table_path("orders")
    tables.write_table(orders, path, ORDERS.partition_by)
    return tables.partition_file_counts(spark, path, ["date"]).select(
        F.col("date").cast("date"), F.col("row_count").cast("bigint"))


def compact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the stored order_items table in place; report rows and files per partition."""
    wh = warehouse(spark, source_dir)
    path = wh.table_path("order_items")
    tables.compact_table(spark, path, ORDER_ITEMS.stored_schema, ["date"], wh.staging("compact"))
    return tables.partition_file_counts(spark, path, ["date"]).select(
        F.col("date").cast("date"), F.col("row_count").cast("bigint"), F.col("file_count").cast("bigint"))


def register_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the three tables by name and count what a query by name sees per partition."""
    names = register(spark, warehouse(spark, source_dir))
    parts = []
    for name in names:
        spec = SPECS[name]
        date = F.col("date") if "date" in spec.partition_by else F.lit(None).cast("date")
        parts.append(spark.table(name).groupBy(date.alias("date")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "date", F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-line rejects as headed CSV in a dated batch folder and read them back."""
    z = zone(spark, source_dir)
    stored = warehouse(spark, source_dir)
    parents = {"orders": stored.table(ORDERS), "products": stored.table(PRODUCTS)}
    tagged = load.tagged_rows(z.table("raw_order_items"), z.uploads(SPECS), ORDER_ITEMS, RUN_DATE, parents)
    wh = fresh_warehouse(spark, "rejects")
    folder = wh.rejects_path("order_items", RUN_DATE, "b0")
    staged = wh.staging("rejects")  # the writer first asks whether there are any
    load.reject_rows(tagged, ORDER_ITEMS).write.parquet(staged)
    reject_files.write_rejects(spark.read.parquet(staged), folder)
    return reject_files.read_rejects(spark, wh.rejects_path("order_items", RUN_DATE), reject_schema(ORDER_ITEMS))


def rerun_is_noop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load again on the same day and show nothing changes."""
    z = zone(spark, source_dir)
    wh = warehouse(spark, source_dir)
    before = {}
    snapshot = fresh_warehouse(spark, "rerun")
    for name, spec in SPECS.items():
        path = snapshot.table_path(name)
        tables.write_table(wh.table(spec), path)
        before[name] = tables.read_table(spark, path, spec.schema)
    pending = pending_uploads(z, wh).groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()
    pending_by = {r["dataset"]: r["n"] for r in pending}
    run_loads(spark, z, wh, RUN_DATE)
    rows = []
    for name, spec in SPECS.items():
        after = wh.table(spec)
        keys = [spec.key]
        cols = [c for c in spec.column_names if c != spec.key]
        a = after.select(*keys, *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(1).alias("_a"))
        b = before[name].select(*keys, *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(1).alias("_b"))
        same = F.col("_a").isNotNull() & F.col("_b").isNotNull()
        for c in cols:
            same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        diff = a.join(b, keys, "full_outer").agg(
            F.count(F.when(~same, 1)).alias("changed_rows"),
            F.count(F.col("_a")).alias("table_rows"))
        rows.append(diff.select(F.lit(name).alias("dataset"),
                                F.lit(pending_by.get(name, 0)).cast("bigint").alias("pending_uploads"),
                                F.col("table_rows").cast("bigint"), F.col("changed_rows").cast("bigint")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def replay_daily_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run day and dataset: uploads, rows loaded and rows rejected by a day-by-day replay."""
    from quarry.plans.replay import replay_daily_runs as replay

    return replay(zone(spark, source_dir))


BACKFILL_FROM = dt.datetime(2025, 4, 1)


def backfill_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the uploads since April first, then all earlier ones; show what became of each order of the earlier ones.

    'inserted' means that the table had no such order before; 'superseded' that it kept a later upload's row.
    """
    z, wh = zone(spark, source_dir), fresh_warehouse(spark, "backfill")
    uploads = z.uploads({"orders": ORDERS})
    raw = z.table("raw_orders")
    early = F.col("modified_at") < F.lit(BACKFILL_FROM).cast("timestamp_ntz")
    for part in (uploads.where(~early), uploads.where(early)):
        load.apply_uploads(spark, wh, ORDERS, raw, part, RUN_DATE, SPECS)
    carried = load.tagged_rows(raw, uploads.where(early), ORDERS, RUN_DATE).where(F.col(REASON).isNull()).select("order_id")
    from_early = F.col("_modified_at") < F.lit(BACKFILL_FROM).cast("timestamp_ntz")
    return wh.stored(ORDERS).join(carried, "order_id", "left_semi").select(
        "order_id", F.when(from_early, "inserted").otherwise("superseded").alias("outcome"),
        *[c for c in ORDERS.column_names if c != "order_id"])


def retry_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the uploads day by day, then load the order lines whose order or product arrived after them."""
    wh = fresh_warehouse(spark, "retry")
    replay_warehouse(spark, zone(spark, source_dir), wh)
    recovered = corrections.retry_orphans(spark, wh, ORDER_ITEMS, "first")
    return recovered.select(*ORDER_ITEMS.column_names, F.col("run_date").alias("run_day"), REASON)


def retract_truncated_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all uploads, then take those back whose size is not what their uploader announced."""
    z, wh = zone(spark, source_dir), fresh_warehouse(spark, "retract")
    run_loads(spark, z, wh, RUN_DATE)
    truncated = up.size_mismatches(z.uploads(SPECS, ("declared_size_bytes",)))
    return corrections.retract_uploads(spark, z, wh, truncated, RUN_DATE, "truncated")


EXAMPLE_CUSTOMER = 777


def erase_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all uploads, then erase one customer; show what each table and its rejects lost per date."""
    wh = fresh_warehouse(spark, "erase")
    run_loads(spark, zone(spark, source_dir), wh, RUN_DATE)
    return erasure.erase_customer(spark, wh, EXAMPLE_CUSTOMER)
