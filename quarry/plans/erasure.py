"""Erasing a customer from the curated tables and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import checked_broadcast
from quarry.plans.retail import ORDER_ITEMS, ORDERS
from quarry.session import path_exists
from quarry.sinks.erasures import erasures_path
from quarry.sinks.quarantine import quarantined_rows, take_out
from quarry.sinks.tables import upsert_table
from quarry.sinks.warehouse import Warehouse


def customers_orders(wh: Warehouse, user_id: int) -> DataFrame:
    """Orders stored for the customer, and rejected ones that nobody has a stored order for."""
    stored = wh.table(ORDERS).select("order_id", "user_id")
    rejected = quarantined_rows(wh, ORDERS).where((F.col("user_id") == user_id) & F.col("order_id").isNotNull())
    return (stored.where(F.col("user_id") == user_id).select("order_id")
            .unionByName(rejected.select("order_id").join(stored, "order_id", "left_anti")).distinct())


def erase_customer(spark: SparkSession, wh: Warehouse, user_id: int) -> DataFrame:
    """Remove every row that names the customer or one of their orders; return what each place lost per date.

    Columns: place, date, rows_erased and rows_left.  The request is written before anything is removed, and
    the tables are only rewritten once the report is complete.  Repeating an erasure that stopped therefore
    completes it, and repeating a complete one changes nothing.  Lines go before their orders do.
    """
    request, report = erasures_path(wh, user_id), f"{wh.root}/erasure_reports/{user_id}"
    if not path_exists(spark, f"{request}/_SUCCESS"):
        customer = spark.range(1).select(F.lit(user_id).alias("user_id"), F.lit(None).cast("int").alias("order_id"))
        orders = customers_orders(wh, user_id).select(F.lit(user_id).alias("user_id"), "order_id")
        customer.unionByName(orders).write.mode("overwrite").parquet(request)
    own = spark.read.parquet(request).where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_own"))
    own = checked_broadcast(own)

    def marked(rows: DataFrame) -> DataFrame:
        named = F.col("_own").isNotNull()
        if "user_id" in rows.columns:
            named = named | F.coalesce(F.col("user_id") == user_id, F.lit(False))
        return rows.join(own, F.col("order_id") == F.col("_own"), "left").withColumn("_erased", named)

    places = [(f"{spec.name}{suffix}", spec, rows) for spec in (ORDER_ITEMS, ORDERS)
              for suffix, rows in (("", wh.stored(spec)), ("_rejects", quarantined_rows(wh, spec)))]
    if not path_exists(spark, f"{report}/_SUCCESS"):
        counts = None
        for place, _, rows in places:
            part = marked(rows).groupBy("date").agg(
                F.count_if("_erased").alias("rows_erased"), F.count_if(~F.col("_erased")).alias("rows_left"))
            part = part.where(F.col("rows_erased") > 0).select(F.lit(place).alias("place"), "date", "rows_erased", "rows_left")
            counts = part if counts is None else counts.unionByName(part)
        counts.write.mode("overwrite").parquet(report)

    for place, spec, rows in places:
        gone = marked(rows).where("_erased")
        if place == spec.name:
            upsert_table(spark, rows.limit(0), wh.table_path(spec.name), spec.stored_schema, [spec.key], spec.partition_by,
                         wh.staging(f"{spec.name}-erase"), check_unique=False, gone=gone.select(spec.key))
        else:
            listed = wh.staging(f"{spec.name}-erased")
            gone.select("file_id", spec.row_column).write.parquet(listed)
            take_out(wh, spec, spark.read.parquet(listed))
    return spark.read.parquet(report)
