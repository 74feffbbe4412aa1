"""Load jobs: the curated tables, their rejects and the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import rejects, table, warehouse
from quarry.operators.quality import REASON
from quarry.plans.retail import LOAD_ORDER, SPECS
from quarry.plans.runs import register_tables


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated products: one row per product_id after every catalogue upload."""
    return table(spark, source_dir, "products")


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated orders, partitioned by date: one row per order_id."""
    return table(spark, source_dir, "orders")


def load_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order lines, partitioned by date, checked against stored orders and products."""
    return table(spark, source_dir, "order_items")


def products_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined catalogue rows (read back from the reject CSV files)."""
    return rejects(spark, source_dir, "products")


def orders_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined order rows with the first rule each broke."""
    return rejects(spark, source_dir, "orders")


def order_items_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined order lines: NULL keys and orphans."""
    return rejects(spark, source_dir, "order_items")


def load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and outcome ('loaded' or a reason): rows stored or rejected.

    The three curated tables can be queried by name afterwards.
    """
    wh = warehouse(spark, source_dir)
    register_tables(spark, wh)
    parts = []
    for name in LOAD_ORDER:
        loaded = wh.table(SPECS[name]).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("dataset"), F.lit("loaded").alias("outcome"), "row_count")
        rej = rejects(spark, source_dir, name).groupBy(REASON).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("dataset"), F.col(REASON).alias("outcome"), "row_count")
        parts += [loaded, rej]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 0).select("dataset", "outcome", F.col("row_count").cast("bigint"))
