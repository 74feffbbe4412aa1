"""Report jobs over the curated tables of the worked example."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import EXAMPLE_DAY, RUN_DATE, rejects, table, warehouse, zone
from quarry.plans import history, load
from quarry.plans import reports as r
from quarry.plans.retail import ORDERS, PRODUCTS, SPECS
from quarry.session import list_dir
from quarry.sinks.buckets import bucketed_table

ROWS_PER_BUCKET = 2_000_000


def top_orders_for_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-value orders of 2025-04-01 (NULL amounts last, ties by order_id)."""
    return r.top_orders_for_date(table(spark, source_dir, "orders"), EXAMPLE_DAY)


def top_orders_per_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-value orders of every date partition."""
    return r.top_orders_per_date(table(spark, source_dir, "orders"))


def filter_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored order of 2025-04-01, read through its partition only."""
    return r.partition_day(table(spark, source_dir, "orders"), EXAMPLE_DAY)


def revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.revenue_summary(table(spark, source_dir, "orders"))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.daily_revenue(table(spark, source_dir, "orders"))


def products_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.products_per_department(table(spark, source_dir, "products"))


def join_items_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.join_items_products(table(spark, source_dir, "order_items"), table(spark, source_dir, "products"))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.top_products(table(spark, source_dir, "order_items"), table(spark, source_dir, "products"))


def items_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.items_by_department(table(spark, source_dir, "order_items"), table(spark, source_dir, "products"))


def reorder_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.reorder_rate_by_department(table(spark, source_dir, "order_items"),
                                        table(spark, source_dir, "products"))


def reorder_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.reorder_rate_by_product(table(spark, source_dir, "order_items"))


def top_products_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.top_products_per_department(table(spark, source_dir, "order_items"),
                                         table(spark, source_dir, "products"))


def avg_basket_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.avg_basket_size(table(spark, source_dir, "order_items"))


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.basket_size_histogram(table(spark, source_dir, "order_items"))


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.orders_without_items(table(spark, source_dir, "orders"), table(spark, source_dir, "order_items"))


def rejects_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.rejects_by_reason(rejects(spark, source_dir, "order_items"))


def rejects_by_dataset_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.rejects_by_dataset_reason(
        {name: rejects(spark, source_dir, name) for name in ("products", "orders", "order_items")})


def approx_distinct_users_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.approx_distinct_users_per_day(table(spark, source_dir, "orders"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.approx_order_value_quantiles(table(spark, source_dir, "orders"))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 1% of all stored order lines, with their share."""
    return r.frequent_products(table(spark, source_dir, "order_items"))


def top_users_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten biggest buyers of every month by revenue, with their share of the month."""
    return r.top_users_by_revenue(table(spark, source_dir, "orders"))


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of new buyers and the share of them that orders again in each later month."""
    return r.user_retention(table(spark, source_dir, "orders"))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every product, the ten products most often found in the same order."""
    return r.bought_together(table(spark, source_dir, "order_items"))


def by_order(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Lines and orders in as many buckets of ``order_id``, for joins on it that move no rows.

    A copy belongs to one state of its table: the next load makes a new one.
    """
    wh = warehouse(spark, source_dir)
    buckets = 8 + (wh.row_bound("order_items") or 0) // ROWS_PER_BUCKET
    copies = {}
    for name in ("order_items", "orders"):
        state = max(changed for child, _, _, changed in list_dir(spark, wh.table_path(name)) if child == "_SUCCESS")
        path = f"{wh.root}/by_order/{name}-{state}-{buckets}"
        copies[name] = bucketed_table(spark, f"{name}_by_order_{zlib.crc32(path.encode())}", path,
                                      wh.table(SPECS[name]), "order_id", buckets)
    return copies


def lines_off_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines filed under another date than their order."""
    copies = by_order(spark, source_dir)
    return r.lines_off_order_date(copies["order_items"], copies["orders"])


def false_first_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines flagged as first purchases of a product that the customer had bought before."""
    copies = by_order(spark, source_dir)
    return r.false_first_purchases(copies["order_items"], copies["orders"])


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each catalogue product with its period of validity."""
    z = zone(spark, source_dir)
    return history.versions(load.tagged_rows(z.table("raw_products"), z.uploads(SPECS), PRODUCTS, RUN_DATE), PRODUCTS)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the revenue of each month looked after the uploads of that and each later month."""
    z = zone(spark, source_dir)
    uploads = z.uploads({"orders": ORDERS})
    return history.revenue_restatements(load.tagged_rows(z.table("raw_orders"), uploads, ORDERS, RUN_DATE), uploads)
