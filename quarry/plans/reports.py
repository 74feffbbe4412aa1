"""Reports over the curated tables.

Each report is a function from DataFrames to a DataFrame.  Money is summed
as a decimal, so totals are exact and do not depend on summation order;
"rounded" always means half away from zero.  Order lines are pre-aggregated
per product before they meet the product dimension: the join then moves one
row per product instead of every line, and a product on a third of all
lines is reduced map-side like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import checked_broadcast
from quarry.operators.quality import REASON

MONEY = "decimal(38,12)"
COUNT = "decimal(20,0)"
# Decimals hold the sums of amounts below this. Larger ones have no cents as doubles; they are summed as such.
EXACT_BELOW = 1e15


def exact_money(c: str) -> Column:
    """The amount as a decimal; NULL when it is too large to be summed as one (see ``huge_money``)."""
    return F.when(F.abs(c) < EXACT_BELOW, F.col(c)).cast(MONEY)


def huge_money(c: str) -> Column:
    return F.when(F.abs(c) >= EXACT_BELOW, F.col(c))


def money_total(count: Column | None = None) -> Column:
    """``_sum`` and ``_huge`` together, or their average over ``count`` rows, rounded to cents."""
    exact, huge = F.coalesce("_sum", F.lit(0).cast(MONEY)), F.coalesce("_huge", F.lit(0.0))
    if count is None:
        return F.round(exact, 2).cast("double") + huge
    return F.when(count > 0, F.round(exact / count.cast(COUNT), 2).cast("double") + huge / count)


def ratio(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """round(scale * num / den, places) in decimal arithmetic; NULL when den is 0 or NULL."""
    n = num.cast(COUNT) if scale == 1 else (num.cast(COUNT) * F.lit(scale))
    q = F.when(den != 0, n / den.cast(COUNT))
    return F.round(q, places).cast("double")


# --- orders -----------------------------------------------------------------

def partition_day(orders: DataFrame, day: dt.date) -> DataFrame:
    """All stored orders of one date partition (a partition filter on ``date``)."""
    return orders.where(F.col("date") == F.lit(day))


def top_orders_for_date(orders: DataFrame, day: dt.date, k: int = 10) -> DataFrame:
    return (partition_day(orders, day)
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id").asc())
            .limit(k)
            .select("order_id", "user_id", "total_amount", "order_timestamp"))


def top_orders_per_date(orders: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("date").orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id").asc())
    return (orders.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "order_id", "user_id", "total_amount"))


def _revenue_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("order_count"),
        F.sum(exact_money("total_amount")).alias("_sum"),
        F.sum(huge_money("total_amount")).alias("_huge"),
        F.count("total_amount").alias("_n"),
    ]


def revenue_summary(orders: DataFrame) -> DataFrame:
    agg = orders.agg(*_revenue_aggs())
    return agg.select(
        F.col("order_count").cast("bigint"),
        money_total().alias("total_revenue"), money_total(F.col("_n")).alias("avg_order_value"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    return daily_revenue_from_sums(orders.groupBy("date").agg(*_revenue_aggs()))


def daily_revenue_from_sums(agg: DataFrame) -> DataFrame:
    """Format per-date (order_count, ``_sum``, ``_huge``, non-NULL count ``_n``) as daily revenue."""
    return agg.select(
        "date", F.col("order_count").cast("bigint"),
        money_total().alias("revenue"), money_total(F.col("_n")).alias("avg_order_value"),
    )


# --- catalogue and lines ----------------------------------------------------

def products_per_department(products: DataFrame) -> DataFrame:
    return (products.groupBy("department").agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.col("product_count").desc(), F.col("department").asc_nulls_last()))


def lines_per_product(items: DataFrame) -> DataFrame:
    """Per product: line count, sum and count of non-NULL ``reordered`` (partially aggregated map-side)."""
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").alias("_reordered_sum"),
        F.count("reordered").alias("_reordered_n"),
    )


def _with_products(per_product: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    dim = products.select("product_id", *cols)
    return per_product.join(checked_broadcast(dim), "product_id", "inner")


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored line with its product's name and department (product_id is unique in products)."""
    dim = checked_broadcast(products.select("product_id", "product_name", "department"))
    return items.select("id", "order_id", "product_id", "reordered").join(dim, "product_id", "inner") \
        .select("id", "order_id", "product_id", "reordered", "product_name", "department")


def top_products(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per = _with_products(lines_per_product(items), products, ["product_name", "department"])
    return (per.groupBy("product_name", "department").agg(F.sum("lines").cast("bigint").alias("times_ordered"))
            .orderBy(F.col("times_ordered").desc(), F.col("product_name").asc_nulls_last(),
                     F.col("department").asc_nulls_last())
            .limit(k))


def items_by_department(items: DataFrame, products: DataFrame) -> DataFrame:
    per = _with_products(lines_per_product(items), products, ["department"])
    return (per.groupBy("department").agg(F.sum("lines").cast("bigint").alias("items_sold"))
            .orderBy(F.col("items_sold").desc(), F.col("department").asc_nulls_last()))


def reorder_rate_by_department(items: DataFrame, products: DataFrame) -> DataFrame:
    per = _with_products(lines_per_product(items), products, ["department"])
    agg = per.groupBy("department").agg(F.sum("_reordered_sum").alias("s"), F.sum("_reordered_n").alias("n"))
    return (agg.select("department", ratio(F.col("s"), F.col("n"), 1, 100).alias("reorder_pct"))
            .orderBy(F.col("reorder_pct").desc_nulls_last(), F.col("department").asc_nulls_last()))


def reorder_rate_by_product(items: DataFrame) -> DataFrame:
    per = lines_per_product(items)
    return per.select("product_id", F.col("lines").cast("bigint"),
                      ratio(F.col("_reordered_sum"), F.col("_reordered_n"), 1, 100).alias("reorder_pct"))


def top_products_per_department(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per = _with_products(lines_per_product(items), products, ["product_name", "department"])
    w = Window.partitionBy("department").orderBy(F.col("lines").desc(), F.col("product_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("department", F.col("rank").cast("int"), "product_id", "product_name",
                    F.col("lines").cast("bigint").alias("times_ordered")))


def basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))


def avg_basket_size(items: DataFrame) -> DataFrame:
    b = basket_sizes(items).agg(F.sum("basket_size").alias("lines"), F.count(F.lit(1)).alias("orders"))
    return b.select(ratio(F.col("lines"), F.col("orders"), 1).alias("avg_items_per_order"))


def basket_size_histogram(items: DataFrame) -> DataFrame:
    return (basket_sizes(items).groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("basket_size").cast("bigint"), F.col("orders").cast("bigint")))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "user_id", "date", "total_amount"))


# --- rejects ----------------------------------------------------------------

def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    return (rejects.groupBy(REASON).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("row_count").desc(), F.col(REASON).asc()))


def rejects_by_dataset_reason(rejects: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in rejects.items():
        part = df.groupBy(REASON).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("dataset"), REASON, "row_count")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("dataset", F.col("row_count").desc(), F.col(REASON).asc())


# --- approximate ------------------------------------------------------------

def approx_distinct_users_per_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per date (relative standard deviation ``rsd``)."""
    return orders.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch per month: rank error at most n / ``accuracy``."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("total_amount").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(q.alias("_q"))
            .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def frequent_products(items: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Products on at least ``min_share_pct`` percent of all lines, with their share.

    One aggregation pass: line counts per product are combined map-side, so a
    product on a third of all lines costs no more than any other.  The total
    is one count.  Shares are exact, so every product at or above the
    threshold appears and none below it.
    """
    total = items.count()
    if total == 0:
        return items.sparkSession.createDataFrame([], "product_id int, share_pct double")
    per = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per.select("product_id", (F.lit(100.0) * F.col("_n") / F.lit(total)).alias("share_pct"))
            .where(F.col("share_pct") >= F.lit(min_share_pct)))


def top_users_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar month, the ``k`` users with the most revenue and their share of it.

    Revenue per (month, user) is aggregated map-side first; the ranking window
    then sees one row per user and month, and a partial window limit keeps a
    month with millions of buyers from reaching one task whole.
    """
    per_user = (orders.where(F.col("total_amount").isNotNull())
                .groupBy(F.trunc("date", "month").alias("month"), "user_id")
                .agg(F.sum(exact_money("total_amount")).alias("_sum"), F.sum(huge_money("total_amount")).alias("_huge"),
                     F.count(F.lit(1)).alias("orders")))
    per_month = per_user.groupBy("month").agg(F.sum("_sum").alias("_month_sum"), F.sum("_huge").alias("_month_huge"))
    w = Window.partitionBy("month").orderBy(F.coalesce("_huge", F.lit(0.0)).desc(), F.coalesce("_sum", F.lit(0).cast(MONEY)).desc(),
                                            F.col("user_id").asc())
    top = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    exact_share = F.when(F.col("_month_sum") != 0, F.round(F.col("_sum") * 100 / F.col("_month_sum"), 2)).cast("double")
    share = F.when(F.col("_month_huge").isNull(), exact_share).otherwise(
        F.round(100 * F.coalesce("_huge", F.lit(0.0)) / F.col("_month_huge"), 2))
    return (top.join(per_month, "month", "inner")
            .select("month", F.col("rank").cast("int"), "user_id", F.col("orders").cast("bigint"),
                    money_total().alias("revenue"), share.alias("revenue_pct")))


# --- customers and baskets ---------------------------------------------------

def user_retention(orders: DataFrame) -> DataFrame:
    """Per cohort (month of a user's first order) and later month: how many of its users ordered again.

    Orders shrink to one row per user and month before anything else.
    """
    active = orders.select("user_id", F.trunc("date", "month").alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    users = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))
    return users.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "users", "cohort_size",
        ratio(F.col("users"), F.col("cohort_size"), 1, 100).alias("retention_pct"))


BASKET_PART = 256


def bought_together(items: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products found most often in the same order, with their lift.

    Products of an order meet in parts of about ``BASKET_PART`` products, so an order with thousands of them is
    spread over many tasks like any other work.  Pairs are counted before they are shuffled: a product in a tenth of all
    orders is a few rows per task.
    """
    baskets = items.select("order_id", "product_id").where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).alias("parts"))
    sized = baskets.join(parts, "order_id")
    one = sized.select("order_id", "product_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    other = sized.select("order_id", F.col("product_id").alias("companion_id"), F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    once = (one.join(other, ["order_id", "part"]).where(F.col("product_id") < F.col("companion_id"))
            .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    pair = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id"))
    both = once.select("orders_together", F.explode(F.array(pair("product_id", "companion_id"), pair("companion_id", "product_id"))).alias("p"))
    w = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), F.col("companion_id").asc())
    top = both.select("p.*", "orders_together").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    companions = holding.select(F.col("product_id").alias("companion_id"), F.col("_orders").alias("_companion_orders"))
    total = parts.agg(F.count(F.lit(1)).alias("_total"))
    lift = F.col("orders_together") * F.col("_total").cast("double") / (F.col("_orders") * F.col("_companion_orders").cast("double"))
    return (top.join(holding, "product_id").join(companions, "companion_id").join(F.broadcast(total))  # one row
            .select("product_id", "rank", "companion_id", "orders_together", lift.alias("lift")))


def lines_off_order_date(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored lines whose own date is missing or differs from their order's."""
    lines = items.select("id", "order_id", F.col("date").alias("line_date"))
    return (lines.join(orders.select("order_id", F.col("date").alias("order_date")), "order_id")
            .where(~F.col("line_date").eqNullSafe(F.col("order_date"))).select("id", "order_id", "line_date", "order_date"))


def false_first_purchases(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with ``reordered`` = 0 whose customer has a line of the same product on an earlier day.

    Customer and day are those of the line's order.  The first day per customer and product is found by an
    aggregation, so a reseller's thousands of lines of one product never meet in one window.
    """
    lines = items.select("id", "order_id", "product_id", "reordered").join(
        orders.select("order_id", "user_id", F.col("date").alias("order_date")), "order_id")
    first = lines.groupBy("user_id", "product_id").agg(F.min("order_date").alias("first_bought"))
    return (lines.where(F.col("reordered") == 0).join(first, ["user_id", "product_id"])
            .where(F.col("order_date") > F.col("first_bought"))
            .select("id", "order_id", "user_id", "product_id", "order_date", "first_bought"))


def lines_with_context(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored line with its order's amount and its product's name and department."""
    lines = items.select("id", "order_id", "product_id", "reordered", "order_timestamp", "date")
    dim = checked_broadcast(products.select("product_id", "product_name", "department"))
    return (lines.join(orders.select("order_id", "total_amount"), "order_id").join(dim, "product_id")
            .select(*lines.columns, "total_amount", "product_name", "department"))
