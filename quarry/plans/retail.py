"""The worked example: an online grocery shop's catalogue, orders and order lines.

Three datasets land as uploads under ``raw/{dataset}/``: a product catalogue
as CSV and orders and order lines as spreadsheet exports.  Order lines refer
to orders and products, so parents load before the child.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, TimestampType

from quarry.functions.rules import not_after_today, not_negative, required
from quarry.spec import DatasetSpec, ForeignKey

# Rejection reasons written to ``_rejection_reason``.
NULL_REQUIRED = "null_required_field"
NEGATIVE_TOTAL = "negative_total_amount"
FUTURE_DATE = "future_order_date"
ORPHAN_ORDER = "orphan_order_id"
ORPHAN_PRODUCT = "orphan_product_id"

# "Today" of the run the example's uploads were prepared for.
EXAMPLE_RUN_DATE = dt.date(2025, 7, 1)

PRODUCTS = DatasetSpec(
    name="products",
    columns=(
        ("product_id", IntegerType()),
        ("department_id", IntegerType()),
        ("department", StringType()),
        ("product_name", StringType()),
    ),
    key="product_id",
    row_column="line_no",
    file_suffixes=(".csv",),
    rules=(required(NULL_REQUIRED, "product_id", "product_name"),),
)

ORDERS = DatasetSpec(
    name="orders",
    columns=(
        ("order_num", IntegerType()),
        ("order_id", IntegerType()),
        ("user_id", IntegerType()),
        ("order_timestamp", TimestampType()),
        ("total_amount", DoubleType()),
        ("date", DateType()),
    ),
    key="order_id",
    row_column="sheet_row",
    file_suffixes=(".xlsx",),
    partition_by=("date",),
    rules=(
        required(NULL_REQUIRED, "order_id", "user_id", "date"),
        not_negative(NEGATIVE_TOTAL, "total_amount"),
        not_after_today(FUTURE_DATE, "date"),
    ),
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    columns=(
        ("id", IntegerType()),
        ("order_id", IntegerType()),
        ("user_id", IntegerType()),
        ("days_since_prior_order", IntegerType()),
        ("product_id", IntegerType()),
        ("add_to_cart_order", IntegerType()),
        ("reordered", IntegerType()),
        ("order_timestamp", TimestampType()),
        ("date", DateType()),
    ),
    key="id",
    row_column="sheet_row",
    file_suffixes=(".xlsx",),
    partition_by=("date",),
    rules=(required(NULL_REQUIRED, "id", "order_id", "product_id"),),
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id", ORPHAN_ORDER),
        ForeignKey("product_id", "products", "product_id", ORPHAN_PRODUCT),
    ),
)

SPECS = {spec.name: spec for spec in (PRODUCTS, ORDERS, ORDER_ITEMS)}

# Parents before children.
LOAD_ORDER = ("products", "orders", "order_items")

# Raw tables holding each dataset's landed rows.
RAW_TABLES = {"products": "raw_products", "orders": "raw_orders", "order_items": "raw_order_items"}


def spec_for(dataset: str) -> DatasetSpec:
    try:
        return SPECS[dataset]
    except KeyError:
        raise ValueError(
            f"unknown dataset {dataset!r}; expected one of {', '.join(LOAD_ORDER)}") from None
