"""Single steps of the load, exposed on their own for inspection and testing."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import rules
from quarry.functions.casts import cast_columns, to_double
from quarry.jobs.common import RUN_DATE, rejects, table, warehouse, zone
from quarry.operators import joins
from quarry.operators import quality
from quarry.operators.quality import REASON, first_failure, rule_checks
from quarry.plans import load
from quarry.plans.retail import NULL_REQUIRED, ORDER_ITEMS, ORDERS, PRODUCTS, SPECS
from quarry.plans.runs import fresh_warehouse


def _cast_raw(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    raw = zone(spark, source_dir).table({"products": "raw_products", "orders": "raw_orders",
                                         "order_items": "raw_order_items"}[spec.name])
    return cast_columns(raw, list(spec.columns), keep=["file_id", spec.row_column])


def cast_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed order line with its cells cast to the declared types."""
    return _cast_raw(spark, source_dir, ORDER_ITEMS)


def normalize_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order amounts as doubles, with NaN and infinity turned into NULL."""
    raw = zone(spark, source_dir).table("raw_orders")
    return raw.select("file_id", "sheet_row", to_double("total_amount").alias("total_amount"))


def _flag(df: DataFrame, cond) -> DataFrame:
    return df.select("file_id", "sheet_row", cond.alias("failed"))


def rule_any_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flag(_cast_raw(spark, source_dir, ORDERS), rules.any_null("order_id", "user_id", "date"))


def rule_null_in(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flag(_cast_raw(spark, source_dir, ORDER_ITEMS), rules.null_in("id", "order_id", "product_id"))


def rule_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flag(_cast_raw(spark, source_dir, ORDERS), rules.negative("total_amount"))


def rule_future_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flag(_cast_raw(spark, source_dir, ORDERS), rules.after("date", RUN_DATE))


def _deduped_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.dedupe(_cast_raw(spark, source_dir, ORDERS), ORDERS)


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (upload, order_id), every NULL-id row kept."""
    return _deduped_orders(spark, source_dir).select("file_id", "sheet_row", *ORDERS.column_names)


def tag_first_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _deduped_orders(spark, source_dir)
    return df.select("file_id", "sheet_row", first_failure(rule_checks(ORDERS, RUN_DATE)).alias(REASON))


def split_valid_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    tagged = _deduped_orders(spark, source_dir).withColumn(REASON, first_failure(rule_checks(ORDERS, RUN_DATE)))
    valid, rejected = quality.split_valid_rejected(tagged)
    v = valid.groupBy("file_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    r = rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected_rows"))
    files = tagged.select("file_id").distinct()
    return (files.join(v, "file_id", "left").join(r, "file_id", "left")
            .fillna(0, ["valid_rows", "rejected_rows"])
            .select("file_id", F.col("valid_rows").cast("bigint"), F.col("rejected_rows").cast("bigint")))


def _lines_passing_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order lines of every upload, deduplicated, minus NULL-key rejects."""
    z = zone(spark, source_dir)
    conformed = load.conform(z.table("raw_order_items"), z.uploads(SPECS), ORDER_ITEMS)
    kept = load.dedupe(conformed, ORDER_ITEMS)
    reason = first_failure(rule_checks(ORDER_ITEMS, RUN_DATE))
    return kept.where(F.coalesce(reason != NULL_REQUIRED, F.lit(True)))


def fk_semi(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines_passing_rules(spark, source_dir)
    return joins.semi(lines, table(spark, source_dir, "orders"), "order_id", "order_id") \
        .select("file_id", "sheet_row", "id", "order_id")


def fk_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines_passing_rules(spark, source_dir)
    return (joins.anti(lines, table(spark, source_dir, "orders"), "order_id", "order_id")
            .select("file_id", "sheet_row", "id", "order_id", F.lit("orphan_order_id").alias(REASON)))


def fk_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines_passing_rules(spark, source_dir)
    wh = warehouse(spark, source_dir)
    parents = {"orders": wh.table(ORDERS), "products": wh.table(PRODUCTS)}
    bounds = {name: wh.row_bound(name) for name in parents}
    if load.has_large_parent(lines, bounds):
        staged = fresh_warehouse(spark, "lines").staging("lines")
        lines.write.parquet(staged)
        lines = spark.read.parquet(staged)
    spec_fk_only = dataclasses.replace(ORDER_ITEMS, rules=())
    tagged = load.tag(lines, spec_fk_only, RUN_DATE, parents, bounds)
    return tagged.select("file_id", "sheet_row", "id", REASON)


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored orders table read with its declared schema, keeping only order_id."""
    return table(spark, source_dir, "orders").select("order_id")


def distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "products").select("product_id").distinct()


def count_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name in ("products", "orders", "order_items"):
        part = rejects(spark, source_dir, name).agg(F.count(F.lit(1)).alias("reject_count")) \
            .select(F.lit(name).alias("dataset"), F.col("reject_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("written", F.col("reject_count") > 0)


UNION_REJECT_COLUMNS = [
    "dataset", "file_id", "sheet_row", "order_num", "order_id", "user_id", "order_timestamp",
    "total_amount", "date", "id", "days_since_prior_order", "product_id", "add_to_cart_order",
    "reordered", REASON,
]


def union_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and order-line rejects stacked by column name."""
    stacked = quality.union_rejects({"orders": rejects(spark, source_dir, "orders"),
                             "order_items": rejects(spark, source_dir, "order_items")})
    return stacked.select(*UNION_REJECT_COLUMNS)
