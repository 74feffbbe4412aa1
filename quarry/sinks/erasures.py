"""Requests to erase a customer, remembered so that later loads leave the customer out.

A request is kept as the customer's id and the ids of their orders, since a line may name only its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import checked_broadcast
from quarry.session import path_exists
from quarry.sinks.warehouse import Warehouse

KEYS = {"user_id": "int", "order_id": "int"}


def erasures_path(wh: Warehouse, user_id: int | None = None) -> str:
    return f"{wh.root}/erasures" + ("" if user_id is None else f"/request={user_id}")


def without_erased(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` without those that name an erased customer or one of their orders."""
    columns = rows.columns
    if not set(KEYS) & set(columns) or not path_exists(wh.spark, erasures_path(wh)):
        return rows
    schema = ", ".join(f"{name} {kind}" for name, kind in KEYS.items())
    erased = wh.spark.read.schema(schema).parquet(erasures_path(wh))
    for key in KEYS:
        if key in columns:
            keys = erased.select(key).where(F.col(key).isNotNull()).distinct()
            rows = rows.join(checked_broadcast(keys), key, "left_anti").select(*columns)
    return rows
