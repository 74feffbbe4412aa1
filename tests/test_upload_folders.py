"""Uploads of several folders may have equal file names; every job must load them all."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from quarry.jobs import incremental, operators, quality, reports
from quarry.session import checkpoint_root

DAY = dt.date(2025, 4, 1)
ORDER = "order_num string, order_id string, user_id string, order_timestamp string, total_amount string, date string"
LINE = "id string, order_id string, user_id string, days_since_prior_order string, product_id string, " \
       "add_to_cart_order string, reordered string, order_timestamp string, date string"


@pytest.fixture(scope="module")
def shops(spark):
    """Two shops export made-up orders and lines under the same file names, each into a folder of its own."""
    folder = f"{checkpoint_root(spark)}/two-shops-{uuid.uuid4().hex}"

    def put(name: str, schema: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    paths = ["orders/north/april.xlsx", "orders/south/april.xlsx", "order_items/north/lines.xlsx",
             "order_items/south/lines.xlsx", "products/list.csv"]
    put("landed_files", "file_id long, path string, dataset string, size_bytes long, modified_at timestamp_ntz", [
        (i, f"raw/{path}", path.split("/")[0], 100, dt.datetime(2025, 4, 2, i)) for i, path in enumerate(paths, start=1)])
    put("processed_files", "file_id long, path string, size_bytes long, modified_at timestamp_ntz, run_date date, "
        "archive_path string", [(5, "raw/products/list.csv", 100, dt.datetime(2025, 4, 2, 5), dt.date(2025, 4, 3),
                                 "archived/2025-04-03/list.csv")])
    order = lambda file, row, number, user, amount: (file, row, "1", number, user, None, amount, "2025-04-01")
    put("raw_orders", f"file_id long, sheet_row int, {ORDER}", [
        order(1, 2, "70", "5", "12.5"), order(2, 2, "80", "777", "7.5"), order(2, 3, "81", "6", "-1")])
    line = lambda file, row, number, order, user, product: (
        file, row, number, order, user, None, product, "1", "0", None, "2025-04-01")
    put("raw_order_items", f"file_id long, sheet_row int, {LINE}", [
        line(3, 2, "1", "70", "5", "7"), line(3, 3, "2", "70", "5", "8"),
        line(4, 2, "3", "80", "777", "7"), line(4, 3, "4", "99", "6", "7")])
    put("raw_products", "file_id long, line_no int, product_id string, department_id string, department string, "
        "product_name string", [(5, 2, "7", "1", "Bakery", "Rye"), (5, 3, "8", "1", "Dairy", "Milk")])
    return folder


@pytest.mark.parametrize("job,expected", [
    (reports.daily_revenue, [(DAY, 2, 20.0, 10.0)]),
    (reports.approx_distinct_users_per_day, [(DAY, 2.0)]),
    (reports.avg_basket_size, [(1.5,)]),
    (reports.approx_frequent_products, [(7, 200 / 3), (8, 100 / 3)]),
    (reports.approx_order_value_quantiles, [(DAY, 7.5, 12.5, 12.5)]),
    (reports.bought_together, [(7, 1, 8, 1, 1.0), (8, 1, 7, 1, 1.0)]),
    (reports.basket_size_histogram, [(1, 1), (2, 1)]),
    (incremental.compact_table, [(DAY, 3, 1)]),
    (operators.count_rejects, [("order_items", 1, True), ("orders", 1, True), ("products", 0, False)]),
    (quality.department_id_conflicts, [(1, 2, ["Bakery", "Dairy"], 2)]),
    (operators.distinct_keys, [(7,), (8,)]),
    (reports.filter_partition, [(1, 70, 5, None, 12.5, DAY), (1, 80, 777, None, 7.5, DAY)]),
    (operators.fk_anti, [(4, 3, 4, 99, "orphan_order_id")]),
    (operators.fk_semi, [(3, 2, 1, 70), (3, 3, 2, 70), (4, 2, 3, 80)]),
    (incremental.erase_customer, [("order_items", DAY, 1, 2), ("orders", DAY, 1, 1)]),
])
def test_equal_names_in_two_folders_are_both_loaded(spark, shops, job, expected):
    assert sorted(tuple(r) for r in job(spark, shops).collect()) == expected
