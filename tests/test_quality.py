"""Quality monitors against brute-force recomputation in pandas."""

from __future__ import annotations

import datetime as dt

from quarry.jobs import loads, quality
from tests.test_readers import local_folder


def test_department_id_conflicts_match_pandas(spark, sf001):
    products = loads.load_products(spark, sf001).toPandas()
    products = products[products["department_id"].notna()]
    expected = {}
    for dep_id, group in products.groupby("department_id"):
        texts = sorted(set(t for t in group["department"] if t is not None))
        if len(texts) > 1:
            expected[int(dep_id)] = (len(texts), texts, len(group))
    got = {r.department_id: (r.departments, list(r.department_texts), r.products)
           for r in quality.department_id_conflicts(spark, sf001).collect()}
    assert got == expected


def test_late_order_lines(spark):
    # Made-up uploads: lines on 1 June, orders on 1, 4 and 9 June; order 3 is first sent without its user.
    folder = local_folder(spark)
    june = [dt.datetime(2025, 6, day, 8) for day in (1, 4, 9)]
    files = [(1, "raw/orders/a.xlsx", "orders", 1, june[0]), (2, "raw/orders/b.xlsx", "orders", 1, june[1]),
             (3, "raw/orders/c.xlsx", "orders", 1, june[2]), (4, "raw/order_items/a.xlsx", "order_items", 1, june[0])]
    orders = [(1, 2, "1", "5"), (2, 2, "2", "5"), (2, 3, "3", None), (3, 2, "3", "5"), (3, 3, "2", "5")]
    lines = [(4, 2, "10", "1"), (4, 3, "11", "2"), (4, 4, "12", "3"), (4, 5, "13", "3"), (4, 6, "14", "99")]

    def put(name, rows, schema, *more):
        spark.createDataFrame(rows, schema).selectExpr("*", *more).write.parquet(f"{folder}/{name}.parquet")

    put("landed_files", files, "file_id long, path string, dataset string, size_bytes long, modified_at timestamp_ntz")
    put("raw_orders", orders, "file_id long, sheet_row int, order_id string, user_id string",
        "'2025-06-01' AS date", *[f"string(NULL) AS {c}" for c in ("order_num", "order_timestamp", "total_amount")])
    put("raw_order_items", lines, "file_id long, sheet_row int, id string, order_id string",
        "'7' AS product_id", "if(id = '13', '2025-05-31', '2025-06-01') AS date",
        *[f"string(NULL) AS {c}" for c in ("user_id", "days_since_prior_order", "add_to_cart_order", "reordered",
                                           "order_timestamp")])
    assert {tuple(r) for r in quality.late_order_lines(spark, folder).collect()} == {
        (dt.date(2025, 6, 1), 2, 8), (dt.date(2025, 5, 31), 1, 8)}


def test_digests_agree_only_for_equal_cells(spark):
    rows = [("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None), (None, "abc"), ("1:a", "-"), ("1:a", None), ("ab", "c")]
    df = spark.createDataFrame(rows, "a string, b string").select(quality.row_digest(["a", "b"]).alias("digest"))
    assert df.distinct().count() == len(set(rows)) and df.where("octet_length(digest) = 32").count() == len(rows)
