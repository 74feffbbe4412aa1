"""Reports that must hold for huge orders, and joins that must not shuffle."""

from __future__ import annotations

from quarry.jobs import loads
from quarry.jobs import reports as jobs
from quarry.plans import reports


def test_an_order_of_thousands_of_products_is_spread_and_whole(spark):
    size = 1_500
    items = spark.range(size).selectExpr("1 as order_id", "cast(id as int) as product_id").unionByName(
        spark.createDataFrame([(2, 0), (2, 7), (2, 7), (3, 7), (None, 7), (3, None)], "order_id int, product_id int"))
    got = reports.bought_together(items).collect()
    assert len(got) == 10 * size
    by_product = {p: [] for p in range(size)}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_product[r.product_id].append((r.companion_id, r.orders_together, round(r.lift, 9)))
    assert by_product[0][:2] == [(7, 2, 1.0), (1, 1, 1.5)]
    assert by_product[7][0] == (0, 2, 1.0)
    assert [c for c, _, _ in by_product[1_000]] == list(range(10))


def test_lines_meet_their_orders_without_a_shuffle(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # the second time, the stored copies are read
            plan = jobs.lines_off_order_date(spark, sf001)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_open_versions_are_the_stored_products(spark, odd):
    columns = ["product_id", "department_id", "department", "product_name"]
    current = jobs.product_history(spark, odd).where("valid_to IS NULL").select(*columns)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, loads.load_products(spark, odd).select(*columns).collect()))


def test_restatements_read_the_orders_once(spark, sf001):
    plan = jobs.revenue_restatements(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("raw_orders.parquet") == 1
