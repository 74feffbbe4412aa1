"""Approximate reports against exact answers computed from the same curated tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.jobs import loads, reports


def test_distinct_users_within_five_percent(spark, sf01):
    orders = loads.load_orders(spark, sf01)
    exact = {r.date: r.n for r in orders.groupBy("date").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.date: r.users_estimate for r in reports.approx_distinct_users_per_day(spark, sf01).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_have_the_right_rank(spark, sf01):
    orders = loads.load_orders(spark, sf01).where(F.col("total_amount").isNotNull()).toPandas()
    orders["month"] = orders["date"].map(lambda d: d.replace(day=1))
    got = {r.month: r for r in reports.approx_order_value_quantiles(spark, sf01).collect()}
    assert set(got) == set(orders["month"])
    for month, group in orders.groupby("month"):
        values = sorted(group["total_amount"])
        n = len(values)
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_products_bounds(spark, sf01):
    items = loads.load_order_items(spark, sf01)
    total = items.count()
    share = {r.product_id: 100.0 * r.n / total
             for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.product_id: r.share_pct for r in reports.approx_frequent_products(spark, sf01).collect()}
    assert all(pid in got for pid, s in share.items() if s >= 1.0)
    assert all(share[pid] >= 0.5 and abs(s - share[pid]) <= 0.1 for pid, s in got.items())
    assert 13 in got
