"""Late, missing and retracted uploads: the tables end up as if everything had arrived in order."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from quarry.jobs.common import RUN_DATE, stored_rejects
from quarry.plans import corrections, erasure, load
from quarry.plans.replay import replay_warehouse
from quarry.plans.retail import ORDER_ITEMS, ORDERS, SPECS
from quarry.plans.runs import fresh_warehouse, run_loads
from quarry.sources.raw import RawZone
from quarry.sources.uploads import size_mismatches


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_uploads_in_any_order_leave_the_same_table(spark, odd):
    zone = RawZone(spark, odd)
    uploads = zone.uploads({"orders": ORDERS})
    third = F.pmod("file_id", F.lit(3))
    results = []
    for order in itertools.islice(itertools.permutations(range(3)), 0, 6, 2):
        wh = fresh_warehouse(spark, "order")
        for part in order:
            load.apply_uploads(spark, wh, ORDERS, zone.table("raw_orders"), uploads.where(third == part), RUN_DATE, SPECS)
        results.append((rows(wh.stored(ORDERS)), rows(stored_rejects(wh, "orders")), wh.manifest().count()))
    assert results[0] == results[1] == results[2] and len(results[0][0]) > 20


def test_a_second_retry_recovers_nothing(spark, sf001):
    wh = fresh_warehouse(spark, "retry")
    replay_warehouse(spark, RawZone(spark, sf001), wh)
    before = set(rows(stored_rejects(wh, "order_items")))
    recovered = corrections.retry_orphans(spark, wh, ORDER_ITEMS, "first")
    came_back = recovered.select(*[c for c in recovered.columns if c in ("file_id", "sheet_row", *ORDER_ITEMS.column_names, "_rejection_reason")])
    left = set(rows(stored_rejects(wh, "order_items")))
    assert 0 < recovered.count() == len(before - left) and left < before
    assert before - left == set(rows(came_back.select("file_id", "sheet_row", *ORDER_ITEMS.column_names, "_rejection_reason")))
    table = rows(wh.stored(ORDER_ITEMS))
    assert corrections.retry_orphans(spark, wh, ORDER_ITEMS, "second").count() == 0
    assert rows(wh.stored(ORDER_ITEMS)) == table


def test_retraction_equals_a_load_that_never_saw_the_uploads(spark, sf001):
    zone = RawZone(spark, sf001)
    bad = size_mismatches(zone.uploads(SPECS, ("declared_size_bytes",))).select("file_id")
    wh, clean = fresh_warehouse(spark, "retract"), fresh_warehouse(spark, "clean")
    run_loads(spark, zone, wh, RUN_DATE)
    before = {name: rows(wh.stored(spec)) for name, spec in SPECS.items()}
    assert corrections.retract_uploads(spark, zone, wh, bad.limit(0), RUN_DATE, "none").count() == 0
    assert {name: rows(wh.stored(spec)) for name, spec in SPECS.items()} == before

    changes = corrections.retract_uploads(spark, zone, wh, bad, RUN_DATE, "truncated")
    again = corrections.retract_uploads(spark, zone, wh, bad, RUN_DATE, "truncated")
    assert rows(changes) == rows(again) and changes.count() > 0
    for name in ("products", "orders", "order_items"):
        spec = SPECS[name]
        uploads = zone.uploads(SPECS).join(bad, "file_id", "left_anti")
        load.apply_uploads(spark, clean, spec, zone.table(f"raw_{name}"), uploads, RUN_DATE, SPECS)
        assert rows(wh.stored(spec)) == rows(clean.stored(spec))
        assert rows(stored_rejects(wh, name)) == rows(stored_rejects(clean, name))


def test_an_erased_customer_stays_away_when_everything_is_loaded_again(spark, sf001):
    zone, wh = RawZone(spark, sf001), fresh_warehouse(spark, "erase")
    run_loads(spark, zone, wh, RUN_DATE)
    busiest = wh.table(ORDERS).groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()["user_id"]
    theirs = {r.order_id for r in erasure.customers_orders(wh, busiest).collect()}
    report = rows(erasure.erase_customer(spark, wh, busiest))
    assert report and theirs and rows(erasure.erase_customer(spark, wh, busiest)) == report

    def places():
        return [df for name in ("orders", "order_items") for df in (wh.table(SPECS[name]), stored_rejects(wh, name))]

    def named():
        return [r for df in places() for r in df.collect() if r.order_id in theirs or r.asDict().get("user_id") == busiest]

    assert not named()
    left = [rows(wh.table(SPECS[name])) for name in ("orders", "order_items")]
    for name, spec in SPECS.items():
        load.apply_uploads(spark, wh, spec, zone.table(f"raw_{name}"), zone.uploads(SPECS), RUN_DATE, SPECS)
    assert not named() and [rows(wh.table(SPECS[name])) for name in ("orders", "order_items")] == left
