"""Run orchestration: dataset names, load order, failure propagation and reruns."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from quarry.plans import load
from quarry.plans.retail import SPECS
from quarry.plans.runs import fresh_warehouse, load_waves, ordered_datasets, run_loads
from quarry.session import checkpoint_root
from quarry.sources.raw import RawZone

RUN = dt.date(2025, 7, 1)


def test_dataset_names_and_waves():
    assert ordered_datasets(["order_items", "products"]) == ["products", "order_items"]
    with pytest.raises(ValueError, match="unknown dataset"):
        ordered_datasets(["customers"])
    assert load_waves(["products", "orders", "order_items"]) == [["products", "orders"], ["order_items"]]
    assert load_waves(["order_items"]) == [["order_items"]]


def test_failing_parent_stops_the_child(spark, sf001):
    # A landing folder whose orders rows are missing: the orders load fails.
    root = f"{checkpoint_root(spark)}/tests/partial-{uuid.uuid4().hex[:8]}"
    for name in ("landed_files", "processed_files", "raw_products", "raw_order_items"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    wh = fresh_warehouse(spark, "partial")
    with pytest.raises(Exception):
        run_loads(spark, RawZone(spark, root), wh, RUN)
    assert not wh.has_table("order_items")


def test_second_run_reads_nothing(spark, sf001):
    zone = RawZone(spark, sf001)
    wh = fresh_warehouse(spark, "rerun")
    first = run_loads(spark, zone, wh, RUN, ["products"])
    assert first[0].uploads > 0
    again = run_loads(spark, zone, wh, RUN, ["products"])
    assert again[0].uploads == 0 and again[0].upsert is None


def test_large_parents_are_checked_against_staged_rows(spark, sf001, monkeypatch):
    usual, small = fresh_warehouse(spark, "usual"), fresh_warehouse(spark, "small-bound")
    run_loads(spark, RawZone(spark, sf001), usual, RUN)
    read = {}

    def tag(survivors, spec, *rest):
        read[spec.name] = survivors.inputFiles()
        return plain_tag(survivors, spec, *rest)

    plain_tag = load.tag
    monkeypatch.setattr(load, "tag", tag)
    spark.conf.set("quarry.broadcast.maxRows", "50")
    try:
        run_loads(spark, RawZone(spark, sf001), small, RUN)
    finally:
        spark.conf.unset("quarry.broadcast.maxRows")
    assert read["order_items"] and all("/staging/order_items-survivors" in f for f in read["order_items"])
    lines = [wh.table(SPECS["order_items"]) for wh in (usual, small)]
    assert lines[0].count() == lines[1].count() > 0
    assert lines[0].exceptAll(lines[1]).isEmpty()
