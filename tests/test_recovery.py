"""Stops half way, foreign tables and odd stream input: nothing stored may get lost."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import load
from quarry.plans.retail import ORDERS, SPECS
from quarry.plans.runs import refuse_collisions
from quarry.session import checkpoint_root, list_dir
from quarry.sinks import tables
from quarry.sinks.warehouse import Warehouse
from quarry.streaming import loads as streams

DAY = [dt.date(2025, 4, d) for d in range(1, 8)]


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/recovery-{uuid.uuid4().hex}"


@pytest.mark.parametrize("partition_by", [(), ("date",)])
def test_next_merge_finishes_a_stopped_publish(spark, folder, monkeypatch, partition_by):
    first = spark.createDataFrame([(1, "a", DAY[0]), (2, "b", DAY[1]), (3, "c", DAY[2])], "id int, v string, date date")
    schema = first.schema
    merge = lambda source, n: tables.upsert_table(spark, source, f"{folder}/t", schema, ["id"], partition_by, f"{folder}/s{n}")
    merge(first, 0)
    batch = spark.createDataFrame([(2, "B", DAY[3]), (4, "d", DAY[0])], schema)
    name = "write_table_from_staging" if partition_by else "write_table"
    whole = getattr(tables, name)

    def stop(df, *args, **kwargs):
        path = args[1] if partition_by else args[0]
        if path != f"{folder}/t":
            return whole(df, *args, **kwargs)
        tables.remove_own_path(spark, f"{folder}/t/date=2025-04-01" if partition_by else f"{folder}/t")
        raise OSError("stopped while publishing")

    monkeypatch.setattr(tables, name, stop)
    with pytest.raises(OSError, match="stopped"):
        merge(batch, 1)
    monkeypatch.undo()
    merge(batch, 2)
    got = {tuple(r) for r in tables.read_table(spark, f"{folder}/t", schema).collect()}
    assert got == {(1, "a", DAY[0]), (2, "B", DAY[3]), (3, "c", DAY[2]), (4, "d", DAY[0])}


def test_a_repeated_merge_still_lists_the_partition_a_row_left(spark, folder):
    first = spark.createDataFrame([(1, "a", DAY[0]), (2, "b", None)], "id int, v string, date date")
    merge = lambda source, n: tables.upsert_table(spark, source, f"{folder}/t", first.schema, ["id"], ("date",),
                                                  f"{folder}/s{n}", journal=f"{folder}/journal{min(n, 1)}")
    merge(first, 0)
    batch = spark.createDataFrame([(1, "a", DAY[1]), (2, "b", DAY[1])], first.schema)
    assert set(merge(batch, 1).touched) == set(merge(batch, 2).touched) == {(DAY[0],), (DAY[1],), (None,)}


def test_registering_never_drops_a_managed_table(spark, folder):
    name = f"own_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(name)
    spark.range(1).write.parquet(folder)
    with pytest.raises(ValueError, match="managed"):
        tables.register_table(spark, name, folder, spark.range(1).schema)
    assert spark.table(name).count() == 3


def test_state_keeps_the_row_of_the_missing_date(spark, folder):
    wh = Warehouse(spark, folder)
    schema = "order_num int, order_id int, user_id int, order_timestamp timestamp, total_amount double, date date"
    count = lambda df: df.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    hook = streams.partition_aggregate_hook("n", ORDERS, count, count(spark.createDataFrame([], schema)).schema)
    for batch, rows in enumerate(([(1, None), (2, DAY[0])], [(3, DAY[0])])):
        source = spark.createDataFrame([(1, i, 1, None, 1.0, d) for i, d in rows], schema)
        result = tables.upsert_table(spark, source, wh.table_path("orders"), ORDERS.schema, ["order_id"], ("date",),
                                     wh.staging("x"))
        hook(wh, load.BatchOutcome("orders", str(batch), 1, result, False), batch)
    state = streams.state_table(wh, "n", count(spark.createDataFrame([], schema)).schema)
    assert {tuple(r) for r in state.collect()} == {(None, 1), (DAY[0], 2)}


def test_junk_dates_close_no_window_early(spark, folder):
    """Daily uploads, each with one order dated far ahead, one copy of an earlier order and one invalid order."""
    raw = "file_id long, sheet_row int, order_num string, order_id string, user_id string, " \
          "order_timestamp string, total_amount string, date string"
    days = [dt.date(2025, 1, 6) + dt.timedelta(days=i) for i in range(60)]
    listing = spark.createDataFrame([(i, dt.datetime.combine(d, dt.time(20))) for i, d in enumerate(days)],
                                    "file_id long, modified_at timestamp_ntz")
    order = lambda i, row, number, amount, day: (i, row, "1", str(number), "5", None, amount, day.isoformat())
    for part in range(6):
        rows = []
        for i in range(10 * part, 10 * part + 10):
            rows += [order(i, 2, 10 * i, "3.5", days[i]), order(i, 3, 10 * i + 1, "3.5", days[max(0, i - 3)]),
                     order(i, 4, 10 * i + 2, "3.5", dt.date(2031, 1, 1)), order(i, 5, 10 * max(0, i - 1), "4", days[max(0, i - 1)]),
                     order(i, 6, 10 * i + 3, "-1", days[i])]
        spark.createDataFrame(rows, raw).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    schema = spark.read.parquet(f"{folder}/in").schema
    streams.start_windowed_counts(spark, f"{folder}/in", schema, ORDERS, listing, f"{folder}/out", f"{folder}/cp").awaitTermination()
    got = spark.read.option("basePath", f"{folder}/out").parquet(f"{folder}/out").select(
        F.to_date("window_start").alias("day"), "orders").collect()
    expected: dict[dt.date, int] = {}
    for i, day in enumerate(days):
        for d in (day, days[max(0, i - 3)]):
            start = dt.date(1970, 1, 1) + dt.timedelta(days=(d - dt.date(1970, 1, 1)).days // 7 * 7)
            expected[start] = expected.get(start, 0) + 1
    assert len(got) >= 5 and all(expected[r.day] == r.orders for r in got)


def test_window_state_has_no_more_partitions_than_cores(spark, folder):
    """Else each of many small uploads commits every partition of a wide session."""
    raw = "file_id long, order_num string, order_id string, user_id string, order_timestamp string, total_amount string, date string"
    spark.createDataFrame([(1, "1", "70", "5", None, "3", "2025-04-01")], raw).write.parquet(f"{folder}/in")
    listing = spark.createDataFrame([(1, dt.datetime(2025, 4, 2))], "file_id long, modified_at timestamp_ntz")
    cores, width = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", cores + 5)
    try:
        streams.start_windowed_counts(spark, f"{folder}/in", spark.read.parquet(f"{folder}/in").schema, ORDERS, listing,
                                      f"{folder}/out", f"{folder}/cp").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    partitions = [name for name, *_ in list_dir(spark, f"{folder}/cp/state/0") if name.isdigit()]
    assert len(partitions) == cores


def test_colliding_archive_paths_stop_the_run(spark):
    columns = "file_id long, path string, dataset string"
    good = spark.createDataFrame([(1, "raw/orders/a.xlsx", "orders"), (2, "raw/orders/a.xlsx", "orders")], columns)
    refuse_collisions(good, DAY[0])
    bad = good.union(spark.createDataFrame([(3, "raw/order_items/a.xlsx", "order_items")], columns))
    with pytest.raises(ValueError, match="archived/2025-04-01/a.xlsx"):
        refuse_collisions(bad, DAY[0])


def test_a_run_scans_only_the_range_of_its_uploads(spark, sf001, folder, monkeypatch):
    plans = []
    record = Warehouse.record_metrics

    def noted(self, metrics, *args):
        plans.append(metrics._jdf.queryExecution().executedPlan().toString())
        return record(self, metrics, *args)

    monkeypatch.setattr(Warehouse, "record_metrics", noted)
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    uploads = spark.read.parquet(f"{sf001}/landed_files.parquet").where("dataset = 'orders' and path like '%.xlsx'")
    last = uploads.where(~F.col("path").contains("~$")).orderBy(F.desc("file_id")).limit(2)
    outcome = load.apply_uploads(spark, Warehouse(spark, folder), ORDERS, raw, last, dt.date(2025, 7, 1), SPECS)
    assert outcome.uploads == 2 and "GreaterThanOrEqual(file_id" in plans[0] and "LessThanOrEqual(file_id" in plans[0]


def test_a_backlog_of_uploads_streams_in_as_one_batch(spark, folder):
    """Three made-up daily uploads, the last of which corrects the order of the first."""
    raw = "file_id long, sheet_row int, order_num string, order_id string, user_id string, " \
          "order_timestamp string, total_amount string, date string"
    row = lambda file, number, amount: (file, 2, "1", number, "5", None, amount, "2025-04-01")
    for upload in (row(1, "70", "3"), row(2, "71", "4"), row(3, "70", "9.5")):
        spark.createDataFrame([upload], raw).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    listing = spark.createDataFrame([(i, "orders", f"raw/orders/{i}.xlsx", 9, dt.datetime(2025, 4, i)) for i in (1, 2, 3)],
                                    "file_id long, dataset string, path string, size_bytes long, modified_at timestamp_ntz")
    wh = Warehouse(spark, f"{folder}/wh")
    schema = spark.read.parquet(f"{folder}/in").schema
    streams.start_load_stream(spark, wh, ORDERS, f"{folder}/in", schema, listing, f"{folder}/cp", dt.date(2025, 7, 1),
                              SPECS).awaitTermination()
    assert {(r.order_id, r.total_amount) for r in wh.table(ORDERS).collect()} == {(70, 9.5), (71, 4.0)}
    assert wh.manifest().count() == 3 and wh.manifest().select("batch").distinct().count() == 1
