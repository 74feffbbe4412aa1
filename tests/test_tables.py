"""Dedupe, the upsert writer, reject files and plan properties."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from quarry.operators.dedupe import dedupe_by_key, latest_per_key
from quarry.operators.merge import change_kinds, merge_frames
from quarry.session import checkpoint_root, list_dir
from quarry.sinks import tables
from quarry.sinks.rejects import read_rejects, write_rejects

D1, D2, D3 = dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 4, 3)
SCHEMA = StructType([StructField("id", IntegerType()), StructField("v", StringType()),
                     StructField("date", DateType())])


def fresh(spark, label):
    return f"{checkpoint_root(spark)}/tests/{label}-{uuid.uuid4().hex[:8]}"


def canon(items):
    """Rows as a sorted list of reprs, so rows holding NULLs compare as multisets."""
    return sorted(repr(tuple(r)) for r in items)


def rows(df):
    return canon(df.collect())


def test_dedupe_keeps_least_copy_and_every_null_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "b", 5), (1, 1, "a", 6), (1, 1, None, 1), (1, None, "x", 2), (1, None, "x", 3),
         (2, 1, "z", 9)],
        "file_id int, k int, v string, row int")
    kept = dedupe_by_key(df, "k", ["v"], "row")
    assert rows(kept) == canon([(1, None, "x", 2), (1, None, "x", 3), (1, 1, "a", 6), (2, 1, "z", 9)])


def test_latest_per_key_prefers_latest_upload(spark):
    df = spark.createDataFrame(
        [(1, 10, "old"), (2, 10, "new"), (1, 11, "only"), (3, None, "n1"), (4, None, "n2")],
        "file_id int, k int, v string").withColumn("modified_at", F.col("file_id"))
    got = latest_per_key(df, "k", ("modified_at", "file_id")).select("k", "v")
    assert rows(got) == canon([(None, "n1"), (None, "n2"), (10, "new"), (11, "only")])


def test_dedupe_plan_limits_groups_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("file_id"), (F.col("id") % 7).alias("k"),
                                 F.col("id").alias("row"))
    plan = dedupe_by_key(df, "k", [], "row")._jdf.queryExecution().executedPlan().toString()
    plan += "".join(
        dedupe_by_key(df, "k", [], "row")._jdf.queryExecution().optimizedPlan().toString())
    assert "WindowGroupLimit" in plan


def test_merge_frames_and_change_kinds(spark):
    target = spark.createDataFrame([(1, "a", D1), (2, "b", D1), (None, "n", D1)], SCHEMA)
    source = spark.createDataFrame([(2, "B", D2), (3, "c", D1), (None, "m", D3)], SCHEMA)
    merged = merge_frames(target, source, ["id"])
    assert rows(merged.fillna(-1, ["id"])) == canon([(-1, "m", D3), (-1, "n", D1), (1, "a", D1), (2, "B", D2), (3, "c", D1)])
    # Keyed rows merge idempotently; a NULL key never matches, so its row is inserted again.
    again = merge_frames(merged, source, ["id"])
    assert again.where(F.col("id").isNotNull()).count() == merged.where(F.col("id").isNotNull()).count()
    assert again.count() == merged.count() + 1
    kinds = change_kinds(target, spark.createDataFrame([(1, "a", D1), (2, None, D1), (4, "d", D2)], SCHEMA), ["id"])
    assert sorted((r.id, r.change) for r in kinds.collect()) == [(1, "unchanged"), (2, "updated"), (4, "inserted")]


def partitions(spark, path):
    return sorted(n for n, is_dir, *_ in list_dir(spark, path) if is_dir)


def test_upsert_creates_updates_moves_and_drops_empty_partitions(spark):
    path, staging = fresh(spark, "t"), fresh(spark, "s")
    first = spark.createDataFrame([(1, "a", D1), (2, "b", D1), (3, "c", D2), (4, "n", None)], SCHEMA)
    res = tables.upsert_table(spark, first, path, SCHEMA, ["id"], ("date",), staging)
    assert res.created
    assert partitions(spark, path) == ["date=2025-04-01", "date=2025-04-02", f"date={tables.HIVE_NULL}"]

    # 3 moves D2 -> D3 (D2 becomes empty), 1 is set to NULL, 5 is new, 2 and 4 stay.
    batch = spark.createDataFrame([(3, "c", D3), (1, None, D1), (5, "e", D1)], SCHEMA)
    res = tables.upsert_table(spark, batch, path, SCHEMA, ["id"], ("date",), fresh(spark, "s"))
    assert set(res.emptied) == {(D2,)}
    got = tables.read_table(spark, path, SCHEMA)
    assert rows(got) == canon([
        (1, None, D1), (2, "b", D1), (3, "c", D3), (4, "n", None), (5, "e", D1)])
    assert "date=2025-04-02" not in partitions(spark, path)

    # Same batch again: nothing changes.
    tables.upsert_table(spark, batch, path, SCHEMA, ["id"], ("date",), fresh(spark, "s"))
    assert rows(tables.read_table(spark, path, SCHEMA)) == canon(
        [(1, None, D1), (2, "b", D1), (3, "c", D3), (4, "n", None), (5, "e", D1)])


def test_upsert_rewrites_only_touched_partitions(spark):
    path = fresh(spark, "t")
    first = spark.createDataFrame([(1, "a", D1), (2, "b", D2)], SCHEMA)
    tables.upsert_table(spark, first, path, SCHEMA, ["id"], ("date",), fresh(spark, "s"))
    before = {n: m for n, _, _, m in list_dir(spark, f"{path}/date=2025-04-02")}
    tables.upsert_table(spark, spark.createDataFrame([(1, "A", D1)], SCHEMA), path, SCHEMA, ["id"], ("date",),
                        fresh(spark, "s"))
    after = {n: m for n, _, _, m in list_dir(spark, f"{path}/date=2025-04-02")}
    assert before == after


def test_upsert_rejects_duplicate_source_keys_and_handles_composite_keys(spark):
    path = fresh(spark, "t")
    dup = spark.createDataFrame([(1, "a", D1), (1, "b", D1)], SCHEMA)
    with pytest.raises(ValueError, match="duplicate"):
        tables.upsert_table(spark, dup, path, SCHEMA, ["id"], ("date",), fresh(spark, "s"))
    first = spark.createDataFrame([(1, "a", D1), (1, "b", D2)], SCHEMA)
    tables.upsert_table(spark, first, path, SCHEMA, ["id", "v"], (), fresh(spark, "s"))
    tables.upsert_table(spark, spark.createDataFrame([(1, "b", D3), (2, "a", D1)], SCHEMA), path, SCHEMA,
                        ["id", "v"], (), fresh(spark, "s"))
    assert rows(tables.read_table(spark, path, SCHEMA)) == canon([(1, "a", D1), (1, "b", D3), (2, "a", D1)])


def test_upsert_with_empty_source_keeps_table(spark):
    path = fresh(spark, "t")
    tables.upsert_table(spark, spark.createDataFrame([(1, "a", D1)], SCHEMA), path, SCHEMA, ["id"], ("date",),
                        fresh(spark, "s"))
    tables.upsert_table(spark, spark.createDataFrame([], SCHEMA), path, SCHEMA, ["id"], ("date",), fresh(spark, "s"))
    assert rows(tables.read_table(spark, path, SCHEMA)) == canon([(1, "a", D1)])


def test_compaction_keeps_rows_and_bounds_files(spark):
    path = fresh(spark, "t")
    df = spark.range(3000).select(F.col("id").cast("int").alias("id"), F.lit("x").alias("v"),
                                  F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit(D1)).alias("date"))
    df.repartition(12).write.partitionBy("date").parquet(path)
    tables.compact_table(spark, path, SCHEMA, ["date"], fresh(spark, "s"), rows_per_file=700)
    counts = {r["date"]: (r["row_count"], r["file_count"])
              for r in tables.partition_file_counts(spark, path, ["date"]).collect()}
    assert counts[None][0] == 1000 and counts[None][1] <= 2
    assert counts[D1][0] == 2000 and counts[D1][1] <= 3
    assert rows(tables.read_table(spark, path, SCHEMA)) == rows(df.select(*SCHEMA.fieldNames()))


def test_reject_files_round_trip_text_exactly(spark):
    # Made-up cells with the awkward shapes a CSV must survive.
    schema = "file_id bigint, line_no int, name string, price double, at timestamp, _rejection_reason string"
    data = [
        (1, 2, "  padded  ", -1.5, dt.datetime(2025, 1, 2, 3, 4, 5), "negative"),
        (1, 3, 'say "hi", then\nleave', None, None, "null_required_field"),
        (1, 4, "", 0.1, None, "x"),
        (1, 5, None, 1e-7, None, "x"),
        (1, 5, None, 1e-7, None, "x"),
        (2, 6, "Çay Leaf — 東京", 1084.27, None, "x"),
    ]
    df = spark.createDataFrame(data, schema)
    folder = fresh(spark, "rej")
    assert write_rejects(df, folder)
    back = read_rejects(spark, folder, df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert not write_rejects(df.limit(0), fresh(spark, "rej"))


def test_partition_filter_reaches_the_scan(spark):
    path = fresh(spark, "t")
    spark.createDataFrame([(1, "a", D1), (2, "b", D2)], SCHEMA).write.partitionBy("date").parquet(path)
    df = tables.read_table(spark, path, SCHEMA).where(F.col("date") == F.lit(D1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-04-01" in plan
    only_id = tables.read_table(spark, path, SCHEMA).select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:int>" in only_id


def test_small_batch_merges_without_shuffling_the_table(spark):
    target = spark.range(5000).select(F.col("id").cast("int").alias("id"), F.lit("v").alias("v"),
                                      F.lit(D1).alias("date"))
    batch = spark.createDataFrame([(1, "new", D2)], SCHEMA)
    plan = merge_frames(target, batch, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
