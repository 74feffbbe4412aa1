"""Uploads as a restartable file stream.

Each upload lands as one file in a dataset's landing folder.  A file-source
stream picks whole files, oldest first, and ``foreachBatch``
applies every micro-batch with exactly the load a batch run uses: cast,
dedupe, rules, foreign keys, upsert, rejects, metrics and manifest.

Late rows and corrections reach far back, so a batch may rewrite most
partitions of its table.  A backlog is therefore taken in few large batches,
cut by size; a stream that keeps up still gets each upload as it comes.

Progress lives in the stream checkpoint, so a restarted query reads no
committed file again.  Every write of a batch is keyed by the batch id (the
upsert is idempotent, rejects/metrics/manifest go to ``batch=…`` folders that
a retry overwrites), so a batch that is re-run after a failure replaces its
own output and nothing is counted twice.

Running aggregates (lines per date, revenue per date, rejects per reason)
are kept as small state tables next to the curated tables.  After each batch
only the partitions the batch touched are recomputed from the stored table,
so the state stays exact when a later upload replaces or moves earlier rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.functions.casts import cast_columns
from quarry.operators.quality import REASON, tag_rows
from quarry.plans.load import BatchOutcome, apply_uploads
from quarry.session import path_exists, remove_own_path
from quarry.sinks.rejects import read_rejects
from quarry.sinks.tables import partition_filter, read_table, table_exists, write_table
from quarry.sinks.warehouse import Warehouse
from quarry.spec import DatasetSpec

AfterBatch = Callable[[Warehouse, BatchOutcome, int], None]


BATCH_BYTES = 4 * 1024 ** 3
SHUFFLE_WIDTH = "spark.sql.shuffle.partitions"


def upload_stream(spark: SparkSession, landing: str, raw_schema: StructType,
                  uploads_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed rows, oldest upload file first.

    A micro-batch holds ``uploads_per_batch`` files or, without that, as many as ``BATCH_BYTES`` allows.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if uploads_per_batch is None else ("maxFilesPerTrigger", uploads_per_batch)
    return (spark.readStream.schema(raw_schema)
            .option(*limit)
            .option("maxFileAge", "36500d")
            .parquet(landing))


def start_load_stream(spark: SparkSession, wh: Warehouse, spec: DatasetSpec, landing: str,
                      raw_schema: StructType, listing: DataFrame, checkpoint: str, run_date: dt.date,
                      specs: dict[str, DatasetSpec], uploads_per_batch: int | None = None,
                      after_batch: list[AfterBatch] | None = None) -> StreamingQuery:
    """Start loading ``landing`` into ``wh`` until every file present now is processed.

    ``listing`` is the upload listing (file id, path, size, modification
    time) used to order uploads inside a batch and to record them.
    """
    hooks = list(after_batch or [])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ids = batch.select("file_id").distinct()
            uploads = listing.join(ids, "file_id", "left_semi")
            outcome = apply_uploads(batch.sparkSession, wh, spec, batch, uploads, run_date, specs,
                                    batch=f"{spec.name}-s{batch_id:06d}")
            for hook in hooks:
                hook(wh, outcome, batch_id)
        finally:
            batch.unpersist()

    return (upload_stream(spark, landing, raw_schema, uploads_per_batch).writeStream
            .foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


# --- running aggregates -----------------------------------------------------

def _state_path(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/state/{name}"


def partition_aggregate_hook(name: str, spec: DatasetSpec, aggregate: Callable[[DataFrame], DataFrame],
                             schema: StructType) -> AfterBatch:
    """After each batch, recompute ``aggregate`` (grouped by the partition columns) for the
    partitions the batch touched, and replace those rows of the state table ``name``."""
    pcols = list(spec.partition_by)

    def hook(wh: Warehouse, outcome: BatchOutcome, batch_id: int) -> None:
        if outcome.upsert is None:
            return
        spark = wh.spark
        stored = wh.table(spec)
        path = _state_path(wh, name)
        if outcome.upsert.created or not table_exists(spark, path):
            fresh = aggregate(stored)
            keep = None
        else:
            touched = list(outcome.upsert.touched)
            fresh = aggregate(stored.where(partition_filter(pcols, touched)))
            # For a NULL partition the filter may be NULL, and the row must then be kept.
            gone = F.coalesce(partition_filter(pcols, touched), F.lit(False))
            keep = read_table(spark, path, schema).where(~gone)
        merged = fresh.select(*schema.fieldNames()) if keep is None else keep.unionByName(
            fresh.select(*schema.fieldNames()))
        staging = wh.staging(f"state-{name}")
        write_table(merged, staging)
        write_table(read_table(spark, staging, schema), path)
        remove_own_path(spark, staging)

    return hook


def reject_count_hook(spec: DatasetSpec, run_date: dt.date, reject_schema: StructType) -> AfterBatch:
    """After each batch, store that batch's reject counts per reason under its own folder."""

    def hook(wh: Warehouse, outcome: BatchOutcome, batch_id: int) -> None:
        folder = wh.rejects_path(spec.name, run_date, outcome.batch)
        out = f"{_state_path(wh, 'reject_counts')}/batch={outcome.batch}"
        if path_exists(wh.spark, folder):
            counts = read_rejects(wh.spark, folder, reject_schema).groupBy(REASON).agg(
                F.count(F.lit(1)).alias("row_count"))
        else:
            counts = wh.spark.createDataFrame([], f"{REASON} string, row_count bigint")
        counts.coalesce(1).write.mode("overwrite").parquet(out)

    return hook


def running_reject_counts(wh: Warehouse) -> DataFrame:
    """Rejects per reason summed over every batch the stream has completed."""
    path = _state_path(wh, "reject_counts")
    if not path_exists(wh.spark, path):
        return wh.spark.createDataFrame([], f"{REASON} string, row_count bigint")
    return (wh.spark.read.option("basePath", path).parquet(path)
            .groupBy(REASON).agg(F.sum("row_count").cast("bigint").alias("row_count")))


def state_table(wh: Warehouse, name: str, schema: StructType) -> DataFrame:
    return read_table(wh.spark, _state_path(wh, name), schema)


# --- event-time windows -----------------------------------------------------

def windowed_order_counts(raw_orders: DataFrame, spec: DatasetSpec, listing: DataFrame, window: str = "7 days",
                          allowed_lateness: str = "14 days") -> DataFrame:
    """Valid orders per order-date window over a stream of landed order rows.

    The order date is the event time; the watermark trails the latest date
    seen by ``allowed_lateness``, and rows older than the watermark when they
    arrive are dropped.  Emitted in append mode once a window closes.

    Only rows that pass the rules of ``spec`` count, and none dated after the
    day of its upload (``listing`` has the upload times): one junk date in the
    future would push the watermark ahead and drop punctual orders.  An order
    counts once, by its first copy; later copies and corrections add nothing.
    """
    uploads = listing.select("file_id", F.to_date("modified_at").alias("_uploaded"))
    rows = cast_columns(raw_orders.join(uploads, "file_id"), list(spec.columns), keep=["_uploaded"])
    rows = (tag_rows(rows, spec, None).where(F.col(REASON).isNull() & (F.col("date") <= F.col("_uploaded")))
            .select(spec.key, F.col("date").cast("timestamp").alias("event_time")))
    return (rows.withWatermark("event_time", allowed_lateness)
            .dropDuplicatesWithinWatermark([spec.key])
            .groupBy(F.window("event_time", window))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    F.col("orders").cast("bigint")))


def start_windowed_counts(spark: SparkSession, landing: str, raw_schema: StructType, spec: DatasetSpec,
                          listing: DataFrame, out: str, checkpoint: str, window: str = "7 days", allowed_lateness: str = "14 days",
                          uploads_per_batch: int = 1) -> StreamingQuery:
    """Append closed windows to the Parquet folder ``out`` (one ``batch=…`` folder per micro-batch).

    Every micro-batch commits each partition of the state, however few rows it brings, so the state has no more
    partitions than the cluster has cores.  A stream that goes on from ``checkpoint`` keeps the number it began with.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:06d}")

    stream = upload_stream(spark, landing, raw_schema, uploads_per_batch)
    writer = (windowed_order_counts(stream, spec, listing, window, allowed_lateness).writeStream
              .outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    width = spark.conf.get(SHUFFLE_WIDTH)
    spark.conf.set(SHUFFLE_WIDTH, min(int(width), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the query takes a copy of the session's settings
    finally:
        spark.conf.set(SHUFFLE_WIDTH, width)
