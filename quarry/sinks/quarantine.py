"""The quarantine: stored rejects that can be read back, checked again and reduced.

Rejects lie in ``rejects/{dataset}/{run}/batch={batch}/``.  They count only for uploads that the manifest
records under the same batch, so rejects of a run that stopped are superseded by its rerun's.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.operators.joins import checked_broadcast
from quarry.operators.quality import REASON
from quarry.session import path_exists, remove_own_path
from quarry.sinks.rejects import CSV_OPTIONS, read_rejects
from quarry.sinks.warehouse import Warehouse
from quarry.spec import DatasetSpec


def reject_schema(spec: DatasetSpec) -> StructType:
    return StructType(
        [StructField("file_id", LongType()), StructField(spec.row_column, IntegerType())]
        + list(spec.schema.fields)
        + [StructField(REASON, StringType())]
    )


def quarantined_rows(wh: Warehouse, spec: DatasetSpec) -> DataFrame:
    """Every committed reject of ``spec`` with the modification time and run date of its upload and its folder."""
    schema = reject_schema(spec)
    path = wh.rejects_path(spec.name)
    if not path_exists(wh.spark, path):
        none = wh.spark.createDataFrame([], schema)
        return none.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("modified_at", "timestamp_ntz"), ("run_date", "date"), ("run", "string"), ("batch", "string"))])
    place = F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/batch=[^/]+/[^/]*$", 1)
    rows = read_rejects(wh.spark, path, schema).withColumns({
        "run": place, "batch": F.regexp_extract(F.col("_metadata.file_path"), "/batch=([^/]+)/", 1)})
    committed = wh.manifest().where(F.col("dataset") == spec.name).groupBy("batch", "file_id").agg(
        F.max("modified_at").alias("modified_at"), F.max("run_date").alias("run_date"))
    return rows.join(checked_broadcast(committed), ["batch", "file_id"]).select(
        *schema.fieldNames(), "modified_at", "run_date", "run", "batch")


def add_rejects(wh: Warehouse, spec: DatasetSpec, rows: DataFrame, run: str) -> None:
    """Store ``rows`` (rejects with ``batch``, that of their upload) as those of ``run``, replacing its earlier ones."""
    columns = reject_schema(spec).fieldNames()
    (rows.select(*columns, "batch").write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("batch")
     .csv(f"{wh.rejects_path(spec.name)}/{run}"))


def take_out(wh: Warehouse, spec: DatasetSpec, gone: DataFrame) -> None:
    """Remove the rejects that ``gone`` lists by ``file_id`` and, if it has that column, by row; all others stay.

    Only batches that hold such rows are written anew, from a staged copy.
    """
    keys = [c for c in ("file_id", spec.row_column) if c in gone.columns]
    gone = checked_broadcast(gone.select(*keys).distinct())
    rows = quarantined_rows(wh, spec)
    batches = defaultdict(list)
    for run, batch in rows.join(gone, keys, "left_semi").select("run", "batch").distinct().collect():
        batches[run].append(batch)
    for run, names in batches.items():
        staged = wh.staging(f"{spec.name}-rejects")
        columns = reject_schema(spec).fieldNames()
        (rows.where((F.col("run") == run) & F.col("batch").isin(names)).join(gone, keys, "left_anti")
         .select(*columns, "batch").write.parquet(staged))
        left = wh.spark.read.parquet(staged)
        folder = f"{wh.rejects_path(spec.name)}/{run}"
        (left.write.mode("overwrite").options(**CSV_OPTIONS).option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").csv(folder))
        kept = {r.batch for r in left.select("batch").distinct().collect()}
        for name in set(names) - kept:  # an emptied batch keeps a file with the header alone
            left.select(*columns).limit(0).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/batch={name}")
        remove_own_path(wh.spark, staged)
