"""Layout of one warehouse folder: curated tables, rejects, manifest and run metrics.

    {root}/tables/{dataset}/                     curated Parquet tables
    {root}/rejects/{dataset}/{run_date}/batch=…  reject CSV files
    {root}/manifest/                             loaded uploads (Parquet, appended)
    {root}/metrics/                              per-upload load metrics (Parquet, appended)
    {root}/staging/…                             short-lived staging copies
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarry.session import path_exists
from quarry.spec import DatasetSpec
from quarry.sinks.tables import read_table

MANIFEST_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("dataset", StringType()),
    StructField("path", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("run_date", DateType()),
    StructField("archive_path", StringType()),
    StructField("batch", StringType()),
])

METRICS_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("dataset", StringType()),
    StructField("rows_read", LongType()),
    StructField("duplicates_dropped", LongType()),
    StructField("rows_valid", LongType()),
    StructField("rows_rejected", LongType()),
    StructField("run_date", DateType()),
    StructField("batch", StringType()),
])


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def table_path(self, dataset: str) -> str:
        return f"{self.root}/tables/{dataset}"

    def rejects_path(self, dataset: str, run_date: dt.date | None = None, batch: str | None = None) -> str:
        p = f"{self.root}/rejects/{dataset}"
        if run_date is not None:
            p += f"/{run_date.isoformat()}"
            if batch is not None:
                p += f"/batch={batch}"
        return p

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrics"

    def staging(self, label: str) -> str:
        return f"{self.root}/staging/{label}-{uuid.uuid4().hex[:10]}"

    def has_table(self, dataset: str) -> bool:
        return path_exists(self.spark, self.table_path(dataset))

    def table(self, spec: DatasetSpec) -> DataFrame:
        return read_table(self.spark, self.table_path(spec.name), spec.schema)

    def stored(self, spec: DatasetSpec) -> DataFrame:
        """The table with the upload that supplied each row (see ``quarry.spec.ORIGIN``)."""
        return read_table(self.spark, self.table_path(spec.name), spec.stored_schema)

    def _batched(self, path: str, schema: StructType) -> DataFrame:
        """Read a table written one ``batch=…`` folder per load batch."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())

    def manifest(self) -> DataFrame:
        return self._batched(self.manifest_path, MANIFEST_SCHEMA)

    def metrics(self) -> DataFrame:
        return self._batched(self.metrics_path, METRICS_SCHEMA)

    def committed_metrics(self) -> DataFrame:
        """Metrics of uploads the manifest records under the same batch (a stopped batch's are ignored)."""
        committed = self.manifest().select("batch", "file_id").distinct()
        return self.metrics().join(committed, ["batch", "file_id"], "left_semi")

    def row_bound(self, dataset: str) -> int | None:
        """Upper bound of the rows stored for ``dataset``: the valid rows its loads recorded.

        Read from the small per-upload metrics table, so size decisions about a
        large table (may it be broadcast?) cost no scan of the table itself.
        None when no load of ``dataset`` has recorded metrics (bound unknown).
        """
        row = (self.committed_metrics().where(F.col("dataset") == dataset)
               .agg(F.sum("rows_valid").alias("n"), F.count(F.lit(1)).alias("uploads")).collect()[0])
        return int(row["n"] or 0) if row["uploads"] else None

    def record_uploads(self, planned: DataFrame, run_date: dt.date, batch: str) -> None:
        """Record uploads whose tables and rejects are written, in the batch's own folder.

        Rewriting the folder makes a retried batch replace, not repeat, its rows.
        """
        rows = planned.select(
            F.col("file_id").cast("bigint"), "dataset", "path", "size_bytes", "modified_at",
            F.lit(run_date).alias("run_date"), "archive_path")
        rows.write.mode("overwrite").parquet(f"{self.manifest_path}/batch={batch}")

    def record_metrics(self, metrics: DataFrame, run_date: dt.date, batch: str) -> None:
        rows = metrics.select(
            F.col("file_id").cast("bigint"), "dataset", "rows_read", "duplicates_dropped",
            "rows_valid", "rows_rejected", F.lit(run_date).alias("run_date"))
        rows.write.mode("overwrite").parquet(f"{self.metrics_path}/batch={batch}")
