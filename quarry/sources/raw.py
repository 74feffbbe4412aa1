"""Landed rows: the raw zone as tables of text cells, one row per landed row.

A raw table holds, for every upload, its rows exactly as they stand in the
file (text cells, an empty cell NULL) plus ``file_id`` and the row's position.
``RawZone`` opens the listing and the three raw tables from one folder of
Parquet files; nothing is read until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_row_limit, checked_broadcast
from quarry.spec import DatasetSpec
from quarry.sources import uploads as up

LISTING = "landed_files"
MANIFEST = "processed_files"


@dataclass(frozen=True)
class RawZone:
    """The landing-zone tables under ``folder`` (``{name}.parquet`` each)."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """A landed-row table, spread over the cores when its scan is a single task."""
        return spread(self.listing_table(name))

    def rows(self, spec: DatasetSpec, pending: DataFrame) -> DataFrame:
        """Landed rows of ``spec``'s dataset; the load picks those of the pending uploads."""
        return self.table(f"raw_{spec.name}")

    def listing_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def landed(self) -> DataFrame:
        return self.listing_table(LISTING)

    @property
    def manifest(self) -> DataFrame:
        return self.listing_table(MANIFEST)

    def uploads(self, specs: dict[str, DatasetSpec], extra: tuple[str, ...] = ()) -> DataFrame:
        return up.discover_files(self.landed, specs, extra)


def spread(df: DataFrame) -> DataFrame:
    """Deal out a scan that is a single task, so casts and rules run on all cores.

    Such a scan reads one split of one file at most; larger inputs are left
    alone and pay no extra shuffle.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def landed_rows(raw: DataFrame, uploads: DataFrame, spec: DatasetSpec,
                upload_count: int | None = None) -> DataFrame:
    """Raw rows of the given uploads of ``spec``'s dataset, with each upload's modification time.

    The upload listing grows with the number of files, not rows; it is
    broadcast only after its size is checked (``upload_count``, when the
    caller has already counted the uploads, saves counting them again).
    """
    meta = uploads.where(F.col("dataset") == spec.name).select("file_id", "modified_at")
    if upload_count is not None and upload_count <= broadcast_row_limit(meta):
        return raw.join(F.broadcast(meta), "file_id", "inner")
    return raw.join(checked_broadcast(meta), "file_id", "inner")
