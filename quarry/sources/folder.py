"""A landing folder of real files: ``{folder}/{dataset}/…`` with CSV files and XLSX workbooks.

``FileZone`` gives a run what ``RawZone`` gives it from tables: the listing
of uploads and the landed rows of those that are pending.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists
from quarry.sources import uploads as up
from quarry.sources.decode import csv_rows, decode_files
from quarry.sources.xlsx import iter_workbook_rows
from quarry.spec import DatasetSpec

DECODERS = {".csv": csv_rows, ".xlsx": iter_workbook_rows}
LISTING_SCHEMA = "file_id bigint, path string, dataset string, size_bytes bigint, modified_at timestamp_ntz"
EPOCH = dt.datetime(1970, 1, 1)


@dataclass(frozen=True)
class FileZone:
    """Files below ``folder``, one sub-folder per dataset, at any depth."""

    spark: SparkSession
    folder: str

    def _files(self, dataset: str) -> DataFrame | None:
        """Every file of ``dataset``; contents are read only if ``content`` is selected.

        The id is a hash of what identifies an upload, so a file written anew is a new upload.
        ``modified_at`` is UTC whatever the session's time zone.
        """
        path = f"{self.folder.rstrip('/')}/{dataset}"
        if not path_exists(self.spark, path):
            return None
        since_epoch = F.make_dt_interval(secs=F.unix_micros("modificationTime").cast("decimal(18,0)") / 1_000_000)
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                .withColumn("file_id", F.xxhash64("path", "length", "modificationTime"))
                .withColumn("dataset", F.lit(dataset))
                .withColumn("size_bytes", F.col("length"))
                .withColumn("modified_at", F.lit(EPOCH).cast("timestamp_ntz") + since_epoch))

    def uploads(self, specs: dict[str, DatasetSpec], extra: tuple[str, ...] = ()) -> DataFrame:
        """Loadable files of every declared dataset; a missing sub-folder holds none."""
        found = [f.select(*up.UPLOAD_COLUMNS) for f in map(self._files, specs) if f is not None]
        landed = reduce(DataFrame.unionAll, found) if found else self.spark.createDataFrame([], LISTING_SCHEMA)
        return up.discover_files(landed, specs, extra)

    def rows(self, spec: DatasetSpec, pending: DataFrame) -> DataFrame:
        """Landed rows of ``spec``'s pending files, cells as text.

        The time range of the pending files reaches the scan, which opens no file outside it; a
        file inside it that is not pending is dropped before it is decoded.
        """
        mine = pending.where(F.col("dataset") == spec.name).select("file_id", "modified_at")
        first, last = mine.agg(F.min("modified_at"), F.max("modified_at")).first()
        files = self._files(spec.name)
        if first is None or files is None:
            cells = ", ".join(f"`{c}` string" for c in spec.column_names)
            return self.spark.createDataFrame([], f"file_id bigint, {spec.row_column} int, {cells}")
        wanted = files.where(F.col("modificationTime").between(_instant(first), _instant(last))) \
            .join(mine.select("file_id"), "file_id", "left_semi")
        name = F.lower("path")
        parts = [decode_files(wanted.where(name.endswith(suffix)), "file_id", spec.row_column,
                              spec.column_names, DECODERS[suffix.lower()])
                 for suffix in spec.file_suffixes]
        return reduce(DataFrame.unionAll, parts)


def _instant(utc: dt.datetime):
    return F.timestamp_micros(F.lit((utc - EPOCH) // dt.timedelta(microseconds=1)))
