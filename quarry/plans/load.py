"""The generic load: landed text rows of a batch of uploads -> curated table + rejects.

Order of work for every dataset spec:

    read -> cast -> dedupe within upload -> rules -> foreign keys
         -> latest valid row per key -> upsert -> rejects -> metrics -> manifest

All uploads of a batch are handled by one DataFrame plan; upload order
(modification time, then file id) only decides which valid row of a key
wins, which is a window, not a loop.  The tagged rows are staged once as
Parquet so the table, the rejects and the metrics do not recompute the
lineage, and a lost executor costs only a re-read of the staged copy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.casts import cast_columns
from quarry.operators.dedupe import dedupe_by_key, latest_per_key
from quarry.operators.joins import broadcast_row_limit
from quarry.operators.quality import REASON, tag_rows
from quarry.sinks.erasures import without_erased
from quarry.sinks.rejects import write_rejects
from quarry.sinks.tables import UpsertResult, upsert_table
from quarry.sinks.warehouse import Warehouse
from quarry.session import remove_own_path
from quarry.sources.raw import landed_rows
from quarry.sources.uploads import archive_plan
from quarry.spec import ORIGIN, ORIGIN_NAMES, DatasetSpec

RECENCY = ("modified_at", "file_id")


def conform(raw: DataFrame, uploads: DataFrame, spec: DatasetSpec, upload_count: int | None = None) -> DataFrame:
    """Every landed row of the given uploads, cells cast to declared types by name.

    Columns: file_id, the row position, modified_at, then the declared columns.
    Undeclared columns (such as an extra ``channel``) are not kept.
    """
    rows = landed_rows(raw, uploads, spec, upload_count)
    return cast_columns(rows, list(spec.columns), keep=["file_id", spec.row_column, "modified_at"])


def dedupe(conformed: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per (upload, key): the least by the non-key columns, NULLs last, then position."""
    return dedupe_by_key(conformed, spec.key, spec.non_key_columns, spec.row_column)


def tag(survivors: DataFrame, spec: DatasetSpec, as_of: dt.date | None,
        parents: dict[str, DataFrame] | None = None, parent_rows: dict[str, int] | None = None) -> DataFrame:
    return tag_rows(survivors, spec, as_of, parents, parent_rows)


def curated_rows(tagged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The row each key ends up with: the valid row of the latest upload holding one."""
    return stored_rows(tagged, spec).select(*spec.column_names)


def stored_rows(tagged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """``curated_rows`` with the upload that supplied each row."""
    valid = tagged.where(F.col(REASON).isNull())
    return latest_per_key(valid, spec.key, RECENCY, ("file_id", spec.row_column)).select(
        *spec.column_names, *[F.col(c).alias(f.name) for c, f in zip(RECENCY, ORIGIN)])


def reject_rows(tagged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rejected surviving rows with their source position and cast values."""
    return tagged.where(F.col(REASON).isNotNull()).select(
        "file_id", spec.row_column, *spec.column_names, REASON)


def upload_metrics(raw: DataFrame, uploads: DataFrame, tagged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per upload: rows read, duplicate copies dropped, rows valid, rows rejected.

    rows_read = duplicates_dropped + rows_valid + rows_rejected.
    """
    files = uploads.where(F.col("dataset") == spec.name).select("file_id", "dataset")
    read = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    outcome = tagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_survivors"),
        F.count(F.when(F.col(REASON).isNull(), 1)).alias("rows_valid"),
        F.count(F.col(REASON)).alias("rows_rejected"),
    )
    joined = files.join(read, "file_id", "left").join(outcome, "file_id", "left").fillna(
        0, ["rows_read", "_survivors", "rows_valid", "rows_rejected"])
    return joined.select(
        "file_id", "dataset", F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("_survivors")).cast("bigint").alias("duplicates_dropped"),
        F.col("rows_valid").cast("bigint"), F.col("rows_rejected").cast("bigint"),
    )


def parent_tables(wh: Warehouse, spec: DatasetSpec, specs: dict[str, DatasetSpec]) -> dict[str, DataFrame]:
    """Stored parent tables (key columns only are used); a missing parent is an error."""
    parents = {}
    for fk in spec.foreign_keys:
        parent_spec = specs[fk.parent]
        if not wh.has_table(fk.parent):
            raise FileNotFoundError(f"{spec.name} needs the stored {fk.parent} table; load it first")
        parents[fk.parent] = wh.table(parent_spec).select(fk.parent_column)
    return parents


def tagged_rows(raw: DataFrame, uploads: DataFrame, spec: DatasetSpec, as_of: dt.date | None,
                parents: dict[str, DataFrame] | None = None,
                parent_rows: dict[str, int] | None = None, upload_count: int | None = None) -> DataFrame:
    """Lazy plan: cast, dedupe and tag every landed row of ``uploads``."""
    return tag(dedupe(conform(raw, uploads, spec, upload_count), spec), spec, as_of, parents, parent_rows)


def has_large_parent(rows: DataFrame, parent_rows: dict[str, int | None]) -> bool:
    """TRUE when some parent may be too large to broadcast.

    The check against it then looks at the rows' own keys first, so stage the rows: else they are computed again.
    """
    return any(n is None or n > broadcast_row_limit(rows) for n in parent_rows.values())


@dataclass(frozen=True)
class BatchOutcome:
    dataset: str
    batch: str
    uploads: int
    upsert: UpsertResult | None
    rejects_written: bool


def apply_uploads(spark: SparkSession, wh: Warehouse, spec: DatasetSpec, raw: DataFrame,
                  uploads: DataFrame, run_date: dt.date, specs: dict[str, DatasetSpec],
                  as_of: dt.date | None = None, batch: str | None = None, decoded: bool = False) -> BatchOutcome:
    """Load one batch of uploads of ``spec`` into the warehouse.

    ``decoded`` says that ``raw`` is decoded from files: it is staged then, so that no file is decoded twice.

    Writes, in this order: the curated table (upsert), the per-upload
    metrics, the batch's rejects and finally the manifest rows.  A crash before the
    manifest is written leaves the uploads pending; rerunning them is safe
    because the upsert is idempotent and never replaces a row of a later upload and the rejects folder is per batch.
    """
    journal = f"{wh.root}/touched/{batch}" if batch else None  # only a named batch can be retried as such
    batch = batch or uuid.uuid4().hex[:12]
    as_of = run_date if as_of is None else as_of
    mine = uploads.where(F.col("dataset") == spec.name)
    n_uploads, first, last = mine.agg(F.count(F.lit(1)), F.min("file_id"), F.max("file_id")).first()
    if n_uploads == 0:
        return BatchOutcome(spec.name, batch, 0, None, False)
    # Upload ids rise over time, so this range keeps the scans off what earlier runs have loaded.
    raw = raw.where(F.col("file_id").between(first, last))

    staged = []

    def stage(df: DataFrame, label: str) -> DataFrame:
        staged.append(wh.staging(f"{spec.name}-{label}"))
        df.write.parquet(staged[-1])
        return spark.read.parquet(staged[-1])

    if decoded:
        raw = stage(raw, "landed")
    parents = parent_tables(wh, spec, specs) if spec.foreign_keys else None
    bounds = {name: wh.row_bound(name) for name in parents} if parents else None
    survivors = dedupe(conform(raw, mine, spec, n_uploads), spec)
    if bounds and has_large_parent(raw, bounds):
        survivors = stage(survivors, "survivors")
    tagged = stage(tag(survivors, spec, as_of, parents, bounds), "tagged")

    kept = without_erased(wh, tagged)
    result = upsert_table(spark, stored_rows(kept, spec), wh.table_path(spec.name), spec.stored_schema,
                          [spec.key], spec.partition_by, wh.staging(f"{spec.name}-merge"),
                          check_unique=False, journal=journal, recency=ORIGIN_NAMES)
    wh.record_metrics(upload_metrics(raw.select("file_id"), mine, tagged, spec), run_date, batch)
    rejected = wh.metrics().where(F.col("batch") == batch).agg(F.sum("rows_rejected")).first()[0]
    written = bool(rejected) and write_rejects(reject_rows(kept, spec), wh.rejects_path(spec.name, run_date, batch))
    wh.record_uploads(archive_plan(mine.select("file_id", "dataset", "path", "size_bytes", "modified_at"),
                                   run_date), run_date, batch)
    for path in staged:
        remove_own_path(spark, path)
    return BatchOutcome(spec.name, batch, n_uploads, result, written)
