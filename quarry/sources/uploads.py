"""The raw zone's upload listing: which uploads are loadable, pending or suspicious.

``landed_files`` is the listing of the raw zone, one row per upload (a file
object under ``raw/{dataset}/``).  Everything here is a projection, filter,
window or small join over that listing, so it stays cheap however many
uploads accumulate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.spec import DatasetSpec

UPLOAD_COLUMNS = ["file_id", "path", "dataset", "size_bytes", "modified_at"]
IDENTITY = ["path", "size_bytes", "modified_at"]


def basename(path: str = "path"):
    return F.substring_index(F.col(path), "/", -1)


def folder(path: str = "path"):
    """Text of ``path`` up to (not including) its last '/'."""
    return F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)


def is_loadable(specs: dict[str, DatasetSpec]):
    """TRUE for a real data upload: not a folder marker, not a lock file, right extension."""
    name = F.lower(basename())
    by_suffix = F.lit(False)
    for dataset, spec in specs.items():
        suffix_ok = F.lit(False)
        for suffix in spec.file_suffixes:
            suffix_ok = suffix_ok | name.endswith(suffix.lower())
        by_suffix = by_suffix | ((F.col("dataset") == dataset) & suffix_ok)
    return (~F.col("path").endswith("/")) & (~basename().startswith("~$")) & by_suffix


def discover_files(landed: DataFrame, specs: dict[str, DatasetSpec],
                   extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Loadable uploads of every declared dataset; two uploads of one path are both kept."""
    return landed.where(is_loadable(specs)).select(*UPLOAD_COLUMNS, *extra)


def pending_files(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Uploads whose (path, size, modification time) the manifest has not recorded.

    A re-upload to a known path with a new time or size is pending again;
    repeated manifest rows do not matter (the anti join never multiplies).
    """
    return uploads.join(manifest.select(*IDENTITY), IDENTITY, "left_anti")


def archive_plan(pending: DataFrame, run_date: dt.date) -> DataFrame:
    """Where each loaded upload is archived, and whether two different paths collide there."""
    planned = pending.withColumn(
        "archive_path", F.concat_ws("/", F.lit("archived"), F.lit(run_date.isoformat()), basename()))
    # Two different paths share the destination exactly when the least and the
    # greatest path there differ: constant memory however many uploads collide.
    w = Window.partitionBy("archive_path")
    return planned.withColumn("collides", F.min("path").over(w) != F.max("path").over(w))


def volume_drops(uploads: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Each upload after the first of its folder, compared with the one just before it."""
    w = Window.partitionBy("_folder").orderBy("modified_at", "file_id")
    return (
        uploads.withColumn("_folder", folder())
        .withColumn("previous_size_bytes", F.lag("size_bytes").over(w))
        .where(F.col("previous_size_bytes").isNotNull())
        .select(
            "file_id", "path", "size_bytes", "previous_size_bytes",
            (F.col("size_bytes") < F.lit(ratio) * F.col("previous_size_bytes")).alias("alert"),
        )
    )


def size_mismatches(uploads_with_declared: DataFrame) -> DataFrame:
    """Uploads whose listed size differs from the size the uploader announced."""
    return uploads_with_declared.where(
        F.col("declared_size_bytes").isNotNull()
        & (F.col("declared_size_bytes") != F.col("size_bytes"))
    ).select("file_id", "path", "size_bytes", "declared_size_bytes")


def schema_drift(uploads_with_header: DataFrame, specs: dict[str, DatasetSpec]) -> DataFrame:
    """Per upload: declared columns missing from its header, undeclared extras, and reordering."""
    declared = F.create_map(*[
        x for name, spec in specs.items()
        for x in (F.lit(name), F.array(*[F.lit(c) for c in spec.column_names]))
    ])
    df = uploads_with_header.withColumn("_declared", declared[F.col("dataset")])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    # Declared names in header order versus in declared order.
    present_in_header_order = F.filter(header, lambda h: F.array_contains(F.col("_declared"), h))
    present_in_declared_order = F.filter(F.col("_declared"), lambda d: F.array_contains(header, d))
    return df.select(
        "file_id",
        F.array_sort(F.array_except(F.col("_declared"), header)).alias("missing"),
        F.array_sort(F.array_except(header, F.col("_declared"))).alias("extra"),
        (present_in_header_order != present_in_declared_order).alias("reordered"),
    )
