"""Moving loaded files out of the landing folder.

Files move only after the manifest records them, so a stop at any point loses none: what is recorded and
still lies in the landing folder is moved by the next run, and what is recorded is never loaded again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import make_folder, path_exists, rename
from quarry.sources.uploads import IDENTITY

MOVES_AT_ONCE = 16


def archive_loaded(spark: SparkSession, uploads: DataFrame, manifest: DataFrame, base: str) -> int:
    """Move every file of ``uploads`` that ``manifest`` records to its archive path below ``base``; count them.

    A file keeps its name; if the archive already holds another one under it, or another file moves there now, the
    upload's id goes before it.
    Moving is a renaming, so no content is read.
    """
    recorded = manifest.groupBy(*IDENTITY).agg(F.min(F.struct("run_date", "archive_path")).alias("first"))
    left = uploads.join(recorded, IDENTITY).select("file_id", "path", "first.archive_path")

    def move(row) -> None:
        folder, _, name = f"{base.rstrip('/')}/{row.archive_path}".rpartition("/")
        make_folder(spark, folder)
        target = f"{folder}/{name}"
        if keeps_name[row.archive_path] != row.file_id or path_exists(spark, target):
            target = f"{folder}/{row.file_id}-{name}"
        rename(spark, row.path, target)

    # The list of one run's files; only names pass through Spark's driver.
    files = left.collect()
    keeps_name = {row.archive_path: row.file_id for row in files}
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, files))
    return len(files)
