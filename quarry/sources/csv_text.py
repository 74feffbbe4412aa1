"""Headed CSV files read as all-text columns, bound by header name.

Spark's CSV reader binds columns by position, so two files whose headers list
the same columns in a different order would silently swap values.  Files are
therefore grouped by their header (known from the upload listing), each group
is read with its own column order, and the groups are stacked by name.  The
number of groups is the number of distinct headers, not of files.

Cells are read exactly as written: no trimming, the texts ``NA`` and ``null``
stay text, only an empty unquoted cell is NULL; quoted cells may hold commas,
doubled quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TEXT_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Only an unquoted empty cell is NULL (the parser's own default); a quoted
    # empty cell stays an empty string, so no real text is mapped to NULL.
    "nullValue": "\u0000",
}


def read_csv_text(spark: SparkSession, files: list[tuple[str, list[str]]], columns: list[str]) -> DataFrame:
    """Read ``files`` ((path, header) pairs) as text, returning the file ``path`` plus ``columns``.

    A column missing from a file's header reads as NULL there; undeclared
    header columns are dropped.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in files:
        groups.setdefault(tuple(header), []).append(path)
    out = None
    for header, paths in groups.items():
        schema = StructType([StructField(h, StringType(), True) for h in header])
        df = spark.read.schema(schema).options(**TEXT_CSV_OPTIONS).csv(paths)
        df = df.select(F.col("_metadata.file_path").alias("path"),
                       *[(F.col(c) if c in header else F.lit(None).cast("string")).alias(c) for c in columns])
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], StructType(
            [StructField("path", StringType())] + [StructField(c, StringType()) for c in columns]))
    return out

