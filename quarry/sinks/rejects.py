"""Quarantine: rejected rows written as headed CSV, readable back unchanged.

Rejects of one load go to ``rejects/{dataset}/{run_date}/batch={batch}/``.  A
retried batch replaces only its own folder, so rejects of earlier batches
of the same day survive.  Nothing is written when there are no rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options shared by writer and reader: values are neither trimmed nor
# re-quoted differently, an empty unquoted cell is NULL and an empty string
# is written as "" so the two stay distinct.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_rejects(rejects: DataFrame, folder: str) -> bool:
    """Write ``rejects`` under ``folder`` (replacing it); returns whether anything was written."""
    if rejects.isEmpty():
        return False
    rejects.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return True


# Reading: an unquoted empty cell comes back as NULL from the parser itself, so
# ``nullValue`` is set to a character that never occurs in text (NUL); a quoted
# empty cell then stays an empty string.
READ_NULL_VALUE = "\u0000"


def read_rejects(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read reject CSV files below ``folder`` with the rejects' schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", READ_NULL_VALUE)
            .option("multiLine", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv")
            .csv(folder))
