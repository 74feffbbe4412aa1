"""Copies of tables in buckets of a key, so that joins on that key move no rows.

Two tables with as many buckets on the same key join bucket by bucket.  Dealing the rows out costs one
shuffle when the copy is written; every later join saves one on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import path_exists


def bucketed_table(spark: SparkSession, name: str, path: str, rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """``rows`` in ``buckets`` buckets of ``key``, read through the session's catalog as ``name``.

    A complete copy below ``path`` is used as it is; otherwise it is written first.  Its file per bucket is
    sorted by the key.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table's entry, left by a write that stopped
        (rows.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
         .option("path", path).format("parquet").saveAsTable(name))
    elif not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
