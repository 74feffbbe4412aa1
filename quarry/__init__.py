"""quarry: declarative ingest-and-quality jobs on Spark.

A dataset is declared once (typed columns, key, ordered quality rules, foreign
keys, partition columns).  One generic DataFrame load turns landed text cells
into a curated, deduplicated, partitioned Parquet table, sets every bad or
orphaned row aside with a reason, and keeps a manifest of loaded uploads so
reruns are safe.  Reports over the curated tables are plain DataFrames.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
