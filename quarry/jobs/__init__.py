"""Ready-to-run jobs of the worked example, each a function of (spark, source_dir).

``source_dir`` holds the landing tables (``landed_files``, ``processed_files``
and the raw rows of each dataset) as Parquet.  Jobs that need the curated
tables build them once per input below ``spark.checkpoint.dir`` (see
``quarry.plans.runs.curated_warehouse``) and read them from there.
"""
