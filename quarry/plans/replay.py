"""Replaying the upload history as one load per day, computed in a single plan.

A run day is the calendar date of an upload's modification time.  Loading
day after day (parents before children, "today" = the run day) has a simple
set-based equivalent, because a stored key is never deleted:

* an upload's rows are tagged with the rules evaluated at its own run day;
* a parent key exists for a child loaded on day D exactly when some valid
  parent row arrived on a day <= D, i.e. when the key's *first valid day*
  is <= D.

So one aggregate per parent (key -> first valid day) and one join replace
the day-by-day loop: the work grows with the data, not with days x data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_row_limit
from quarry.operators.quality import REASON, first_failure
from quarry.plans import load
from quarry.plans.retail import LOAD_ORDER, RAW_TABLES, SPECS
from quarry.session import remove_own_path
from quarry.sinks.quarantine import add_rejects
from quarry.sinks.tables import write_table
from quarry.sinks.warehouse import Warehouse
from quarry.sources.raw import RawZone
from quarry.sources.uploads import basename

RUN_DAY = "run_day"


def _rule_tagged(zone: RawZone, uploads: DataFrame, name: str) -> DataFrame:
    spec = SPECS[name]
    kept = load.dedupe(load.conform(zone.table(RAW_TABLES[name]), uploads, spec), spec)
    kept = kept.withColumn(RUN_DAY, F.to_date("modified_at"))
    checks = [(rule.build(F.col(RUN_DAY)), rule.reason) for rule in spec.rules]
    return kept.withColumn("_rule_reason", first_failure(checks))


def first_valid_day(tagged: DataFrame, key: str) -> DataFrame:
    return (tagged.where(F.col(REASON).isNull()).groupBy(key)
            .agg(F.min(RUN_DAY).alias("_first_day")))


def replay_tagged(zone: RawZone) -> dict[str, DataFrame]:
    """Every surviving row of every upload, tagged as its own day's run would tag it."""
    uploads = zone.uploads(SPECS)
    tagged: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        spec = SPECS[name]
        df = _rule_tagged(zone, uploads, name)
        checks = [(F.col("_rule_reason").isNotNull(), F.col("_rule_reason"))]
        for i, fk in enumerate(spec.foreign_keys):
            firsts = first_valid_day(tagged[fk.parent], fk.parent_column) \
                .select(F.col(fk.parent_column).alias(f"_pk{i}"), F.col("_first_day").alias(f"_fd{i}"))
            if zone.listing_table(RAW_TABLES[fk.parent]).count() <= broadcast_row_limit(df):
                firsts = F.broadcast(firsts)  # a key and a day for at most every landed row
            df = df.join(firsts, df[fk.column] == firsts[f"_pk{i}"], "left").drop(f"_pk{i}")
            has = F.coalesce(F.col(f"_fd{i}") <= F.col(RUN_DAY), F.lit(False))
            checks.append((~has, F.lit(fk.reason)))
        reason = None
        for cond, value in checks:
            reason = F.when(cond, value) if reason is None else reason.when(cond, value)
        df = df.withColumn(REASON, reason)
        tagged[name] = df.drop("_rule_reason", *[f"_fd{i}" for i in range(len(spec.foreign_keys))])
    return tagged


def replay_daily_runs(zone: RawZone) -> DataFrame:
    """Per run day and dataset with uploads: uploads, rows loaded (valid survivors), rows rejected."""
    uploads = zone.uploads(SPECS).withColumn(RUN_DAY, F.to_date("modified_at"))
    listed = uploads.groupBy(RUN_DAY, "dataset").agg(F.count(F.lit(1)).alias("uploads"))
    parts = []
    for name, df in replay_tagged(zone).items():
        parts.append(df.groupBy(RUN_DAY).agg(
            F.count(F.when(F.col(REASON).isNull(), 1)).alias("rows_loaded"),
            F.count(F.col(REASON)).alias("rows_rejected"),
        ).withColumn("dataset", F.lit(name)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (listed.join(counts, [RUN_DAY, "dataset"], "left").fillna(0, ["rows_loaded", "rows_rejected"])
            .select(RUN_DAY, "dataset", F.col("uploads").cast("bigint"),
                    F.col("rows_loaded").cast("bigint"), F.col("rows_rejected").cast("bigint")))


def replay_warehouse(spark: SparkSession, zone: RawZone, wh: Warehouse) -> None:
    """Fill ``wh`` with what a load per day over the upload history leaves: tables, quarantine and manifest."""
    uploads = zone.uploads(SPECS).withColumn("run_date", F.to_date("modified_at")).withColumn(
        "batch", F.concat(F.lit("day-"), F.col("run_date").cast("string")))
    archive = F.concat_ws("/", F.lit("archived"), F.col("run_date").cast("string"), basename())
    manifest = uploads.withColumn("archive_path", archive)
    manifest.write.partitionBy("batch").parquet(wh.manifest_path)
    for name, tagged in replay_tagged(zone).items():
        spec = SPECS[name]
        staged = wh.staging(f"{name}-replay")
        tagged.write.parquet(staged)
        tagged = spark.read.parquet(staged)
        write_table(load.stored_rows(tagged, spec), wh.table_path(name), spec.partition_by, spread_by=[spec.key])
        rejects = load.reject_rows(tagged, spec)
        if not rejects.isEmpty():
            add_rejects(wh, spec, rejects.join(uploads.select("file_id", "batch"), "file_id"), "replay")
        remove_own_path(spark, staged)
