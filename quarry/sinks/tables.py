"""Curated Parquet tables: create, upsert, compact, count and register.

Tables are plain Parquet folders, optionally partitioned (``col=value``
sub-folders).  There is no transaction log, so an upsert is staged: the
merged rows of every touched partition are written to a staging folder
first and only then published into the table with a dynamic partition
overwrite; partitions that end up empty are dropped.  A crash before
publishing leaves the table as it was.  A note beside the table names the
complete staged copy while it is being published, so the next merge first
finishes a publish that stopped half way.  The scheme assumes a single
writer per table; a reader may observe a half-published merge.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from quarry.operators.joins import checked_broadcast
from quarry.operators.merge import duplicate_keys, merge_frames
from quarry.session import list_dir, path_exists, read_text, remove_own_path, write_text

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"

# Task outputs move straight into place at task commit (no second rename pass
# at job commit); the staged-publish scheme above already gives the table its
# all-or-nothing step.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS") or (
        path_exists(spark, path) and any(not n.startswith(("_", ".")) for n, *_ in list_dir(spark, path))
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema (partition columns included).

    An empty table reads as no rows; a missing one is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*schema.fieldNames()))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                dynamic: bool = False, spread_by: tuple[str, ...] | list[str] = ()) -> None:
    """Write ``df`` to ``path`` in balanced tasks, so no partition value lands in one giant task.

    With ``spread_by`` (for example the key) rows are range-partitioned on
    (partition columns, ``spread_by``) into the session's shuffle width: every
    writer gets a similar share, a huge partition value spans several writers
    and small ones share one.  Without it the write is rebalanced on the
    partition columns and adaptive execution sizes the writers.
    ``dynamic`` overwrites only the partitions present in ``df``; otherwise
    the whole location is replaced.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if spread_by:
        out = df.repartitionByRange(width, *partition_by, *spread_by)
    elif partition_by:
        out = df.hint("rebalance", *partition_by)
    else:
        out = df.hint("rebalance")
    writer = out.write.mode("overwrite").options(**COMMIT_OPTIONS)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.partitionBy(*partition_by).parquet(path)


def partition_dir(partition_by: list[str] | tuple[str, ...], values: tuple) -> str:
    parts = []
    for col, value in zip(partition_by, values):
        if value is None:
            text = HIVE_NULL
        elif isinstance(value, (dt.date, dt.datetime)):
            text = value.isoformat()
        else:
            text = str(value)
        parts.append(f"{col}={text}")
    return "/".join(parts)


def partition_filter(partition_by: list[str] | tuple[str, ...], values: list[tuple]) -> Column:
    """Null-safe predicate selecting exactly the listed partition values."""
    if not values:
        return F.lit(False)
    if len(partition_by) == 1:
        col = F.col(partition_by[0])
        plain = [v[0] for v in values if v[0] is not None]
        cond = col.isin(plain) if plain else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | col.isNull()
        return cond
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c, x in zip(partition_by, v):
            one = one & F.col(c).eqNullSafe(F.lit(x))
        cond = cond | one
    return cond


@dataclass(frozen=True)
class UpsertResult:
    created: bool
    touched: tuple[tuple, ...]
    emptied: tuple[tuple, ...]


def upsert_table(spark: SparkSession, source: DataFrame, path: str, schema: StructType,
                 keys: list[str], partition_by: tuple[str, ...], staging: str,
                 check_unique: bool = True, journal: str | None = None,
                 recency: tuple[str, ...] = (), gone: DataFrame | None = None) -> UpsertResult:
    """Merge ``source`` into the table at ``path`` on ``keys``.

    Matches replace all columns (and may move a row to another partition),
    new keys are inserted, other rows stay.  Only partitions holding source
    rows or matched target rows are rewritten; those left empty are dropped.
    Duplicate non-NULL source keys are an error.  ``staging`` must be a fresh
    folder this call may create and remove.  ``check_unique=False`` skips the
    duplicate-key check for a source that is unique by construction.
    ``journal`` names a file for the touched partitions of this very source:
    when the same source is merged again after a stop, the result also lists
    the partitions that the first attempt took rows from.

    With ``recency`` columns, a source row only replaces a stored row that is not more recent, so
    batches may be merged in any order and leave the same table.  A stored row without them is the older one.
    ``gone`` lists keys whose stored rows go, whether or not the source has a new row for them.
    """
    finish_publish(spark, path, schema, partition_by)
    source = source.select(*schema.fieldNames())
    if not table_exists(spark, path):
        if check_unique and not duplicate_keys(source, keys).isEmpty():
            raise ValueError(f"source holds duplicate keys on {keys}; merge needs one row per key")
        write_table(source, path, partition_by, spread_by=keys)
        return UpsertResult(True, (), ())

    # The batch is used several times below (key check, matched partitions,
    # merge): stage it once so its lineage is computed once.
    source.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(f"{staging}/source")
    source = read_table(spark, f"{staging}/source", schema)
    if check_unique and not duplicate_keys(source, keys).isEmpty():
        remove_own_path(spark, staging)
        raise ValueError(f"source holds duplicate keys on {keys}; merge needs one row per key")

    target = read_table(spark, path, schema)
    if recency:
        newest_rows(source, target, keys, recency).write.options(**COMMIT_OPTIONS).parquet(f"{staging}/newest")
        source = read_table(spark, f"{staging}/newest", schema)
    source_keys = source.select(*keys)
    if gone is not None:
        gone.select(*keys).write.options(**COMMIT_OPTIONS).parquet(f"{staging}/gone")
        source_keys = source_keys.unionByName(spark.read.parquet(f"{staging}/gone"))
    if not partition_by:
        write_table(merge_frames(target, source, keys, source_keys), f"{staging}/merged")
        publish(spark, f"{staging}/merged", path, schema, partition_by, [])
        remove_own_path(spark, staging)
        return UpsertResult(False, ((),), ())

    pcols = list(partition_by)
    # Partitions of matched target rows: scan only key and partition columns.
    for k in keys:
        source_keys = source_keys.where(F.col(k).isNotNull())
    # A daily batch is small next to the table: its keys are broadcast (after a
    # size check), so finding matched rows scans two columns and shuffles nothing.
    matched_parts = (target.select(*keys, *pcols).join(checked_broadcast(source_keys), keys, "left_semi")
                     .select(*pcols))
    touched_rows = source.select(*pcols).union(matched_parts).distinct().collect()
    touched = [tuple(r) for r in touched_rows]
    if journal:
        touched += [t for t in read_journal(spark, journal, schema, pcols) if t not in touched]
        write_text(spark, journal, json.dumps([[None if v is None else str(v) for v in t] for t in touched]))

    merged = merge_frames(target.where(partition_filter(pcols, touched)), source, keys, source_keys)
    write_table(merged, f"{staging}/merged", pcols, spread_by=keys)
    staged = read_table(spark, f"{staging}/merged", schema)
    present = {tuple(r) for r in staged.select(*pcols).distinct().collect()}
    emptied = [t for t in touched if t not in present]
    publish(spark, f"{staging}/merged", path, schema, pcols, [partition_dir(pcols, values) for values in emptied])
    remove_own_path(spark, staging)
    return UpsertResult(False, tuple(touched), tuple(emptied))


def newest_rows(source: DataFrame, target: DataFrame, keys: list[str], recency: tuple[str, ...]) -> DataFrame:
    """Source rows whose key the target lacks or holds in a row that is not more recent."""
    present = [F.col(k).isNotNull() for k in keys]
    batch_keys = checked_broadcast(source.select(*keys).where(reduce(Column.__and__, present)))
    stored = (target.select(*keys, F.struct(*recency).alias("_stored")).join(batch_keys, keys, "left_semi"))
    # Structs compare by their first difference, a NULL being the least value.
    return (source.join(stored, keys, "left")
            .where(F.col("_stored").isNull() | (F.struct(*recency) >= F.col("_stored"))).drop("_stored"))


def publish(spark: SparkSession, merged: str, path: str, schema: StructType,
            partition_by: tuple[str, ...] | list[str], emptied: list[str]) -> None:
    """Replace the table's partitions (or the whole unpartitioned table) by the staged copy ``merged``.

    The note written first lets ``finish_publish`` repeat the step from the
    staged copy, whatever a stop has left of the table.
    """
    note = publish_note(path)
    write_text(spark, note, json.dumps({"merged": merged, "emptied": emptied}))
    if partition_by:
        write_table_from_staging(spark, merged, path, schema, list(partition_by))
        for folder in emptied:
            remove_own_path(spark, f"{path.rstrip('/')}/{folder}")
    else:
        write_table(read_table(spark, merged, schema), path)
    write_text(spark, note, "")


def publish_note(path: str) -> str:
    return f"{path.rstrip('/')}.publishing"


def finish_publish(spark: SparkSession, path: str, schema: StructType,
                   partition_by: tuple[str, ...] | list[str]) -> bool:
    """Publish again what an earlier merge had staged when it stopped; FALSE if nothing was left undone."""
    note = read_text(spark, publish_note(path))
    if not note:
        return False
    left = json.loads(note)
    publish(spark, left["merged"], path, schema, partition_by, left["emptied"])
    return True


def read_journal(spark: SparkSession, journal: str, schema: StructType, partition_by: list[str]) -> list[tuple]:
    """Partition values noted by an earlier attempt, as values of the partition columns' types."""
    def value(text: str | None, column: str):
        kind = schema[column].dataType
        if text is None:
            return None
        if isinstance(kind, DateType):
            return dt.date.fromisoformat(text)
        return int(text) if isinstance(kind, IntegralType) else text

    return [tuple(value(v, c) for v, c in zip(row, partition_by))
            for row in json.loads(read_text(spark, journal) or "[]")]


def partition_file_counts(spark: SparkSession, path: str, partition_by: list[str]) -> DataFrame:
    """Rows and data files per partition, read from the files' metadata column."""
    df = spark.read.option("basePath", path).parquet(path)
    return (df.select(*partition_by, F.col("_metadata.file_path").alias("_file"))
            .groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("_file").alias("file_count")))


def compact_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str],
                  staging: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite every partition into ceil(rows / rows_per_file) files (at least one).

    Rows are spread over a partition's files by a hash of the whole row, so a
    huge partition still writes from many tasks.  The rewrite is staged and
    then published like a merge, so one that stops half way is finished by the next.
    """
    finish_publish(spark, path, schema, partition_by)
    df = read_table(spark, path, schema)
    counts = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_files", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))))
    counts = checked_broadcast(counts.select(*[F.col(c).alias(f"_p_{c}") for c in partition_by], "_files"))
    cond = None
    for c in partition_by:
        one = df[c].eqNullSafe(counts[f"_p_{c}"])
        cond = one if cond is None else cond & one
    bucketed = (df.join(counts, cond, "inner")
                .withColumn("_bucket", F.pmod(F.xxhash64(*schema.fieldNames()), F.col("_files"))))
    n_out = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = bucketed.repartition(n_out, *partition_by, "_bucket").select(*schema.fieldNames())
    out.write.mode("overwrite").options(**COMMIT_OPTIONS).partitionBy(*partition_by).parquet(staging)
    publish(spark, staging, path, schema, partition_by, [])
    remove_own_path(spark, staging)


def write_table_from_staging(spark: SparkSession, staging: str, path: str, schema: StructType,
                             partition_by: list[str]) -> None:
    staged = read_table(spark, staging, schema)
    # Keep the staged file layout: no extra shuffle between staging and the table.
    (staged.write.mode("overwrite").options(**COMMIT_OPTIONS).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def table_entry(spark: SparkSession, name: str) -> dict[str, str]:
    """Location, Type and other catalog details of table ``name``; empty when it is not registered."""
    if not spark.catalog.tableExists(name):
        return {}
    return {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Point catalog table ``name`` at ``path`` and discover all its partitions.

    Registering again is harmless.  An external table of that name over
    another location is re-pointed, which leaves its files untouched.  A
    managed table of that name is an error: dropping it would delete its data.
    """
    entry = table_entry(spark, name)
    if entry.get("Type") not in (None, "EXTERNAL"):
        raise ValueError(f"{name} is a {entry['Type'].lower()} table or view of its own; register under another name")
    current = entry.get("Location")
    if current is not None and current.rstrip("/").removeprefix("file:") != path.rstrip("/").removeprefix("file:"):
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
