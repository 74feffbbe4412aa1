"""Runs: load every pending upload of the three datasets, parents before children.

A run is idempotent.  It loads only uploads the warehouse manifest has not
recorded (identified by path, size and modification time), and it records
an upload only after its table and rejects are written.  A second run on
the same input therefore reads no file and changes nothing, and a run that
stopped half way is finished by simply running again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import pathlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.load import BatchOutcome, apply_uploads
from quarry.plans.retail import LOAD_ORDER, RAW_TABLES, SPECS, spec_for
from quarry.session import checkpoint_root, input_fingerprint, path_exists, read_text, write_text
from quarry.sinks.archive import archive_loaded
from quarry.sinks.tables import register_table
from quarry.sinks.warehouse import Warehouse
from quarry.sources.folder import FileZone
from quarry.sources.raw import LISTING, RawZone
from quarry.sources.uploads import archive_plan, pending_files


def ordered_datasets(datasets: list[str] | tuple[str, ...] | None) -> list[str]:
    """Validate dataset names and put parents before children."""
    names = list(LOAD_ORDER) if datasets is None else list(datasets)
    for name in names:
        spec_for(name)
    return [n for n in LOAD_ORDER if n in names]


def pending_uploads(zone: RawZone | FileZone, wh: Warehouse) -> DataFrame:
    return pending_files(zone.uploads(SPECS), wh.manifest())


def load_waves(names: list[str]) -> list[list[str]]:
    """Group datasets into waves: a dataset runs after every parent it references."""
    waves: list[list[str]] = []
    placed: dict[str, int] = {}
    for name in names:
        parents = [fk.parent for fk in SPECS[name].foreign_keys if fk.parent in names]
        level = 1 + max((placed[p] for p in parents), default=-1)
        placed[name] = level
        while len(waves) <= level:
            waves.append([])
        waves[level].append(name)
    return waves


def run_loads(spark: SparkSession, zone: RawZone | FileZone, wh: Warehouse, run_date: dt.date,
              datasets: list[str] | tuple[str, ...] | None = None,
              as_of: dt.date | None = None, register: bool = False,
              archive: str | None = None) -> list[BatchOutcome]:
    """Load the pending uploads of ``datasets`` (default: all three) into ``wh``.

    Datasets without a dependency between them (the catalogue and the orders)
    load at the same time as concurrent Spark jobs; a child loads only after
    all its parents are stored, and a failing parent raises before any of its
    children start.

    With ``archive``, every file that is stored and recorded is moved below that folder, to the archive path
    that the manifest gives it; files left by a run that stopped before moving them are moved first.  Such a run
    fails before it writes if two files would get one archive path.  Without ``archive`` no file moves, so
    uploads of several folders may have equal names.
    """
    names = ordered_datasets(datasets)
    if archive:
        archive_loaded(spark, zone.uploads(SPECS), wh.manifest(), archive)
    pending = pending_uploads(zone, wh).cache()
    outcomes: list[BatchOutcome] = []
    try:
        if archive:
            refuse_collisions(pending.where(F.col("dataset").isin(names)), run_date)
        for wave in load_waves(names):
            def load_one(name: str) -> BatchOutcome:
                return apply_uploads(spark, wh, SPECS[name], zone.rows(SPECS[name], pending), pending,
                                     run_date, SPECS, as_of=as_of, decoded=isinstance(zone, FileZone))

            if len(wave) == 1:
                outcomes.append(load_one(wave[0]))
                continue
            with ThreadPoolExecutor(max_workers=len(wave)) as pool:
                futures = [pool.submit(load_one, name) for name in wave]
                outcomes.extend(f.result() for f in futures)
    finally:
        pending.unpersist()
    if archive:
        archive_loaded(spark, zone.uploads(SPECS), wh.manifest(), archive)
    if register:
        register_tables(spark, wh, names)
    return outcomes


def refuse_collisions(pending: DataFrame, run_date: dt.date) -> None:
    """Raise before anything is written if two uploads would be archived under one path."""
    found = archive_plan(pending, run_date).where("collides").select("archive_path").distinct().limit(5).collect()
    if found:
        raise ValueError("several uploads share an archive path: " + ", ".join(sorted(r[0] for r in found)))


def register_tables(spark: SparkSession, wh: Warehouse, datasets: list[str] | None = None,
                    prefix: str = "") -> list[str]:
    """Register the stored tables by name (``prefix`` + dataset), discovering all partitions."""
    names = []
    for name in ordered_datasets(datasets):
        if wh.has_table(name):
            spec = SPECS[name]
            register_table(spark, f"{prefix}{name}", wh.table_path(name), spec.schema, spec.partition_by)
            names.append(f"{prefix}{name}")
    return names


def _code_digest() -> str:
    h = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent.parent
    for path in sorted(root.rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


_CODE_DIGEST = _code_digest()


def curated_warehouse(spark: SparkSession, source_dir: str, run_date: dt.date) -> Warehouse:
    """The warehouse a full run over ``source_dir``'s uploads produces, built once per input.

    It lives below ``spark.checkpoint.dir`` under a digest of the inputs, the
    run date and this library's code, so every report over the same input
    reads the same stored tables.  An interrupted build is completed by the
    next call: the run resumes from its own manifest.
    """
    names = [f"{t}.parquet" for t in (LISTING, *RAW_TABLES.values())]
    digest = input_fingerprint(spark, source_dir, names)
    root = f"{checkpoint_root(spark)}/quarry-warehouse/{digest}-{run_date.isoformat()}-{_CODE_DIGEST}"
    wh = Warehouse(spark, root)
    marker = f"{root}/_COMPLETE"
    if read_text(spark, marker) == "ok":
        return wh
    run_loads(spark, RawZone(spark, source_dir), wh, run_date)
    write_text(spark, marker, "ok")
    return wh


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder below the checkpoint root."""
    root = f"{checkpoint_root(spark)}/quarry-{label}/{uuid.uuid4().hex[:12]}"
    assert not path_exists(spark, root)
    return Warehouse(spark, root)
