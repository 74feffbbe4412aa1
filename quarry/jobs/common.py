"""Shared plumbing of the example jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.retail import EXAMPLE_RUN_DATE, SPECS
from quarry.plans.runs import curated_warehouse
from quarry.sinks.quarantine import quarantined_rows, reject_schema
from quarry.sinks.warehouse import Warehouse
from quarry.sources.raw import RawZone

RUN_DATE: dt.date = EXAMPLE_RUN_DATE
EXAMPLE_DAY = dt.date(2025, 4, 1)


def zone(spark: SparkSession, source_dir: str) -> RawZone:
    return RawZone(spark, source_dir)


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return curated_warehouse(spark, source_dir, RUN_DATE)


def table(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return warehouse(spark, source_dir).table(SPECS[dataset])


def stored_rejects(wh: Warehouse, dataset: str) -> DataFrame:
    """Every committed reject row the warehouse holds for ``dataset``, read back from its CSV files."""
    spec = SPECS[dataset]
    return quarantined_rows(wh, spec).select(*reject_schema(spec).fieldNames())


def rejects(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return stored_rejects(warehouse(spark, source_dir), dataset)
