"""Jobs that update tables incrementally instead of rebuilding them.

With ``expire``, a job deletes the intermediate versions it wrote and superseded during the run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.times import calendar_day
from civiclake.plans.incremental import (
    CurrentRecords,
    IncrementalSummary,
    SilverAppender,
    DailySilverTable,
)
from civiclake.plans.loads import DEFAULT_LOADS, split_into_loads
from civiclake.sources.inputs import read_parcels, read_requests, read_table
from civiclake.sources.warehouse import Warehouse


def upsert_current_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    expire: bool = False,
) -> DataFrame:
    """Upsert each batch in order into the current-state requests table, and return the table."""
    current_requests = CurrentRecords(Warehouse(spark, output_dir), "requests")
    for batch in split_into_loads(read_requests(spark, data_dir), loads):
        current_requests.merge_load(batch)
    if expire:
        current_requests.warehouse.expire_superseded()
    return current_requests.read()


def incremental_gold_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    expire: bool = False,
) -> DataFrame:
    """Merge each batch in order into the land-use aggregate table, and return the table."""
    summary = IncrementalSummary(Warehouse(spark, output_dir), "housing_by_land_use")
    for batch in split_into_loads(read_parcels(spark, data_dir), loads):
        summary.fold_in(batch)
    if expire:
        summary.warehouse.expire_superseded()
    return summary.read()


def incremental_silver_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new files to silver parcels; return each file's run and loaded row count."""
    appender = SilverAppender(Warehouse(spark, output_dir), "parcels")
    appender.load(read_table(spark, data_dir, "raw_parcels"))
    return appender.loaded_files()


def backfill_snapshot_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill silver requests for a snapshot date range; return every day's row and file counts.

    If the table does not exist yet, all dates are loaded.
    """
    silver = DailySilverTable(Warehouse(spark, output_dir), "requests")
    date_range = (
        (first_day, last_day) if silver.table.exists() else (date.min, date.max)
    )
    silver.rebuild(read_requests(spark, data_dir), *date_range)
    is_backfilled = F.col("snapshot_date").between(*map(calendar_day, date_range))
    return silver.days().withColumn("backfilled", is_backfilled)
