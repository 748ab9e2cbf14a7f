"""Jobs for ingestion, the raw, bronze and silver layers, and full refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.stacking import union_with_label
from civiclake.plans import bronze, compaction, facilities, raw, silver
from civiclake.plans.feeds import SILVER_FIELDS
from civiclake.plans.gold import CITY_SUMMARY
from civiclake.plans.ingest import ingest
from civiclake.plans.publishing import PUBLISHED_TABLES, publish, register_in_catalog
from civiclake.plans.refresh import CHECK_REPORT_TABLE, Refresh, rebuild_core_tables
from civiclake.plans.standards import write_case_register
from civiclake.quality.audits import report_row_counts
from civiclake.quality.checks import report_failures
from civiclake.sources.archive import Archive
from civiclake.sources.files import Folder
from civiclake.sources.inputs import (
    FEEDS,
    read_raw,
    read_raw_feeds,
    read_responses,
    read_silver,
    scan_raw_feeds,
)
from civiclake.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    run_id: str | None = None,
    database: str | None = None,
    fail_on_checks: bool = False,
) -> DataFrame:
    """Run the daily pipeline from ingestion to quality checks, and return the city summary table.

    Pass a ``run_id``, such as the run date, so that a retry resumes the run. If ``database`` is
    set, the silver and gold tables are registered in the catalog. With ``fail_on_checks``, a
    failed check fails the job after all tables have been written.
    """
    warehouse = Warehouse(spark, output_dir)
    archive = _get_archive(warehouse, archive_dir)
    Refresh(warehouse, run_id).from_responses(read_responses(spark, data_dir), archive)
    if database:
        register_in_catalog(warehouse, PUBLISHED_TABLES, database)
    if fail_on_checks:
        report_failures(warehouse.read(CHECK_REPORT_TABLE), fail=True)
    return warehouse.read(CITY_SUMMARY)


def daily_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Start or resume a refresh from landed documents; return requests by city and status.

    Stages completed by a previous attempt with the same ``run_id`` are skipped.
    """
    warehouse = Warehouse(spark, output_dir)
    Refresh(warehouse, run_id).from_documents(read_raw_feeds(spark, data_dir))
    return warehouse.read("requests_by_city_status")


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "civic",
) -> DataFrame:
    """Publish silver and gold to the catalog; a failed check fails the job but keeps the tables."""
    return publish(read_silver(spark, data_dir), Warehouse(spark, output_dir), database)


def superseded_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouse directories that no table references, for cleanup by a storage tool."""
    warehouse = Warehouse(spark, data_dir)
    rows = [
        (table, path, Folder(spark, path).size())
        for table in warehouse.tables()
        for path in warehouse.superseded_paths(table)
    ]
    return spark.createDataFrame(rows, "table_name string, path string, bytes long")


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_dir: str | None = None,
) -> DataFrame:
    """Validate each response, archive the accepted payloads and record the rejections."""
    warehouse = Warehouse(spark, output_dir)
    return ingest(
        read_responses(spark, data_dir), _get_archive(warehouse, archive_dir), warehouse
    )


def load_raw_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_dir: str | None = None,
) -> DataFrame:
    """Overwrite the raw tables from each feed's JSON files, and return a summary per document.

    Without ``archive_dir``, the files are first extracted from the raw tables in ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_feeds = {} if archive_dir else scan_raw_feeds(spark, data_dir)

    def read_files(feed: str) -> DataFrame:
        if archive_dir:
            return Archive(spark, archive_dir).read(feed)
        staging_archive = Archive(spark, (warehouse.folder / "_unpacked" / feed).path)
        staging_archive.land(raw_feeds[feed])
        return staging_archive.read()

    tables = raw.load_files(read_files, warehouse)
    report_row_counts(warehouse, tables)
    summary_dfs = [raw.describe_documents(warehouse.read(table)) for table in tables]
    return union_with_label(dict(zip(FEEDS, summary_dfs)), "feed")


def build_bronze_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three bronze tables, and return their records with key and attribute count."""
    warehouse = Warehouse(spark, output_dir)
    tables = bronze.write_bronze(read_raw_feeds(spark, data_dir), warehouse)
    report_row_counts(warehouse, tables)
    summary_dfs = {
        feed: bronze.describe_records(warehouse.read(table), feed)
        for feed, table in zip(FEEDS, tables)
    }
    return union_with_label(summary_dfs, "feed")


def build_silver_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver service requests table from the raw documents, and return it."""
    return _build_silver(spark, data_dir, output_dir, "requests")


def build_silver_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver parcels table from the raw documents, and return it."""
    return _build_silver(spark, data_dir, output_dir, "parcels")


def rebuild_and_test_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the two silver and four core gold tables; return the ten not-null check results."""
    documents = read_raw_feeds(spark, data_dir, list(SILVER_FIELDS))
    return rebuild_core_tables(documents, Warehouse(spark, output_dir))


def facility_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the public-safety facilities table, with one typed row per facility."""
    facilities_df = facilities.build_facility_directory(
        read_raw(spark, data_dir, "facilities")
    )
    return Warehouse(spark, output_dir).publish("facilities", facilities_df)


def standards_case_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the table of code-violation cases and their prior complaints."""
    return write_case_register(
        read_responses(spark, data_dir), Warehouse(spark, output_dir)
    )


def compact_snapshot_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated payloads, and return the manifest that maps each file to its payload."""
    return compaction.compact(
        scan_raw_feeds(spark, data_dir), Warehouse(spark, output_dir)
    )


def _get_archive(warehouse: Warehouse, archive_dir: str | None) -> Archive:
    return Archive(warehouse.spark, archive_dir or (warehouse.folder / "archive").path)


def _build_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    (table,) = silver.write_silver(read_raw_feeds(spark, data_dir, [feed]), warehouse)
    report_row_counts(warehouse, [table])
    return warehouse.read(table)
