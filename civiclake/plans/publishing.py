"""Publish silver and gold under stable catalog names, readable by any tool without this package."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from civiclake.operators.stacking import union_with_label
from civiclake.plans.gold import GOLD_TABLES, store_gold
from civiclake.plans.refresh import CHECK_REPORT_TABLE
from civiclake.quality.checks import NOT_NULL_COLUMNS, check_not_null, report_failures
from civiclake.sources.warehouse import Warehouse

PUBLISHED_TABLES = ("silver_requests", "silver_parcels", *GOLD_TABLES)


def publish(
    silver: Mapping[str, DataFrame], warehouse: Warehouse, database: str
) -> DataFrame:
    """Overwrite and register silver and gold, check them via the catalog, and return the report.

    Raises ``FailedChecksError`` if a check fails. The tables and the report are not rolled back.
    """
    warehouse.replace_all({f"silver_{feed}": df for feed, df in silver.items()})
    store_gold({feed: warehouse.read(f"silver_{feed}") for feed in silver}, warehouse)
    register_in_catalog(warehouse, PUBLISHED_TABLES, database)
    checks = {
        table: check_not_null(
            warehouse.spark.table(_quote_identifier(database, table)), columns
        )
        for table, columns in NOT_NULL_COLUMNS.items()
    }
    report = warehouse.publish(
        CHECK_REPORT_TABLE, union_with_label(checks, "table_name")
    )
    report_failures(report, fail=True)
    return report


def register_in_catalog(
    warehouse: Warehouse, tables: Sequence[str], database: str
) -> None:
    """Register each table's current version as an external Parquet table in the session catalog.

    An existing entry is repointed in a single statement, or recreated if its schema has changed.
    No data is copied or deleted, so existing managed tables are rejected. A table made up of
    several appends must be consolidated first.
    """
    spark = warehouse.spark
    database_location = _quote_literal((warehouse.folder / "_catalog").qualified())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {database_location}"
    )
    for table in tables:
        df = warehouse.read(table)
        commits = warehouse.live_commits(table)
        if len(commits) > 1:
            raise ValueError(
                f"{table} consists of several writes; consolidate it first"
            )
        name = _quote_identifier(database, table)
        path = warehouse.folder_of(table, commits[0]).qualified()
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            if spark.table(name).dtypes == df.dtypes:
                spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")
                continue
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path, "parquet", df.schema)


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
