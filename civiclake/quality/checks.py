"""Read-only data quality checks on columns: not null, unique and accepted values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civiclake.operators.stacking import union_with_label
from civiclake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Columns that must not be null after a refresh.
NOT_NULL_COLUMNS = {
    "silver_requests": ("request_id", "request_type", "status"),
    "requests_by_type": ("request_type", "total_requests"),
    "requests_by_status": ("status", "total_requests"),
    "housing_by_city": ("property_city", "total_properties", "average_appraised_value"),
}

# Accepted values for request columns.
ACCEPTED_REQUEST_VALUES = {
    "status": ("Open", "In Progress", "Pending", "Closed", "Cancelled"),
    "council_district": tuple(str(district) for district in range(1, 36)),
}


class FailedChecksError(Exception):
    """Checks failed after all tables were written. ``failures`` holds the failing report rows."""

    def __init__(self, failures: Sequence[Row]) -> None:
        super().__init__("; ".join(map(_format_failure, failures)))
        self.failures = list(failures)


def report_failures(report: DataFrame, fail: bool = False) -> None:
    """Log each failed check in a not-null report. Raise if any failed and ``fail`` is set."""
    failures = report.where(~F.col("passed")).collect()
    for check in failures:
        logger.warning(_format_failure(check))
    if fail and failures:
        raise FailedChecksError(failures)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, using a single scan. Empty strings pass."""
    results = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.col(column).isNull()).alias("failures"),
        )
        for column in columns
    ]
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )


def check_stored_tables(
    warehouse: Warehouse, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run not-null checks on stored tables and label the results with ``table_name``."""
    reports = {
        table: check_not_null(warehouse.read(table), columns[table])
        for table in columns
    }
    return union_with_label(reports, "table_name")


def find_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return duplicate non-null ids and their distribution across snapshots.

    Duplicates across snapshots are expected. ``most_in_one_snapshot`` above 1 indicates a defect
    in the source feed.
    """
    return (
        df.where(F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("record_id"), "source_file_name")
        .count()
        .groupBy("record_id")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("snapshots"),
            F.max("count").alias("most_in_one_snapshot"),
        )
        .where(F.col("occurrences") > 1)
    )


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each non-null value outside its column's accepted values, with its row count.

    Strings must match exactly.
    """
    invalid_values = [
        F.when(~F.col(column).isin(*values), F.col(column).cast("string")).alias(column)
        for column, values in accepted_values.items()
    ]
    return (
        df.select(invalid_values)
        .unpivot([], list(accepted_values), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("failures"))
    )


def _format_failure(check: Row) -> str:
    return f"{check.table_name}.{check.column_name} has {check.failures} nulls"
