"""Jobs that build one or all gold tables. A record is counted once per snapshot it appears in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.gold import source_feeds, store_gold
from civiclake.quality.audits import gold_inventory
from civiclake.sources.inputs import read_silver
from civiclake.sources.warehouse import Warehouse


def build_gold_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite all nine gold tables, and return their row counts and source record counts.

    Each table is also registered as a view, so the session can query it by name.
    """
    warehouse = Warehouse(spark, output_dir)
    store_gold(read_silver(spark, data_dir), warehouse)
    warehouse.register_views()
    return gold_inventory(warehouse)


def requests_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the number of requests per category."""
    return _build_gold_table(spark, data_dir, output_dir, "requests_by_type")


def requests_by_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the number of requests per status."""
    return _build_gold_table(spark, data_dir, output_dir, "requests_by_status")


def requests_by_city_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the number of requests per city and category."""
    return _build_gold_table(spark, data_dir, output_dir, "requests_by_city_type")


def requests_by_city_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the number of requests per city and status."""
    return _build_gold_table(spark, data_dir, output_dir, "requests_by_city_status")


def violations_by_subrequest_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the number of property violations per subtype."""
    return _build_gold_table(
        spark, data_dir, output_dir, "violations_by_subrequest_type"
    )


def housing_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the parcel count and mean appraisal per city."""
    return _build_gold_table(spark, data_dir, output_dir, "housing_by_city")


def housing_by_land_use(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the parcel count, mean value and value range per land use."""
    return _build_gold_table(spark, data_dir, output_dir, "housing_by_land_use")


def housing_by_city_land_use(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the parcel count and mean appraisal per city and land use."""
    return _build_gold_table(spark, data_dir, output_dir, "housing_by_city_land_use")


def city_operations_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the request, violation and parcel counts and mean appraisal per city."""
    return _build_gold_table(spark, data_dir, output_dir, "city_operations_summary")


def _build_gold_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    store_gold(read_silver(spark, data_dir, source_feeds(table)), warehouse, [table])
    return warehouse.read(table)
