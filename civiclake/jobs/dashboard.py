"""Dashboard query jobs.

These jobs read the gold tables in ``output_dir``. Missing tables are first built from
``data_dir``; existing tables are not rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civiclake.analytics.dashboard import ALL_CITIES, CHARTS, Dashboard
from civiclake.plans.gold import CITY_SUMMARY, store_gold
from civiclake.quality.audits import preview_gold
from civiclake.sources.inputs import read_silver
from civiclake.sources.warehouse import Warehouse


def dashboard_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    selections: Sequence[str] = (ALL_CITIES,),
) -> DataFrame:
    """Return the four KPIs and their display strings for each selection."""
    warehouse = _prepare_gold_warehouse(spark, data_dir, output_dir, [CITY_SUMMARY])
    return Dashboard(warehouse).kpi_cards(selections)


def dashboard_all_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data for the four bar charts, aggregated across all cities."""
    tables = [chart.table for chart in CHARTS.values()]
    return Dashboard(
        _prepare_gold_warehouse(spark, data_dir, output_dir, tables)
    ).all_cities_view()


def dashboard_city_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
) -> DataFrame:
    """Return the data for the four bar charts per city, optionally filtered to one city."""
    tables = [chart.city_table for chart in CHARTS.values()]
    return Dashboard(
        _prepare_gold_warehouse(spark, data_dir, output_dir, tables)
    ).city_views(city)


def ranked_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all cities with their summary metrics, ranked by descending request count."""
    return Dashboard(
        _prepare_gold_warehouse(spark, data_dir, output_dir, [CITY_SUMMARY])
    ).ranked_cities()


def busiest_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 10,
) -> DataFrame:
    """Return the top cities by request count, breaking ties by parcel count."""
    return Dashboard(
        _prepare_gold_warehouse(spark, data_dir, output_dir, [CITY_SUMMARY])
    ).busiest_cities(count)


def gold_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = ("requests_by_type", "housing_by_city"),
    rows: int = 5,
) -> DataFrame:
    """Return the first rows of the given gold tables as JSON, to spot-check a build."""
    return preview_gold(
        _prepare_gold_warehouse(spark, data_dir, output_dir, tables), tables, rows
    )


def _prepare_gold_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, tables: Sequence[str]
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    missing_tables = [table for table in tables if not warehouse.has_table(table)]
    if missing_tables:
        store_gold(read_silver(spark, data_dir), warehouse, missing_tables)
    return warehouse
