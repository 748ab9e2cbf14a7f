"""Dashboard KPI and chart queries, served from stored gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.operators.ranking import top_n, top_n_per_group
from civiclake.operators.stacking import union_with_label
from civiclake.plans.gold import CITY_SUMMARY, report_order
from civiclake.sources.warehouse import Warehouse

ALL_CITIES = "ALL CITIES"


@dataclass(frozen=True)
class Chart:
    """A bar chart definition, backed by ``table`` for all cities and ``city_table`` for one city."""

    label: str
    value: str
    bars: int
    table: str
    city_table: str
    city_column: str


CHARTS = {
    "request_types": Chart(
        label="request_type",
        value="total_requests",
        bars=7,
        table="requests_by_type",
        city_table="requests_by_city_type",
        city_column="city",
    ),
    "appraisals": Chart(
        label="property_city",
        value="average_appraised_value",
        bars=7,
        table="housing_by_city",
        city_table="housing_by_city",
        city_column="property_city",
    ),
    "land_uses": Chart(
        label="land_use_description",
        value="total_properties",
        bars=7,
        table="housing_by_land_use",
        city_table="housing_by_city_land_use",
        city_column="property_city",
    ),
    "cities": Chart(
        label="city",
        value="total_311_requests",
        bars=10,
        table=CITY_SUMMARY,
        city_table=CITY_SUMMARY,
        city_column="city",
    ),
}

_COUNT_TEXT_COLUMNS = {
    "total_311_requests": "requests_text",
    "total_property_violations": "violations_text",
    "total_properties": "properties_text",
}


@dataclass(frozen=True)
class Dashboard:
    """Read-only queries on a warehouse's gold tables. City names must match stored values exactly.

    Rankings sort nulls last and break ties by label, so results are deterministic.
    """

    warehouse: Warehouse

    def listing(self, table: str) -> DataFrame:
        """Return a full gold table in report order."""
        return self.warehouse.read(table).orderBy(report_order(table))

    def ranked_cities(self) -> DataFrame:
        """Return the full city summary ranked by descending request count, for the city filter."""
        # The unpartitioned window sorts only one row per city, regardless of record count.
        rank_window = Window.orderBy(F.desc("total_311_requests"), "city")
        summary = self.warehouse.read(CITY_SUMMARY)
        return _reorder_rank_columns(
            summary.withColumn("position", F.row_number().over(rank_window))
        )

    def busiest_cities(self, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` city summary rows by request count, then parcel count."""
        sort_order = [F.desc("total_311_requests"), F.desc("total_properties"), "city"]
        return _reorder_rank_columns(
            top_n(self.warehouse.read(CITY_SUMMARY), sort_order, limit)
        )

    def kpi_cards(self, selections: Sequence[str] = (ALL_CITIES,)) -> DataFrame:
        """Return the four KPIs and their display strings per selection; unknown cities get zeros.

        The average for all cities is the unweighted mean of the city averages, in which a city
        without any appraisal counts as 0. It is not the mean over parcels.
        """
        summary = self.warehouse.read(CITY_SUMMARY).withColumnRenamed(
            "city", "selection"
        )
        overall = summary.agg(
            F.lit(ALL_CITIES).alias("selection"),
            *[F.sum(count_col).alias(count_col) for count_col in _COUNT_TEXT_COLUMNS],
            F.avg("average_appraised_value").alias("average_appraised_value"),
        )
        cities = [selection for selection in selections if selection != ALL_CITIES]
        kpis = overall.unionByName(summary.where(F.col("selection").isin(cities)))
        selection_col = F.explode(F.lit(list(selections)).cast("array<string>")).alias(
            "selection"
        )
        cards = (
            self.warehouse.spark.range(1)
            .select(selection_col)
            .join(kpis, "selection", "left")
            .select(
                "selection",
                *[null_to_zero(name).alias(name) for name in kpis.columns[1:]],
            )
        )
        return cards.select(
            "*",
            *[
                _format_count(F.col(count_col)).alias(text_col)
                for count_col, text_col in _COUNT_TEXT_COLUMNS.items()
            ],
            F.concat(
                F.lit("$"), _format_count(F.bround("average_appraised_value"))
            ).alias("value_text"),
        )

    def chart(self, name: str, city: str | None = None) -> DataFrame:
        """Return each bar's ``position``, ``label`` and ``value``, for all cities or for ``city``."""
        chart = CHARTS[name]
        if city is None:
            df = self.warehouse.read(chart.table)
        else:
            df = self.warehouse.read(chart.city_table).where(
                F.col(chart.city_column) == city
            )
        bars = top_n(df.select(_bar_columns(chart)), _bar_sort_order(), chart.bars)
        return bars.select("position", "label", "value")

    def all_cities_view(self) -> DataFrame:
        """Return the bars of all four charts across all cities, labelled by ``panel``."""
        return union_with_label({name: self.chart(name) for name in CHARTS}, "panel")

    def city_views(self, city: str | None = None) -> DataFrame:
        """Return the bars of all four charts per city, optionally filtered to ``city``."""
        candidates = {
            name: self.warehouse.read(chart.city_table).select(
                F.col(chart.city_column).alias("city"),
                *_bar_columns(chart),
                F.lit(chart.bars).alias("bars"),
            )
            for name, chart in CHARTS.items()
        }
        bars = union_with_label(candidates, "panel")
        if city is not None:
            bars = bars.where(F.col("city") == city)
        max_bars = max(chart.bars for chart in CHARTS.values())
        return (
            top_n_per_group(bars, ["city", "panel"], _bar_sort_order(), max_bars)
            .where(F.col("position") <= F.col("bars"))
            .select("city", "panel", "position", "label", "value")
        )


def _bar_columns(chart: Chart) -> list[Column]:
    return [
        F.col(chart.label).alias("label"),
        F.col(chart.value).cast("double").alias("value"),
    ]


def _bar_sort_order() -> list[Column]:
    return [F.desc_nulls_last("value"), F.asc("label")]


def _format_count(number: Column) -> Column:
    return F.format_number(number, 0)


def _reorder_rank_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select("city", "position", *ranked.drop("city", "position").columns)
