"""Tests for gold tables and the dashboard queries that read them."""

from __future__ import annotations

import json
import math

import pytest

from civiclake.analytics.dashboard import ALL_CITIES, CHARTS, Dashboard
from civiclake.jobs import dashboard as jobs
from civiclake.plans.gold import store_gold
from civiclake.sources.warehouse import Warehouse
from tests.builders import make_dataframe, parcel, request
from tests.comparison import assert_rows_equal

REQUESTS = (
    [request("r", city="Alder", request_type="Property Violations")] * 1200
    + [request("r", city=" alder ", request_type=f"Type {i}") for i in range(9)]
    + [
        request("r", city="O'Fallon", request_type="Roads"),
        request("r", request_type="Roads"),
    ]
)
PARCELS = [
    parcel(
        "p",
        property_city="ALDER",
        land_use_description="HOUSE",
        total_appraised_value=2000.0,
    ),
    parcel(
        "p",
        property_city="ALDER",
        land_use_description="SHOP",
        total_appraised_value=3001.0,
    ),
    parcel("p", property_city="BIRCH", land_use_description="HOUSE"),
]


def build_gold_warehouse(spark, warehouse_dir, requests, parcels) -> Warehouse:
    warehouse = Warehouse(spark, str(warehouse_dir))
    silver_tables = {
        "requests": make_dataframe(spark, "request_records", requests),
        "parcels": make_dataframe(spark, "parcel_records", parcels),
    }
    store_gold(silver_tables, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def dashboard(spark, tmp_path_factory) -> Dashboard:
    return Dashboard(
        build_gold_warehouse(spark, tmp_path_factory.mktemp("gold"), REQUESTS, PARCELS)
    )


def test_kpi_cards(dashboard):
    assert_rows_equal(
        dashboard.kpi_cards([ALL_CITIES, "ALDER", "O'FALLON", "alder"]),
        [
            (ALL_CITIES, 1210, 1200, 3, 833.5, "1,210", "1,200", "3", "$834"),
            ("ALDER", 1209, 1200, 2, 2500.5, "1,209", "1,200", "2", "$2,500"),
            ("O'FALLON", 1, 0, 0, 0.0, "1", "0", "0", "$0"),
            ("alder", 0, 0, 0, 0.0, "0", "0", "0", "$0"),
        ],
    )


def test_charts_break_ties_by_label_and_sort_nulls_last(dashboard):
    labels = [
        row.label
        for row in dashboard.chart("request_types").orderBy("position").collect()
    ]
    assert labels == ["Property Violations", "Roads", *(f"Type {i}" for i in range(5))]
    assert_rows_equal(
        dashboard.chart("appraisals"), [(1, "ALDER", 2500.5), (2, "BIRCH", None)]
    )


@pytest.mark.parametrize("city", ["ALDER", "BIRCH", "O'FALLON"])
def test_city_view_matches_charts_filtered_by_city(dashboard, city):
    expected = [
        (city, name, *row)
        for name in CHARTS
        for row in dashboard.chart(name, city).collect()
    ]
    assert_rows_equal(dashboard.city_views(city), expected)


def test_unknown_city_returns_no_rows(dashboard):
    assert dashboard.city_views("NOWHERE' OR '1'='1").collect() == []


def test_materialized_gold_is_served_without_reading_silver(spark, dashboard):
    ranked_df = jobs.ranked_cities(
        spark, "no such folder", dashboard.warehouse.folder.path
    )
    assert_rows_equal(
        ranked_df.select("position", "city"),
        [(1, "ALDER"), (2, "O'FALLON"), (3, "BIRCH")],
    )


def test_listings_are_sorted_by_city_then_count(dashboard):
    rows = dashboard.listing("requests_by_city_type").collect()
    assert rows[0] == ("ALDER", "Property Violations", 1200) and rows[1][1] == "Type 0"
    assert rows[-1] == ("O'FALLON", "Roads", 1)


def test_gold_preview_returns_first_stored_rows(spark, dashboard):
    warehouse = dashboard.warehouse
    preview = jobs.gold_preview(
        spark, "no such folder", warehouse.folder.path
    ).collect()
    for table, row_count in {"requests_by_type": 5, "housing_by_city": 2}.items():
        preview_rows = [
            json.loads(row.row) for row in sorted(preview) if row.table_name == table
        ]
        stored_rows = [row.asDict() for row in dashboard.listing(table).collect()]
        assert (
            len(preview_rows) == row_count and preview_rows == stored_rows[:row_count]
        )


def test_duplicate_snapshots_double_counts_and_preserve_averages(
    spark, dashboard, tmp_path
):
    doubled_warehouse = build_gold_warehouse(spark, tmp_path, REQUESTS * 2, PARCELS * 2)
    for table in doubled_warehouse.tables():
        baseline = dashboard.warehouse.read(table).collect()
        expected = [
            [2 * value if isinstance(value, int) else value for value in row]
            for row in baseline
        ]
        assert_rows_equal(doubled_warehouse.read(table), expected)


def test_nan_appraisal_is_not_treated_as_null(spark, tmp_path):
    parcel_fields = {"property_city": "ALDER", "land_use_description": "HOUSE"}
    parcels = [
        parcel("p", total_appraised_value=value, **parcel_fields)
        for value in (1.0, math.nan)
    ]
    warehouse = build_gold_warehouse(spark, tmp_path, [], parcels)
    assert_rows_equal(
        warehouse.read("city_operations_summary"), [("ALDER", 0, 0, 2, math.nan)]
    )
    assert_rows_equal(
        warehouse.read("housing_by_land_use"), [("HOUSE", 2, math.nan, 1.0, math.nan)]
    )
