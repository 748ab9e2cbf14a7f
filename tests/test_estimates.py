"""Tests that validate sketches and samples against exact results."""

from __future__ import annotations

import bisect
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civiclake.analytics.workload import draw_audit_sample
from civiclake.jobs import parcels, places, quality, requests
from civiclake.jobs.catalog import load_reference_sql
from tests.builders import make_dataframe, request
from tests.comparison import assert_rows_equal, connect


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return request.getfixturevalue("awkward_dir")


def exact(data_dir: str, sql: str, *view_names: str) -> list[tuple]:
    """Run SQL in DuckDB with the named reference queries registered as views."""
    with connect(data_dir) as connection:
        for view_name in view_names:
            connection.sql(load_reference_sql(view_name)).create_view(view_name)
        return connection.sql(sql).fetchall()


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - expected), expected) for estimate, expected in pairs]
    assert all(
        error <= (max(0.15 * expected, 3) if expected else 0)
        for error, expected in errors
    )
    assert sum(
        error <= max(0.05 * expected, 2) for error, expected in errors
    ) >= 0.95 * len(errors)


def test_approx_distinct_counts(spark, data_dir):
    sql = """
        SELECT coalesce(city, property_city), count(city), count(property_city),
               count(DISTINCT request_id) FILTER (trim(request_id, ' ') <> ''),
               count(DISTINCT parcel_id) FILTER (trim(parcel_id, ' ') <> ''),
               count(DISTINCT owner_name) FILTER (trim(owner_name, ' ') <> '')
        FROM (FROM city_request_rows UNION ALL BY NAME FROM city_parcel_rows) GROUP BY 1
    """
    exact_rows = sorted(exact(data_dir, sql, "city_request_rows", "city_parcel_rows"))
    rows = sorted(requests.approx_distinct_by_city(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [exact_row[:3] for exact_row in exact_rows]
    assert_close_counts(
        [
            (row[i], exact_row[i])
            for row, exact_row in zip(rows, exact_rows)
            for i in (3, 4, 5)
        ]
    )


def test_approx_rolling_addresses(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT place_city AS city, date_trunc('month', date_time_opened)::DATE AS month,
                   place_address, count(*) AS times
            FROM placed_request_rows WHERE date_time_opened IS NOT NULL GROUP BY ALL
        )
        SELECT city, month, sum(times), count(*), (
            SELECT count(DISTINCT place_address) FROM seen past
            WHERE past.city = this.city
              AND past.month BETWEEN this.month - INTERVAL 11 MONTH AND this.month
        )
        FROM seen this GROUP BY city, month
    """
    exact_rows = sorted(exact(data_dir, sql, "placed_request_rows"))
    rows = sorted(places.approx_rolling_addresses(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [exact_row[:3] for exact_row in exact_rows]
    assert_close_counts(
        [
            (row[i], exact_row[i])
            for row, exact_row in zip(rows, exact_rows)
            for i in (3, 4)
        ]
    )


def test_approx_appraisal_percentiles(spark, data_dir):
    sql = """
        SELECT property_city, list(total_appraised_value ORDER BY total_appraised_value)
        FROM city_parcel_rows WHERE isfinite(total_appraised_value) GROUP BY 1
    """
    values_by_city = dict(exact(data_dir, sql, "city_parcel_rows"))
    rows = sorted(parcels.approx_appraisal_quantiles(spark, data_dir).collect())
    assert len(rows) == 6 * len(values_by_city)
    assert rows == sorted(
        rows, key=lambda row: (row.property_city, row.appraised_value)
    )
    for city, percentile, row_count, value in rows:
        min_rank = bisect.bisect_left(values_by_city[city], value) + 1
        max_rank = bisect.bisect_right(values_by_city[city], value)
        tolerance = 0.01 * row_count + 1
        assert row_count == len(values_by_city[city]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )


def test_frequent_addresses(spark, data_dir):
    sql = "SELECT place_city, place_address FROM placed_request_rows"
    counts = Counter(exact(data_dir, sql, "placed_request_rows"))
    total = counts.total()
    rows = places.frequent_addresses(spark, data_dir).collect()
    heavy_hitters = {place for place, count in counts.items() if count >= 0.002 * total}
    assert {row[:2] for row in rows} >= heavy_hitters
    for city, address, estimate, rows_seen in rows:
        assert rows_seen == total and counts[city, address] >= 0.001 * total
        assert abs(estimate - counts[city, address]) <= 0.001 * total


def test_audit_sample_draws_current_requests_from_every_city(spark, data_dir):
    sql = """
        SELECT city_key, request_id, request_type, status
        FROM described_requests WHERE city_key IS NOT NULL
    """
    population = set(exact(data_dir, sql, "described_requests"))
    stratum_sizes = Counter(city for city, *_ in population)
    sample = requests.stratified_audit_sample(spark, data_dir).collect()

    sampled_requests = {
        (row.city, row.request_id, row.request_type, row.status) for row in sample
    }
    assert sampled_requests <= population and len(sampled_requests) == len(sample)
    assert_rows_equal(
        [(row.city, row.draw, row.city_requests, row.weight) for row in sample],
        [
            (city, draw, size, size / min(size, 20))
            for city, size in stratum_sizes.items()
            for draw in range(1, min(size, 20) + 1)
        ],
    )


def test_audit_sample_is_deterministic_and_unbiased_by_snapshot_count(spark):
    rows = [request(f"once {n}", city=f"city {n // 20}") for n in range(1000)]
    for day in (1, 2, 3):
        rows += [
            request(f"often {n}", day, city=f"city {n // 20}") for n in range(1000)
        ]
    sample = draw_audit_sample(
        make_dataframe(spark, "request_records", rows), 20, seed=0
    ).collect()
    assert_rows_equal(
        draw_audit_sample(
            make_dataframe(spark, "request_records", rows[::-1] * 2), 20, seed=0
        ),
        sample,
    )
    assert 450 < sum(row.request_id.startswith("often") for row in sample) < 550


def test_silver_preview_returns_ten_source_rows_per_table(spark, data_dir):
    sql = """
        SELECT 'request_records', request_id, request_type, subrequest_type, status, city, NULL
        FROM request_records
        UNION ALL
        SELECT 'parcel_records', parcel_id, land_use_description, NULL, NULL, property_city,
               total_appraised_value
        FROM parcel_records
    """
    preview_df = quality.silver_preview(spark, data_dir)
    preview_counts = Counter(repr(tuple(row)) for row in preview_df.collect())
    assert preview_counts <= Counter(map(repr, exact(data_dir, sql)))
    table_counts_df = preview_df.groupBy("table_name").agg(F.count("*"))
    assert_rows_equal(
        table_counts_df, [("request_records", 10), ("parcel_records", 10)]
    )


def test_attribute_sample_returns_one_source_object_per_feed(spark, data_dir):
    sql = "SELECT feed, attributes FROM features WHERE json_type(attributes) = 'OBJECT'"
    source_objects = [
        (feed, json.loads(text)) for feed, text in exact(data_dir, sql, "features")
    ]
    samples = quality.bronze_attribute_sample(spark, data_dir).collect()
    assert sorted(row.feed for row in samples) == ["facilities", "parcels", "requests"]
    for feed, text, count in samples:
        assert (feed, json.loads(text)) in source_objects and count == len(
            json.loads(text)
        ) > 0
