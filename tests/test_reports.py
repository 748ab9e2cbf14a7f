"""Boundary-condition tests for reports and data quality checks, using small hand-built inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from civiclake.analytics import maps, parcels, places
from civiclake.linking.cities import find_misspelt_cities
from civiclake.plans.current import current_requests
from civiclake.plans.feeds import REQUEST_FIELDS
from civiclake.plans.ingest import validate_responses
from civiclake.plans.silver import conform
from civiclake.quality import fetches, records
from civiclake.sources.inputs import read_requests, read_table
from tests.builders import (
    make_document,
    make_dataframe,
    parcel,
    request,
    response,
    write_tables,
)
from tests.comparison import assert_rows_equal

START = datetime(2025, 1, 1)
TICK = timedelta(microseconds=1)


def make_requests_df(spark, *rows):
    return make_dataframe(spark, "request_records", rows)


def make_violation(id_suffix: str, address: str, offset: timedelta) -> dict:
    fields = {
        "request_type": "Property Violations",
        "city": "Alder",
        "address": address,
    }
    return request(f"{address} {id_suffix}", date_time_opened=START + offset, **fields)


def test_latest_record_is_chosen_by_file_then_values_ignoring_load_time(spark):
    requests_df = make_requests_df(
        spark,
        request("a", 1, city="Zed", loaded_at=datetime(2026, 1, 1)),
        request("a", 2, city=None),
        request("a", 2, city="Alder"),
    )
    assert_rows_equal(current_requests(requests_df, "city"), [("a", "Alder")])


def test_chronic_address_90_day_window_is_inclusive(spark):
    spans = {"1 Oak": timedelta(90), "2 Oak": timedelta(90) + TICK}
    rows = [
        make_violation(id_suffix, address, offset)
        for address, span in spans.items()
        for id_suffix, offset in zip("abc", (timedelta(0), span, span))
    ]
    chronic_df = places.chronic_addresses(make_requests_df(spark, *rows))
    assert_rows_equal(chronic_df, [("ALDER", "1 OAK", 3, 3, START + timedelta(90))])


def test_request_session_ends_only_when_gap_exceeds_one_week(spark):
    offsets = [timedelta(0), timedelta(7), timedelta(14), timedelta(21) + TICK]
    rows = [make_violation(str(offset), "1 Oak", offset) for offset in offsets]
    sessions_df = places.sessionize_requests(make_requests_df(spark, *rows))
    assert_rows_equal(
        sessions_df.drop("city", "address", "request_type"),
        [(START, START + offsets[2], 3)],
    )


def test_hotspot_cells_merge_diagonally_but_not_across_gaps(spark):
    cells = [(0, 0), (1, -1), (3, -1)]
    rows = [
        make_violation(f"{row} {index}", "", TICK)
        | {"latitude": row + 0.5, "longitude": column + 0.5}
        for row, column in cells
        for index in range(3)
    ]
    hotspots_df = maps.find_hotspots(make_requests_df(spark, *rows), cells_per_degree=1)
    assert_rows_equal(
        hotspots_df,
        [(0, 0, 3, 0, 0, 2, 6), (1, -1, 3, 0, 0, 2, 6), (3, -1, 3, 3, -1, 1, 3)],
    )


def test_ownership_transfers_ignore_typos_co_owners_and_null_owners(spark):
    owners = ["ASH, ANA", "Ash Anya", None, "ASH, ANA & BO", "BIRCH HOLDINGS LLC"]
    rows = [
        parcel("p", day, owner_name=name, sale_price=1.0)
        for day, name in enumerate(owners, 1)
    ]
    transfers_df = parcels.find_ownership_transfers(
        make_dataframe(spark, "parcel_records", rows)
    )
    expected = [(datetime(2025, 1, 5), "ASH, ANA & BO", "BIRCH HOLDINGS LLC", False)]
    assert_rows_equal(
        transfers_df.select("first_seen_at", "seller", "buyer", "is_market_sale"),
        expected,
    )


def test_only_rare_city_spellings_are_flagged_as_misspellings(spark):
    city_counts = {"PEÑA": 40, "PENA": 2, "PEÑA\t": 1, "PEÑAS": 3, "ALDER": 1, None: 1}
    rows = [
        request("r", city=city)
        for city, count in city_counts.items()
        for _ in range(count)
    ]
    result_df = find_misspelt_cities(
        make_requests_df(spark, *rows), make_dataframe(spark, "parcel_records", [])
    )
    assert_rows_equal(
        result_df, [("PENA", "PEÑA", 1, 2, 40), ("PEÑA\t", "PEÑA", 1, 1, 40)]
    )


def test_ongoing_outage_has_null_recovery_time(spark):
    bodies = [None, "<html>", "{}", '{"error": null}']
    responses_df = make_dataframe(
        spark, "api_responses", [response(*fetch) for fetch in enumerate(bodies)]
    )
    second = timedelta(seconds=1)
    expected = [(0, START, 2, START + 2 * second), (3, START + 3 * second, 1, None)]
    assert_rows_equal(fetches.find_outages(responses_df).drop("dataset"), expected)


def test_file_loaded_within_grace_period_is_not_late(spark):
    rows = [
        request("r", day, loaded_at=datetime(2025, 1, 4, 0, 20)) for day in (1, 1, 2, 3)
    ]
    late_df = fetches.find_late_arrivals(
        {"requests": make_requests_df(spark, *rows)}, grace_days=1
    )
    assert_rows_equal(
        late_df,
        [("requests", date(2025, 1, 4), 2, 3, date(2025, 1, 1), date(2025, 1, 2))],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, awkward_dir, warehouse
):
    requests_df = read_requests(spark, awkward_dir)
    quarantined_df = records.split_by_validity(requests_df, warehouse).drop("reasons")
    assert_rows_equal(
        warehouse.read(records.VALID_TABLE).union(quarantined_df), requests_df
    )


def test_duplicate_json_keys_are_accepted_in_default_session(spark):
    text = '{"features": [{"attributes": {"City": "Alder", "City": "Birch"}}]}'
    raw_df = make_dataframe(
        spark.newSession(),
        "raw_requests",
        [make_document("requests", 1, raw_data=text)],
    )
    assert_rows_equal(conform(raw_df, REQUEST_FIELDS).select("city"), [("BIRCH",)])
    responses_df = make_dataframe(
        spark.newSession(), "api_responses", [response(1, text)]
    )
    assert validate_responses(responses_df).first().verdict == "ok"


# Synthetic test data: these documents are intentionally truncated or malformed.
@pytest.mark.parametrize(
    "text", ['{"features": [{"attrib', "{'features': []}", '{"a": NaN}', ""]
)
def test_malformed_json_error_includes_source_file_name(spark, tmp_path, text):
    row = make_document("requests", 7) | {"raw_data": text}
    raw_df = read_table(
        spark, write_tables(tmp_path, raw_requests=[row]), "raw_requests"
    )
    with pytest.raises(
        PySparkException, match=f"Not a JSON document: {row['source_file_name']}"
    ):
        conform(raw_df, REQUEST_FIELDS).collect()


def test_document_with_very_long_string_is_accepted_and_loaded(spark, tmp_path):
    row = make_document(
        "requests", 7, {"Notes": "x" * 21_000_000, "City": "Alder"}, {"City": "Birch"}
    )
    responses = [response(1, row["raw_data"]), response(2, row["raw_data"] + " junk")]
    data_dir = write_tables(tmp_path, raw_requests=[row], api_responses=responses)
    default_session = spark.newSession()
    silver_df = conform(
        read_table(default_session, data_dir, "raw_requests"), REQUEST_FIELDS
    )
    assert_rows_equal(silver_df.select("city"), [("ALDER",), ("BIRCH",)])
    validated_df = validate_responses(
        read_table(default_session, data_dir, "api_responses")
    )
    assert_rows_equal(
        validated_df.select("verdict", "feature_count"),
        [("ok", 2), ("invalid_json", None)],
    )
