"""Edge-case tests for jobs, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from civiclake.jobs.catalog import get_all_jobs
from tests.builders import (
    make_document,
    file_name,
    parcel,
    request,
    response,
    write_tables,
)
from tests.comparison import assert_rows_equal

VIOLATION = "Grave property violation"
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, requests=(), parcels=(), **tables):
        data_dir = write_tables(
            tmp_path, request_records=requests, parcel_records=parcels, **tables
        )
        return get_all_jobs()[name](spark, data_dir)

    return run_job


def opened(
    prefix: str, count: int, opened_at: datetime, city: str = "A", **overrides
) -> list[dict]:
    return [
        request(f"{prefix}{n}", date_time_opened=opened_at, city=city, **overrides)
        for n in range(count)
    ]


def make_appraised_parcel(
    parcel_id: str | None, value: float | None, day: int = 1, **overrides
) -> dict:
    return parcel(
        parcel_id,
        day,
        total_appraised_value=value,
        **{"property_city": "a", **overrides},
    )


def test_check_unique_ids(run):
    requests = [
        request("a"),
        request("a"),
        request("a", 2),
        request("A"),
        *[request(None)] * 2,
    ]
    parcels = [parcel(""), parcel("", 2), parcel("01"), parcel("1")]
    result_df = run("check_unique_ids", requests, parcels)
    assert_rows_equal(
        result_df, [("request_records", "a", 3, 2, 2), ("parcel_records", "", 2, 2, 1)]
    )


def test_check_accepted_values(run):
    rows = [
        request("a", council_district=d)
        for d in ("1", "35", "36", "36", "05", "", None)
    ]
    expected = [
        ("council_district", *failure) for failure in [("36", 2), ("05", 1), ("", 1)]
    ]
    result_df = run("check_accepted_values", [*rows, request("b", status="open")])
    assert_rows_equal(result_df, [*expected, ("status", "open", 1)])


def test_layer_row_counts(run):
    mixed_json = '{"features": [{"attributes": null}, {"Attributes": {}}, 5, {"attributes": {}}]}'
    requests = [
        make_document("requests", 1, raw_data=mixed_json),
        make_document("requests", 2, raw_data="[]"),
    ]
    result_df = run(
        "layer_row_counts",
        raw_requests=requests,
        raw_facilities=[make_document("f", 1, {})],
    )
    counts = {"requests": (2, 4, 2), "parcels": (0, 0, 0), "facilities": (1, 1)}
    layers = "raw", "bronze", "silver"
    assert_rows_equal(
        result_df,
        [(layer, feed, n) for feed in counts for layer, n in zip(layers, counts[feed])],
    )


def test_busiest_cities(run):
    requests = [request("a", city=city) for city in "KJIHGFEDCBA"]
    requests.append(request("a", city=" k", request_type=VIOLATION))
    parcels = [
        make_appraised_parcel("1", value, property_city="J") for value in (10, None, 20)
    ]
    other_cities = [
        (city, rank, 1, 0, 0, 0.0) for rank, city in enumerate("ABCDEFGH", 3)
    ]
    expected = [("K", 1, 2, 1, 0, 0.0), ("J", 2, 1, 0, 3, 15.0), *other_cities]
    assert_rows_equal(run("busiest_cities", requests, parcels), expected)


def test_request_trends_monthly(run):
    open_times = {
        1: datetime(2024, 2, 1) - TICK,
        2: datetime(2024, 2, 1),
        3: datetime(2025, 1, 9),
    }
    rows = [
        row
        for n, ts in open_times.items()
        for row in opened(f"{n}-", n, ts, request_type="T")
    ]
    months = [
        (date(2024, 1, 1), 1, 0, 0),
        (date(2024, 2, 1), 2, 1, 0),
        (date(2025, 1, 1), 3, 0, 1),
    ]
    assert_rows_equal(
        run("request_trends_monthly", rows), [("A", "T", *month) for month in months]
    )


def test_request_volume_spikes(run):
    day = datetime(2024, 3, 29)
    rows = opened("few", 4, datetime(2024, 1, 1), "D")
    for city, days_before, count in [("A", 28, 6), ("B", 28, 7), ("C", 29, 5)]:
        rows += opened(f"{city}-", 56, day - timedelta(days_before), city)
        rows += opened(city, count, day, city, request_type="T")
    result_df = run("request_volume_spikes", rows).where("requests < 56")
    assert_rows_equal(
        result_df, [("B", day.date(), 7, 2.0, "T"), ("C", day.date(), 5, 0.0, "T")]
    )


def test_open_backlog_daily(run):
    jan_1 = datetime(2024, 1, 1, 9)
    jan_3 = datetime(2024, 1, 3)
    close_times = [jan_1, jan_3, None, jan_1 - TICK]
    rows = [
        opened(str(n), 1, jan_1, date_time_closed=ts)[0]
        for n, ts in enumerate(close_times)
    ]
    expected = [("A", jan_1.date(), 3, 1, 2), ("A", jan_3.date(), 0, 1, 1)]
    assert_rows_equal(run("open_backlog_daily", rows), expected)


def test_district_scorecard(run):
    now = datetime(2026, 1, 1)
    ages = [
        timedelta(0),
        timedelta(30) - TICK,
        timedelta(30),
        timedelta(90) - TICK,
        timedelta(90),
    ]
    rows = [opened(str(age), 1, now - age, council_district=" 5")[0] for age in ages]
    for district, closed_at in [("05", now), ("6", now + TICK), ("7", None)]:
        overrides = {"council_district": district, "date_time_closed": closed_at}
        rows += opened(district, 1, now - TICK, request_type=VIOLATION, **overrides)
    expected = [("5", 4, 0, 4, 1, 2, 1, 1), ("05", 1, 1, 0, 0, 0, 0, 4)]
    expected += [(district, 1, 1, 1, 1, 0, 0, 2) for district in "67"]
    assert_rows_equal(run("district_scorecard", rows), expected)


def test_operations_cube(run):
    rows = [request("a", city=" x"), request("a", city="X"), request(" ", city=None)]
    expected = []
    for level, dimensions in enumerate(
        [("", "Open"), ("", "ALL"), ("ALL", "Open"), ("ALL", "ALL")]
    ):
        expected += [(level, "X", *dimensions, 2, 1), (level, "", *dimensions, 1, 0)]
        expected += [(level + 4, "ALL", *dimensions, 3, 1)]
    assert_rows_equal(run("operations_cube", rows), expected)


def test_status_transitions(run):
    statuses = [
        (4, "Closed"),
        (1, "open"),
        (2, "Closed"),
        (2, " Open"),
        (3, "Open"),
        (5, " "),
    ]
    rows = [request("a", day, status=status) for day, status in statuses] + [
        request("b")
    ]
    assert_rows_equal(
        run("status_transitions", rows),
        [("OPEN", "OPEN", 2, 1), ("OPEN", "CLOSED", 1, 1)],
    )


def test_request_identity_groups(run):
    id_pairs = [("z", 1), ("b", 1), ("b", 2), (" ", 3), ("3", None)]
    raw = [
        make_document(
            "requests", 1, *({"GlobalID": g, "OBJECTID": o} for g, o in id_pairs)
        )
    ]
    component = [
        ("GlobalID", "z"),
        ("GlobalID", "b"),
        ("OBJECTID", "1"),
        ("OBJECTID", "2"),
    ]
    expected = [(*member, "b", 4) for member in component]
    expected += [("OBJECTID", "3", "3", 1), ("GlobalID", "3", "3", 1)]
    assert_rows_equal(run("request_identity_groups", raw_requests=raw), expected)


def test_request_heatmap(run):
    points = [(0.125, -0.0625), (0.1875, -0.0625), (0, 0), (90.5, 1), (None, 1)]
    rows = [
        request(str(p), latitude=p[0], longitude=p[1], request_type=VIOLATION)
        for p in points
    ]
    cells = [(100, 12, -7), (100, 18, -7), (1000, 125, -63), (1000, 187, -63)]
    expected = [(10, 1, -1, 2, 2, 2), *((*cell, 1, 1, 1) for cell in cells)]
    assert_rows_equal(run("request_heatmap", rows), expected)


def test_city_summary_deduplicated(run):
    requests = [
        request("r", 1, city="b"),
        request("r", 2, city="a"),
        *[request("", city="a")] * 2,
    ]
    parcels = [
        make_appraised_parcel("p", 10),
        make_appraised_parcel("p", 30, 2),
        make_appraised_parcel(None, 50),
    ]
    expected = [("A", 3, 0, 2, 40.0, 0, 1), ("B", 0, 0, 0, 0.0, 1, 0)]
    assert_rows_equal(run("city_summary_deduplicated", requests, parcels), expected)


def test_parcel_history_creates_new_version_when_values_revert(run):
    rows = [
        make_appraised_parcel("p", value, day)
        for day, value in [(1, 5), (2, 5), (2, None), (3, 7), (4, 5)]
    ]
    boundaries = [datetime(2025, 1, day) for day in (1, 3, 4)] + [None]
    versions = [(1, 5.0, 2), (2, 7.0, 1), (3, 5.0, 1)]
    expected = [
        ("p", n, None, None, value, count, *boundaries[n - 1 : n + 1], n == 3)
        for n, value, count in versions
    ]
    assert_rows_equal(run("parcel_history", parcels=rows), expected)


def test_parcel_roll_diff(run):
    cutoff = datetime(2025, 1, 1)
    rows = [
        parcel(parcel_id, 2, loaded_at=cutoff - TICK)
        for parcel_id in ("same", "late", "changed")
    ]
    rows += [
        parcel("same", 3),
        parcel("late", 1, acres=1),
        parcel("new", loaded_at=cutoff),
    ]
    rows += [parcel("changed", 3, acres=1, owner_name="")]
    file_1, file_2, file_3 = (file_name("parcels", day) for day in (1, 2, 3))
    changed_row = ("changed", "changed", "owner_name,acres", file_2, file_3)
    assert_rows_equal(
        run("parcel_roll_diff", (), rows),
        [("new", "added", None, None, file_1), changed_row],
    )


def test_appraisal_sale_ratios(run):
    sales = [(500, 1000), (4500, 3000), (500, 999.99), (0, 2000)]
    rows = [
        make_appraised_parcel(str(sale), sale[0], sale_price=sale[1]) for sale in sales
    ]
    assert_rows_equal(
        run("appraisal_sale_ratios", parcels=rows), [("A", 2, 1.0, 1.25, 50.0)]
    )


def test_appraisal_outliers(run):
    inliers = [100] * 4 + [110] * 4
    groups = {
        "ten": [70, *inliers, 141],
        "low": [69, *inliers, 140],
        "nine": [*inliers, 9999],
    }
    rows = [
        make_appraised_parcel(f"{land_use}{n}", value, land_use_description=land_use)
        for land_use, values in groups.items()
        for n, value in enumerate(values)
    ]
    expected = [("ten9", "A", "ten", 141.0, 100.0, 110.0, "high")]
    expected += [("low0", "A", "low", 69.0, 100.0, 110.0, "low")]
    assert_rows_equal(run("appraisal_outliers", parcels=rows), expected)


def test_appraisal_growth(run):
    appraisals = [
        ("p", 2024, 100),
        ("p", 2025, 200),
        ("q", 2024, 300),
        ("q", 2025, 300),
    ]
    appraisals += [
        ("gap", 2023, 1),
        ("gap", 2025, 9),
        ("zero", 2024, 0),
        ("zero", 2025, 9),
    ]
    rows = [
        make_appraised_parcel(p, v, source_file_name=f"p_{year}1231_235959.json")
        for p, year, v in appraisals
    ]
    assert_rows_equal(
        run("appraisal_growth", parcels=rows), [("A", 2025, 2, 1.5, 1.25)]
    )


def test_owner_portfolios(run):
    owners = [("p", 1, "abcd"), ("p", 2, "ABXY"), ("q", 1, "ABXY"), ("q", 2, "VWXY")]
    owners += [("r", 1, "KLMY"), ("r", 2, "VWXY")]
    rows = [
        make_appraised_parcel(parcel_id, 10, day, owner_name=name)
        for parcel_id, day, name in owners
    ]
    assert_rows_equal(
        run("owner_portfolios", parcels=rows),
        [("ABCD", 3, 3, 30.0), ("KLMY", 1, 0, 0.0)],
    )


def test_ownership_transfers(run):
    changes = {
        "reordered": ("DOE, JANE", "JANE DOE", 90_000),
        "legal form": ("ELM RENTALS LLC", "ELM RENTALS, L.L.C.", 95_000),
        "typo": ("JANE DOE", "CANE DOE", 90_000),
        "partner": ("JANE DOE", "JANE DOE & JOHN ROE", 90_000),
        "close name": ("LEE, ANN", "LEE, BOB", 270_000),
        "gift": ("LEE, ANN", "OAK HOLDINGS", 90_000),
    }
    rows = [
        parcel(p, 1, owner_name=old, sale_price=90_000)
        for p, (old, *_) in changes.items()
    ]
    rows += [
        parcel(p, 2, owner_name=new, sale_price=price)
        for p, (_, new, price) in changes.items()
    ]
    result_df = run("ownership_transfers", parcels=rows)["parcel_id", "seller", "buyer"]
    assert_rows_equal(result_df, [(p, *changes[p][:2]) for p in ("close name", "gift")])


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            "violation_rate_by_land_use",
            [("Home", 2, 1, 2, 1000.0), ("Shop", 2, 1, 2, 1000.0)],
        ),
        ("top_violation_owners", [("A", 1, "ANN LEE", 1, 2), ("A", 2, "BO", 2, 2)]),
    ],
)
def test_violations_are_attributed_to_first_parcel_per_address(run, job, expected):
    violations = [
        ("a", "1 Elm"),
        ("a", "1  ELM"),
        ("b", "1 Elm"),
        ("b", "2 Oak"),
        ("c", "2 Oak"),
    ]
    requests = [
        request(r, city="a", address=address, request_type=VIOLATION)
        for r, address in violations
    ]
    requests += [request("d", city="a", address="2 Oak", request_type="Noise")]
    parcel_specs = [("10", "1 elm", "ann  lee", "Home"), ("9", "1 ELM", "Bo", "Shop")]
    parcel_specs += [("8", "2 OAK", "BO", "Shop"), ("7", None, "Bo", "Home")]
    parcels = [
        make_appraised_parcel(
            p,
            None,
            property_address=address,
            owner_name=owner,
            land_use_description=land_use,
        )
        for p, address, owner, land_use in parcel_specs
    ]
    assert_rows_equal(run(job, requests, parcels), expected)


def test_facility_directory(run):
    latest_attrs = {
        "GLOBALID": "g",
        "FacilityName": " Hall ",
        "City": "a",
        "ZipCode": 371,
        "Address": "",
    }
    features = [{"attributes": {"GLOBALID": "g", "FacilityName": "Old"}}]
    features += [
        {
            "attributes": latest_attrs | {"last_edited_date": 1000},
            "geometry": {"x": 1, "y": "2"},
        }
    ]
    raw = [
        make_document(
            "f", 1, {"GLOBALID": "g"}, {"GLOBALID": "gone"}, {"GlobalID": "other"}
        )
    ]
    raw += [make_document("f", 2, raw_data=json.dumps({"features": features}))]
    active_row = (
        "g",
        "Hall",
        None,
        "A",
        "371",
        1.0,
        None,
        datetime(1970, 1, 1, 0, 0, 1),
        2,
        True,
    )
    removed_row = ("gone", *[None] * 7, 1, False)
    assert_rows_equal(
        run("facility_directory", raw_facilities=raw), [active_row, removed_row]
    )


def test_schema_drift_events(run):
    fields_by_day = {
        1: ["Id", "City"],
        2: [],
        3: ["City", "ID", "ID", 5, True, {"a": 1}, None],
    }
    raw = [
        make_document(
            "parcels",
            day,
            raw_data=json.dumps({"fields": [{"name": n} for n in names]}),
        )
        for day, names in fields_by_day.items()
    ]
    current_file = file_name("parcels", 3)
    previous_file = file_name("parcels", 1)
    expected = [
        ("parcels", current_file, *event, previous_file)
        for event in [("ID", "added"), ("Id", "removed")]
    ]
    assert_rows_equal(run("schema_drift_events", raw_parcels=raw), expected)


def test_fallback_key_audit(run):
    shadowed = {
        "Owner": " ",
        "OwnerName1": "Bo",
        "TotlAppr": "n/a",
        "TotalAppr": " 1e3 ",
    }
    unshadowed = {"Owner": None, "OwnerName": "Al", "TotlAppr": "$5", "TotalAppr": "x"}
    expected = [("owner_name", "Owner", 1, 1, 1), ("owner_name", "OwnerName", 1, 0, 0)]
    expected += [("total_appraised_value", "TotlAppr", 2, 2, 1)]
    expected += [
        (name, "(none)", 2, 0, 0) for name in ("property_city", "land_use_description")
    ]
    assert_rows_equal(
        run(
            "fallback_key_audit",
            raw_parcels=[make_document("p", 1, shadowed, unshadowed)],
        ),
        expected,
    )


def test_conversion_quarantine(run):
    valid = {
        "Latitude": " 9e2 ",
        "Longitude": None,
        "Date_Time_Opened": 253402300799999,
    }
    invalid = {"Latitude": "3,5", "Longitude": "", "Date_Time_Opened": 253402300800000}
    invalid["Date_Time_Closed"] = "2025-02-29"
    result_df = run(
        "conversion_quarantine", raw_requests=[make_document("r", 1, valid, invalid)]
    )
    assert_rows_equal(
        result_df,
        [(file_name("r"), 1, name, str(value)) for name, value in invalid.items()],
    )


def test_gold_reconciliation(run):
    requests = [
        request("a", city="x", request_type="T"),
        request("a", city="x"),
        request("a"),
    ]
    expected = {
        "requests_by_type": (3, 1, 0, 2),
        "requests_by_status": (3, 3, 0, 0),
        "requests_by_city_type": (3, 1, 1, 1),
        "requests_by_city_status": (3, 2, 1, 0),
        "housing_by_city": (1, 0, 1, 0),
        "housing_by_land_use": (1, 0, 0, 1),
        "housing_by_city_land_use": (1, 0, 1, 0),
    }
    result_df = run("gold_reconciliation", requests, [parcel("p", property_city=" ")])
    assert_rows_equal(
        result_df, [(table, *counts) for table, counts in expected.items()]
    )


def test_silver_column_profile(run):
    values = [
        ("a", 0.0),
        ("A", -0.0),
        (" ", float("nan")),
        (" ", float("nan")),
        (None, 0.0),
    ]
    result_df = run(
        "silver_column_profile",
        [request("r", city=city, latitude=lat) for city, lat in values],
    )
    profile = {row.column_name: tuple(row)[2:] for row in result_df.collect()}
    assert result_df.count() == 27 and profile["acres"] == (0, 0, 0, 0, 0)
    assert profile["city"] == (5, 1, 2, 3, 2) and profile["latitude"] == (5, 0, 0, 2, 3)


def test_standards_case_register(run):
    def make_response(
        number: int, dataset: str, records: list[dict], **overrides
    ) -> dict:
        attributes = [
            {"City": "a", "Address": "1  elm "} | record for record in records
        ]
        return response(
            number,
            make_document("", 1, *attributes)["raw_data"],
            dataset=dataset,
            **overrides,
        )

    open_times = [
        ("r", 1000),
        ("r", 3000),
        ("s", 5000),
        ("t", 5001),
        (" ", 10),
        ("u", None),
    ]
    complaints = [
        dict(GlobalID=r, Date_Time_Opened=ts, Request_Type=VIOLATION)
        for r, ts in open_times
    ]
    received_times = {
        "early": 999,
        "between": 4000,
        "exact": 5000,
        "undated": "n/a",
        " ": 9000,
    }
    cases = [
        {"Case_Number": case, "Date_Received": ts}
        for case, ts in received_times.items()
    ]
    responses = [
        make_response(
            1, "requests", [*complaints, {"GlobalID": "n", "Date_Time_Opened": 1}]
        ),
        make_response(2, "standards", [{"Case_Number": "exact", "Problem": "old"}]),
        make_response(
            3, "standards", [*cases, cases[2] | {"Case_Number": "away", "Address": " "}]
        ),
        make_response(4, "standards", [{"Case_Number": "rejected"}], status_code=500),
    ]
    result_df = run("standards_case_register", api_responses=responses).drop(
        "city", "received_at"
    )
    timestamps = {n: datetime(1970, 1, 1, 0, 0, n) for n in (3, 5)}
    expected = [
        ("between", None, "1 ELM", 1, timestamps[3]),
        ("exact", None, "1 ELM", 2, timestamps[5]),
    ]
    expected += [(case, None, "1 ELM", 0, None) for case in ("early", "undated")]
    assert_rows_equal(result_df, [*expected, ("away", None, None, 0, None)])
