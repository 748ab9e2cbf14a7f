"""Generate a small dataset with many edge cases.

All data is synthetic, and the malformed JSON and misspellings are intentional.
Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from civiclake.plans.feeds import PARCEL_FIELDS
from tests.builders import write_tables

NAN, INFINITY = float("nan"), float("inf")
BLANKS = [None, "", " "]
CITIES = ["ALDER"] * 8 + [" alder ", "ALDER\t", "Peña  Alta", "PEÑA ALTA"]
CITIES += ["O'DARROW", "ALL", *BLANKS]
ADDRESSES = ["1 Main St"] * 6 + [
    " 1  MAIN st",
    "1 Maín St",
    "1 Mn St",
    "1",
    "2 Oak\nRd",
    *BLANKS,
]
TYPES = ["Property Violations"] * 6 + [
    " repeat property violation",
    "Property  Violation",
]
TYPES += ["Roads", "Roads", "roads ", "😀", "\uffee", *BLANKS]
STATUSES = ["Open", "Open", "open ", "Closed", "Closed", "Pending", "", " ", "\u00a0"]
OWNERS = [
    "ASH LLC",
    "ash llc ",
    "ASK LLC",
    "ÅSK LLP",
    "ÅRK LP",
    "BIRCH,  BO",
    "BIRCH, BO",
    *BLANKS,
]
NUMBER_TEXTS = [1, -2.5, 25000000.5, " 12 ", "1.5e+05"]
NUMBER_TEXTS += ["$1,200", "3,50", "1d", "n/a", "", None, True]
TIME_TEXTS = [
    1710037800000,
    "1710037800123",
    "20240310",
    -1,
    253402300799999,
    253402300800000,
]
TIME_TEXTS += [
    -62135596800000,
    10**18,
    "2024-03-10 02:30:00",
    "2024-11-03T01:30:00.25-06:00",
]
TIME_TEXTS += [
    "2024-03-10T02:30Z",
    "2024-02-29",
    "2023-02-29",
    "2024-03",
    "2024-01-01 25:00:00",
]
TIME_TEXTS += ["03/10/2024", "now", "", None]
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 1.0),
    (None, 1.0),
    (None, None),
    (NAN, 1.0),
    (91.0, 0.0),
]
EDGE_CASE_DOCUMENTS = [
    "{}",
    "[]",
    "7",
    '[{"features": [{"attributes": {}}]}]',
    '{"features": null}',
]
EDGE_CASE_DOCUMENTS += [
    '{"features": {"attributes": {}}}',
    '{"Features": [{"attributes": {}}]}',
]
EDGE_CASE_FEATURES = [None, 3, "text", [], {}, {"attributes": None}, {"attributes": {}}]
EDGE_CASE_FEATURES += [{"attributes": "text"}, {"Attributes": {"City": "Alder"}}]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    '"text"',
    '{"features": [',
    "{} junk",
    "{}{}",
    "1,2",
]
EDGE_CASE_BODIES += [
    "[1]] junk",
    '{"error": null}',
    '{"Error": 1}',
    '["error"]',
    " {}\n",
    *EDGE_CASE_DOCUMENTS,
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all six input tables and return the folder path."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        api_responses=_random_responses(rng),
        raw_requests=_documents(rng, "requests"),
        raw_parcels=_documents(rng, "parcels"),
        raw_facilities=_documents(rng, "facilities"),
        request_records=_with_duplicates(
            rng, [_random_request(rng) for _ in range(1500)]
        ),
        parcel_records=_with_duplicates(rng, [_random_parcel(rng) for _ in range(900)]),
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _file_names(feed: str) -> list[str]:
    timestamps = [
        "20230601_000000",
        "20240310_023000",
        "20240310_023001",
        "20240311_000000",
    ]
    timestamps += [
        "20240320_000000",
        "20241231_235959",
        "20250101_000000",
        "20250627_235959",
    ]
    timestamps += ["20250628_000000", "20251102_013000", "20240230_000000"]
    return [f"raw_data/{feed}/{feed}_{ts}.json" for ts in timestamps] + [
        f"misc/{feed} é.json"
    ]


def _random_loaded_at(rng: random.Random) -> datetime:
    boundary = rng.choice(
        [datetime(2024, 3, 11), datetime(2025, 1, 1), datetime(2025, 7, 1)]
    )
    return boundary + timedelta(microseconds=rng.choice([-1, 0, 1]))


def _random_record_id(rng: random.Random, num_ids: int) -> str | None:
    return rng.choices(
        ["hot", str(rng.randrange(num_ids)), rng.choice(BLANKS)], [6, 13, 1]
    )[0]


def _position(rng: random.Random) -> tuple[float | None, float | None]:
    def jitter() -> float:
        return rng.randrange(-5, 6) * 1e-4

    return rng.choice(
        [
            (41.5, -98.7),
            (41.5 + jitter(), -98.7 + jitter()),
            (41.5 + jitter() * 9, -98.7 + jitter() * 9),
            (90 - abs(jitter()), rng.uniform(-180, 180)),
            (jitter(), rng.choice([-1, 1]) * (180 - abs(jitter()))),
            rng.choice(EDGE_CASE_POSITIONS),
        ]
    )


def _random_request(rng: random.Random) -> dict:
    base_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 10, 3),
        datetime(1969, 12, 29),
    ]
    opened_at = rng.choice(base_times) + timedelta(
        days=rng.choice([0, 0, 1, 3, 7, 14, 60, 90, 365]),
        microseconds=rng.choice([0, 0, 1]),
    )
    closed_at = opened_at + timedelta(
        hours=rng.choice([-1, 0, 0.5, 168, 2160, rng.uniform(0, 99)])
    )
    latitude, longitude = _position(rng)
    return {
        "request_id": _random_record_id(rng, 700),
        "request_type": rng.choice(TYPES),
        "subrequest_type": rng.choice(["Weeds", "weeds", "Roads", *BLANKS]),
        "status": rng.choice(STATUSES),
        "city": rng.choice(CITIES),
        "address": rng.choice(ADDRESSES),
        "council_district": rng.choice(["1", "5", " 5", "05", "35", "36", *BLANKS]),
        "latitude": latitude,
        "longitude": longitude,
        "date_time_opened": rng.choice([opened_at] * 12 + [None]),
        "date_time_closed": rng.choice([closed_at, closed_at, None]),
        "source_file_name": rng.choice(_file_names("requests")),
        "loaded_at": _random_loaded_at(rng),
    }


def _random_parcel(rng: random.Random) -> dict:
    city = rng.choice(CITIES)
    typical_values = [rng.randrange(900, 1100) * 100.0 for _ in range(20)]
    edge_case_values = [None, 0.0, -1.0, 1e7] + (
        [NAN, INFINITY] if city in BLANKS else []
    )
    return {
        "parcel_id": _random_record_id(rng, 300),
        "owner_name": rng.choice(OWNERS),
        "property_address": rng.choice(
            ["1 MAIN ST"] * 3 + ["1 MAINE ST", "1 MÁIN ST", *BLANKS]
        ),
        "property_city": city,
        "property_state": rng.choice(["QV", None]),
        "property_zip_code": rng.choice(["00123", "00123-0001", None]),
        "land_use_description": rng.choice(["HOUSE"] * 6 + ["house", "11", *BLANKS]),
        "total_appraised_value": rng.choice(typical_values + edge_case_values),
        "land_appraised_value": rng.choice([0.0, -0.0, None]),
        "improvement_appraised_value": rng.choice([1.0, NAN]),
        "acres": rng.choice([0.0, 0.25, 2.0, -1.0, INFINITY, None]),
        "sale_price": rng.choice(
            [999.0, 1000.0, 90_000.0, 120_000.0, NAN, INFINITY, None]
        ),
        "source_file_name": rng.choice(_file_names("parcels")),
        "loaded_at": _random_loaded_at(rng),
    }


def _attribute_values(feed: str) -> dict[str, list]:
    if feed == "requests":
        return {
            "GlobalID": [f"g{number}" for number in range(60)] + ["7", *BLANKS] * 4,
            "GLOBALID": ["other", [1], {"nested": 1}, False],
            "OBJECTID": [*range(80), "7", *BLANKS],
            "Request_Type": TYPES,
            **dict.fromkeys(["Subrequest_Type", "Additional_Subrequest_Type"], TYPES),
            "Status": [*STATUSES, None],
            "City": CITIES,
            "Council_District": [5, "05", None],
            **dict.fromkeys(["Latitude", "Longitude"], NUMBER_TEXTS),
            **dict.fromkeys(["Date_Time_Opened", "Date_Time_Closed"], TIME_TEXTS),
        }
    if feed == "parcels":
        return {
            key: NUMBER_TEXTS if field.parse else ["Alder", " birch", 37000, *BLANKS]
            for field in PARCEL_FIELDS
            for key in field.keys
        }
    return {
        "GLOBALID": [f"f{number}" for number in range(9)] + [" f1", *BLANKS],
        **dict.fromkeys(["FacilityName", "Address", "City"], [" North Post ", *BLANKS]),
        "ZipCode": [123, "00123", *BLANKS],
        "last_edited_date": [1710037800000, "1710037800000", 1.5, 10**18, True, None],
    }


def _random_document_text(rng: random.Random, feed: str) -> str:
    def make_feature() -> object:
        values = _attribute_values(feed)
        point = {
            axis: rng.choice([0, 3, 4.0, -3, 1e6, "NaN", "3", True, None])
            for axis in "xy"
        }
        feature = {
            "attributes": {
                key: rng.choice(values[key]) for key in values if rng.random() < 0.8
            },
            "geometry": rng.choice([point] * 6 + [None, "NaN"]),
        }
        return feature if rng.random() < 0.85 else rng.choice(EDGE_CASE_FEATURES)

    fields = [
        {"name": "City"},
        {"name": "City"},
        {"name": "CITY"},
        {"name": None},
        {},
        "x",
    ]
    payload = {
        "fields": rng.sample(fields, rng.randrange(4)),
        "features": [make_feature() for _ in range(rng.randrange(40))],
    }
    return json.dumps(payload, indent=1, ensure_ascii=rng.random() < 0.5)


def _documents(rng: random.Random, feed: str) -> list[dict]:
    names = sorted(_file_names(feed))
    edge_cases = rng.sample(EDGE_CASE_DOCUMENTS, 3)
    duplicate = _random_document_text(rng, feed)
    texts = [duplicate, *edge_cases, duplicate] + [
        _random_document_text(rng, feed) for _ in names[5:]
    ]
    return [
        {
            "source_file_name": name,
            "raw_data": text,
            "loaded_at": _random_loaded_at(rng),
        }
        for name, text in zip(names, texts)
    ]


def _random_responses(rng: random.Random) -> list[dict]:
    def make_response(response_id: int) -> dict:
        feed = rng.choice(["requests", "parcels"])
        delay = timedelta(
            rng.choice([0, 1, 2, 9]), rng.randrange(3), rng.choice([0, 999_999])
        )
        return {
            "response_id": response_id,
            "dataset": rng.choice(
                [feed] * 4 + ["standards", "Requests", "two words", ""]
            ),
            "status_code": rng.choice([200] * 8 + [503, None]),
            "body": rng.choice(
                [_random_document_text(rng, feed), rng.choice(EDGE_CASE_BODIES)]
            ),
            "fetched_at": datetime(2024, 3, 10, 2, 30) + delay,
        }

    return [make_response(response_id) for response_id in range(250)]
