"""Tests for address parsing and owner entity resolution. All names and typos are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civiclake.jobs.places import standardize_addresses
from civiclake.linking.addresses import parse_addresses, standardize_places
from civiclake.linking.owners import parse_owners, resolve_entities
from tests.builders import make_dataframe, parcel, request
from tests.comparison import assert_rows_equal

ADDRESS_CASES = {
    "12 Oak Street": ("12", "OAK", "ST", None, None, "12 OAK ST"),
    " 12  oak st. ": ("12", "OAK", "ST", None, None, "12 OAK ST"),
    "12 Oak St , Apt 2": ("12", "OAK", "ST", "2", None, "12 OAK ST"),
    "12B North Oak Ave #4-C": ("12B", "N OAK", "AVE", "4-C", None, "12B N OAK AVE"),
    "12 Oak St\nby the gate\nblue": (
        "12",
        "OAK",
        "ST",
        None,
        "by the gate\nblue",
        "12 OAK ST",
    ),
    "Corner of Peña Road": (None, "PEÑA", "RD", None, None, "PEÑA RD"),
    "7 North St": ("7", "NORTH", "ST", None, None, "7 NORTH ST"),
    "7 Court": ("7", "COURT", None, None, None, "7 COURT"),
    "7 Flat Rock Dr": ("7", "FLAT ROCK", "DR", None, None, "7 FLAT ROCK DR"),
    "5th Avenue": (None, "5TH", "AVE", None, None, "5TH AVE"),
    "12": ("12", None, None, None, None, None),
    ".": (None,) * 6,
    None: (None,) * 6,
}
OWNER_CASES = {
    "Doe, Jané": ("person", 0, "DOE JANE"),
    "JANE DOE": ("person", 0, "DOE JANE"),
    "DOE, JANE & JOHN & JO": ("person", 2, "DOE JANE"),
    "Jane and John Doe": ("person", 1, "DOE JANE"),
    "Elm Rentals, L.L.C.": ("firm", 0, "ELM RENTALS"),
    "ELM RENTALS INC & JOHN": ("firm", 1, "ELM RENTALS"),
    "Ash & Oak Holdings LLC": ("firm", 0, "ASH OAK HOLDINGS"),
    "Elm Jane Family Tryst": ("firm", 0, "ELM JANE FAMILY TRYST"),
    "???": ("person", 0, "???"),
}


def test_parses_address_components(spark):
    parsed_df = parse_addresses(
        make_dataframe(spark, "address string", [(text,) for text in ADDRESS_CASES])
    )
    assert {text: tuple(parts) for text, *parts in parsed_df.collect()} == ADDRESS_CASES


def test_linking_requires_same_city_and_standardized_address(spark):
    request_addresses = [
        "12 oak st",
        "12 Oak Street, Apt 2",
        "14 Oak St",
        "12 Oka Street",
        "12 Oak Ct",
    ]
    requests = [
        request("r", city="Alder", address=address) for address in request_addresses
    ]
    requests.append(request("r", city="Birch", address="12 Oak St"))
    parcel_addresses = ["12 OAK ST", "3 OAK CT"]
    parcels = [
        parcel("p", property_city="ALDER", property_address=address)
        for address in parcel_addresses
    ]
    places_df = standardize_places(
        make_dataframe(spark, "request_records", requests),
        make_dataframe(spark, "parcel_records", parcels),
    )
    assert_rows_equal(
        places_df.select("city", "address", "link"),
        [
            ("ALDER", "12 OAK ST", "exact"),
            ("ALDER", "12 OAK STREET, APT 2", "standardized"),
            ("ALDER", "12 OKA STREET", "corrected"),
            ("ALDER", "3 OAK CT", "exact"),
            ("ALDER", "12 OAK CT", "none"),
            ("ALDER", "14 OAK ST", "none"),
            ("BIRCH", "12 OAK ST", "none"),
        ],
    )


def test_standardization_improves_match_rate_on_sample_data(spark, sample_dir):
    places_df = standardize_addresses(spark, sample_dir)
    counts_by_link = dict(
        places_df.groupBy("link").agg(F.sum("request_rows")).collect()
    )
    newly_linked = counts_by_link["standardized"] + counts_by_link["corrected"]
    assert newly_linked > 0.4 * (newly_linked + counts_by_link["none"])


def test_parses_owner_match_keys(spark):
    parsed_df = parse_owners(
        make_dataframe(spark, "owner_name string", [(name,) for name in OWNER_CASES])
    )
    assert {
        name: tuple(parts) for name, *parts in parsed_df.drop("spelling").collect()
    } == OWNER_CASES


@pytest.fixture(scope="module")
def entities(spark) -> dict[str, set[str]]:
    given_names = "ANA ANN BEA CARL DORA EMIL FRED GWEN HUGO".split()
    names = [
        f"{family}, {given}"
        for family in ("MILLBROOK", "STONE")
        for given in given_names
    ]
    names += [
        "Hugo Millbrook",
        "MILLBROOK, HUGO & ANA",
        "MILLBROYK, HUGO",
        "ATONE, EMIL",
    ]
    names += ["ELMHURST RENTALS LLC"] * 2 + [
        "Elmhurst Rentals, Inc.",
        "ELMHURST RENTYLS L.L.C.",
    ]
    names += ["ELMHYRST RENTYLS LLC", "ELMHURST RENTALS LLY"]
    names += ["RIVERSIDE GROWTH FUND II LP", "RIVERSIDE GROWTH FUND III LP"]
    rows = [parcel(str(index), owner_name=name) for index, name in enumerate(names)]
    rows += [
        parcel("drift", 1, owner_name="OAK, LI"),
        parcel("drift", 2, owner_name="OAK, LU"),
    ]
    rows += [parcel(None, owner_name="NO, ID"), parcel("no owner", owner_name=" ")]

    names_by_entity = defaultdict(set)
    for row in resolve_entities(
        make_dataframe(spark, "parcel_records", rows)
    ).collect():
        names_by_entity[row.entity].add(row.owner_name)
    return names_by_entity


def test_resolves_firm_despite_typos_and_legal_suffixes(entities):
    assert entities["ELMHURST RENTALS LLC"] == {
        "ELMHURST RENTALS LLC",
        "Elmhurst Rentals, Inc.",
        "ELMHURST RENTYLS L.L.C.",
        "ELMHYRST RENTYLS LLC",
        "ELMHURST RENTALS LLY",
    }


def test_resolves_person_despite_token_order_co_owners_and_typos(entities):
    names = {
        "MILLBROOK, HUGO",
        "Hugo Millbrook",
        "MILLBROOK, HUGO & ANA",
        "MILLBROYK, HUGO",
    }
    assert names in entities.values()
    assert {"STONE, EMIL", "ATONE, EMIL"} in entities.values()
    assert {"OAK, LI", "OAK, LU"} in entities.values()


def test_does_not_merge_relatives_or_affiliated_firms(entities):
    for name in ("STONE, ANA", "STONE, ANN", "RIVERSIDE GROWTH FUND II LP", "NO, ID"):
        assert entities[name] == {name}
