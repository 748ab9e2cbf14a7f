"""Improve request-to-parcel match rates with address parsing and fuzzy matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import lookup_value
from civiclake.functions.places import PLACE, get_parcels_with_place, placed_requests
from civiclake.functions.text import normalize_whitespace
from civiclake.operators.similarity import edit_distance_join
from civiclake.operators.stacking import union_with_label
from civiclake.sources.scratch import materialize

# Postal abbreviations for street suffixes and directions, mapped to their alternative spellings.
STREET_SUFFIXES = {
    "ALY": ("ALLEY",),
    "AVE": ("AVENUE", "AV"),
    "BLVD": ("BOULEVARD",),
    "CIR": ("CIRCLE",),
    "CT": ("COURT",),
    "CV": ("COVE",),
    "DR": ("DRIVE",),
    "HWY": ("HIGHWAY",),
    "LN": ("LANE",),
    "PIKE": ("PK",),
    "PKWY": ("PARKWAY",),
    "PL": ("PLACE",),
    "PLZ": ("PLAZA",),
    "RD": ("ROAD",),
    "SQ": ("SQUARE",),
    "ST": ("STREET", "STR"),
    "TER": ("TERRACE",),
    "TRL": ("TRAIL",),
    "WAY": ("WY",),
}
DIRECTIONS = {
    "N": ("NORTH",),
    "NE": ("NORTHEAST",),
    "E": ("EAST",),
    "SE": ("SOUTHEAST",),
    "S": ("SOUTH",),
    "SW": ("SOUTHWEST",),
    "W": ("WEST",),
    "NW": ("NORTHWEST",),
}

_LINE_BREAK = r"[\r\n]+"
_UNIT_DESIGNATOR = r"\b(?:APT|APARTMENT|UNIT|SUITE|STE|FLAT) (?:# ?)?|# ?"
_UNIT = rf" ?(?:{_UNIT_DESIGNATOR})([A-Z-]*\d[A-Z\d-]*|[A-Z])$"
_LANDMARK = r"^(?:CORNER OF|NEAR|BEHIND|IN FRONT OF|ACROSS FROM) "
_HOUSE_NUMBER = r"^(\d+(?:-\d+| 1/2)?\p{L}?)(?: |$)"


def count_rows_by_place(requests: DataFrame, parcels: DataFrame) -> DataFrame:
    """Count ``request_rows`` and ``parcel_rows`` for each (city, address) in either table."""
    sources = {
        "request": placed_requests(requests),
        "parcel": get_parcels_with_place(parcels),
    }
    return (
        union_with_label(
            {source: df.select(PLACE) for source, df in sources.items()}, "source"
        )
        .groupBy(*PLACE)
        .agg(
            *[
                F.count_if(F.col("source") == name).alias(f"{name}_rows")
                for name in sources
            ]
        )
    )


def parse_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """Parse a free-text address and add its components as columns. Missing components are null.

    The components are ``house_number``, ``street``, ``suffix``, ``unit`` and ``remark`` (any text
    after the first line break). ``standard_address`` concatenates the first three.
    """
    lines, remainder = F.col("_lines"), F.col("_rest")
    has_multiple_words = remainder.contains(" ")
    direction = lookup_value(
        _build_abbreviation_map(DIRECTIONS), F.substring_index(remainder, " ", 1)
    )
    suffix = lookup_value(
        _build_abbreviation_map(STREET_SUFFIXES), F.substring_index(remainder, " ", -1)
    )
    without_punctuation = normalize_whitespace(
        F.translate(F.upper(lines[0]), ",;.", "  ")
    )

    def extract_component(name: str, pattern: str) -> dict[str, Column]:
        extracted = F.regexp_extract(remainder, pattern, 1)
        return {
            name: _null_if_empty(extracted),
            "_rest": F.regexp_replace(remainder, pattern, ""),
        }

    before_suffix = F.when(
        F.col("suffix").isNotNull(), F.regexp_replace(remainder, r" \S+$", "")
    )
    after_first_word = F.substr(remainder, F.instr(remainder, " "))
    abbreviated_street = F.when(
        has_multiple_words, F.concat(direction, after_first_word)
    )
    standard_address = F.concat_ws(" ", "house_number", "street", "suffix")
    return (
        df.withColumn(
            "_lines", F.split(F.btrim(column, F.lit(" \r\n")), _LINE_BREAK, 2)
        )
        .withColumn("_rest", F.regexp_replace(without_punctuation, _LANDMARK, ""))
        .withColumns(extract_component("unit", _UNIT))
        .withColumns(extract_component("house_number", _HOUSE_NUMBER))
        .withColumn("suffix", F.when(has_multiple_words, suffix))
        .withColumn("_rest", F.coalesce(before_suffix, remainder))
        .withColumn("street", F.coalesce(abbreviated_street, _null_if_empty(remainder)))
        .select(
            *df.columns,
            "house_number",
            "street",
            "suffix",
            "unit",
            F.get(lines, 1).alias("remark"),
            F.when(F.col("street").isNotNull(), standard_address).alias(
                "standard_address"
            ),
        )
    )


def standardize_places(
    requests: DataFrame, parcels: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Parse each distinct (city, address) in either table and match it to a ``parcel_address``.

    ``link`` is the first match type that applies:

    - ``exact``: a parcel has an identical address;
    - ``standardized``: a parcel has the same standardized address;
    - ``corrected``: no parcel in the city is on that street, and exactly one parcel address with
      the same house number is within ``max_edits``;
    - ``none``.
    """
    city_col = "standard_city"
    address_col = "standard_address"
    parsed = parse_addresses(count_rows_by_place(requests, parcels))
    places = materialize(parsed.withColumn(city_col, normalize_whitespace("city")))
    has_parcel = F.col("parcel_rows") > 0
    road = F.concat_ws(" ", "street", "suffix").alias("road")
    distinct_addresses = materialize(
        places.where(F.col(address_col).isNotNull())
        .groupBy(city_col, address_col, "house_number", road)
        .agg(F.bool_or(has_parcel).alias("on_roll"))
    )

    parcel_addresses = distinct_addresses.where("on_roll")
    known_roads = parcel_addresses.select(city_col, "road").distinct()
    unknown_road_addresses = distinct_addresses.where("NOT on_roll").join(
        known_roads, [city_col, "road"], "left_anti"
    )
    corrections = (
        edit_distance_join(
            unknown_road_addresses,
            parcel_addresses,
            [city_col, "house_number"],
            address_col,
            max_edits,
        )
        .groupBy(city_col, address_col)
        .agg(F.when(F.min("match") == F.max("match"), F.min("match")))
    )
    direct_matches = parcel_addresses.select(
        city_col, address_col, F.col(address_col).alias("parcel_address")
    )
    match_type = (
        F.when(has_parcel, "exact")
        .when(F.col("parcel_address") == F.col(address_col), "standardized")
        .when(F.col("parcel_address").isNotNull(), "corrected")
        .otherwise("none")
    )
    return places.join(
        direct_matches.union(corrections), [city_col, address_col], "left"
    ).select(*places.columns, "parcel_address", match_type.alias("link"))


def suggest_matches(
    requests: DataFrame, parcels: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the closest parcel address, if any, for each unmatched request address.

    Candidates are blocked on city and first word (usually the house number), so a typo never
    matches a neighbouring house. They are ranked by edit distance, with ties broken by address.
    """
    places = materialize(
        count_rows_by_place(requests, parcels).withColumn(
            "word", F.substring_index("address", " ", 1)
        )
    )
    unmatched = places.where(F.col("parcel_rows") == 0)
    parcel_addresses = places.where(F.col("parcel_rows") > 0)
    best_matches = (
        edit_distance_join(
            unmatched, parcel_addresses, ["city", "word"], "address", max_edits
        )
        .groupBy(*PLACE)
        .agg(F.min(F.struct("edits", "match")).alias("best"))
    )
    return unmatched.join(best_matches, PLACE, "left").select(
        *PLACE,
        F.col("best.match").alias("matched_address"),
        "best.edits",
        "request_rows",
    )


def _build_abbreviation_map(spellings: Mapping[str, tuple[str, ...]]) -> dict[str, str]:
    return {
        word: abbr for abbr, variants in spellings.items() for word in (abbr, *variants)
    }


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
