"""Helpers for the place (city and street address), the only key joining requests to parcels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import is_not_blank, tidied

PLACE = ["city", "address"]
PARCEL_PLACE = ["property_city", "property_address"]


def place_columns(
    city_col: str = "city", address_col: str = "address"
) -> dict[str, Column]:
    """Return the normalised ``city`` and ``address`` join keys, with blanks converted to null."""
    return {
        name: F.when(is_not_blank(source_col), tidied(source_col))
        for name, source_col in zip(PLACE, (city_col, address_col))
    }


def placed_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests with a non-blank ``city`` and ``address``, and normalise both."""
    return requests.where(is_not_blank(*PLACE)).withColumns(place_columns())


def get_parcels_with_place(parcels: DataFrame) -> DataFrame:
    """Filter to parcels with a non-blank place, and add normalised ``city`` and ``address``."""
    return parcels.where(is_not_blank(*PARCEL_PLACE)).withColumns(
        place_columns(*PARCEL_PLACE)
    )
