"""Mappings from each feed's source attributes to typed columns.

Publishers rename fields between exports, so each column lists all of its known source names.
To handle another rename, add the new name here; silver tables and their audits pick it up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from civiclake.functions.conversions import to_number, to_time
from civiclake.functions.text import upper_trimmed


@dataclass(frozen=True)
class Field:
    """A silver column definition. Source ``keys`` are coalesced in order, before any conversion.

    An empty string therefore takes precedence over a later valid value, and an unparseable number
    yields null even if a later key is parseable. ``parse`` converts the string to another type;
    ``clean`` normalises it without changing its type.
    """

    column: str
    keys: tuple[str, ...]
    parse: Callable[[Column], Column] | None = None
    clean: Callable[[Column], Column] | None = None
    default: str | None = None


# The attribute names of the service-request feed, in order of precedence.
REQUEST_FIELDS = (
    Field("request_id", ("GlobalID", "OBJECTID")),
    Field(
        "request_type",
        ("Request_Type", "Additional_Subrequest_Type", "Subrequest_Type"),
    ),
    Field("subrequest_type", ("Subrequest_Type", "Additional_Subrequest_Type")),
    Field("status", ("Status",), default="Closed"),
    Field("city", ("City",), clean=upper_trimmed),
    Field("address", ("Address",)),
    Field("council_district", ("Council_District",)),
    Field("latitude", ("Latitude",), to_number),
    Field("longitude", ("Longitude",), to_number),
    Field("date_time_opened", ("Date_Time_Opened",), to_time),
    Field("date_time_closed", ("Date_Time_Closed",), to_time),
)

# The attribute names of the parcel feed, in order of precedence.
PARCEL_FIELDS = (
    Field("parcel_id", ("APN",)),
    Field("owner_name", ("Owner", "OwnerName", "OwnerName1")),
    Field(
        "property_address", ("PropAddr", "PropertyAddress", "Address", "SitusAddress")
    ),
    Field(
        "property_city",
        ("PropCity", "PropertyCity", "SitusCity", "City"),
        clean=upper_trimmed,
    ),
    Field("property_state", ("PropState", "PropertyState", "State")),
    Field("property_zip_code", ("PropZip", "PropertyZip", "Zip")),
    Field(
        "land_use_description", ("LUDesc", "LandUse", "LandUseDescription", "LUCode")
    ),
    Field(
        "total_appraised_value",
        ("TotlAppr", "TotalAppr", "TotalAppraisal", "TotalAppraisedValue"),
        to_number,
    ),
    Field(
        "land_appraised_value",
        ("LandAppr", "LandAppraisal", "LandAppraisedValue"),
        to_number,
    ),
    Field(
        "improvement_appraised_value",
        ("ImprAppr", "ImprovementAppr", "ImprovementAppraisal"),
        to_number,
    ),
    Field("acres", ("Acres", "DeededAcreage"), to_number),
    Field("sale_price", ("SalePrice", "SaleAmount"), to_number),
)

SILVER_FIELDS = {"requests": REQUEST_FIELDS, "parcels": PARCEL_FIELDS}
