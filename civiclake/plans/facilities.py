"""Typed rows for the public-safety facilities feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.conversions import from_epoch_milliseconds
from civiclake.functions.documents import attribute_text, json_number
from civiclake.functions.text import is_not_blank, trimmed_or_null
from civiclake.plans.bronze import flatten_features


def location_columns() -> list[Column]:
    """Return a flattened feature's ``x`` and ``y``, each null unless it is a JSON number."""
    return [json_number("feature", f"$.geometry.{axis}").alias(axis) for axis in "xy"]


def extract_facility_listings(raw: DataFrame) -> DataFrame:
    """Return one typed row per occurrence of a facility in a snapshot, excluding blank IDs."""

    def trimmed_attribute(name: str) -> Column:
        return trimmed_or_null(attribute_text("feature", name))

    last_edited = json_number("feature", "$.attributes.last_edited_date")
    listings = flatten_features(raw).select(
        "source_file_name",
        "feature_index",
        attribute_text("feature", "GLOBALID").alias("facility_id"),
        trimmed_attribute("FacilityName").alias("facility_name"),
        trimmed_attribute("Address").alias("address"),
        F.upper(trimmed_attribute("City")).alias("city"),
        trimmed_attribute("ZipCode").alias("zip_code"),
        *location_columns(),
        last_edited.alias("last_edited_at"),
    )
    epoch_millis = F.col("last_edited_at")
    return listings.where(is_not_blank("facility_id")).withColumn(
        "last_edited_at",
        F.when(
            epoch_millis == F.rint(epoch_millis), from_epoch_milliseconds(epoch_millis)
        ),
    )


def latest_file_name(raw: DataFrame) -> Column:
    """Return the file name of a feed's latest snapshot as a scalar subquery."""
    return raw.agg(F.max("source_file_name")).scalar()


def build_facility_directory(raw: DataFrame) -> DataFrame:
    """Return each facility's latest record, snapshot count and presence in the latest snapshot."""
    listings = extract_facility_listings(raw)
    non_key_columns = [name for name in listings.columns if name != "facility_id"]
    return (
        listings.groupBy("facility_id")
        .agg(
            F.max(F.struct(*non_key_columns)).alias("last"),
            F.count_distinct("source_file_name").alias("snapshots"),
        )
        .select("facility_id", "last.*", "snapshots")
        .withColumn("still_listed", F.col("source_file_name") == latest_file_name(raw))
        .drop("source_file_name", "feature_index")
    )
