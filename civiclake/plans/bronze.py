"""The bronze layer: one untyped record per feature."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.documents import attribute_text, member_count
from civiclake.plans.raw import parsed, write_documents
from civiclake.sources.warehouse import Warehouse

# The attribute that identifies a record in each feed.
RECORD_KEYS = {"requests": "GlobalID", "parcels": "APN", "facilities": "GLOBALID"}


def flatten_features(raw: DataFrame) -> DataFrame:
    """Explode each document's top-level ``features`` array into rows, without a shuffle.

    Replaces ``raw_data`` with a 0-based ``feature_index`` and the variant column ``feature``.
    Documents without the array produce no rows. Supports batch and streaming DataFrames.
    """
    features = F.try_variant_get("raw_data", "$.features", "array<variant>")
    flattened = parsed(raw).select(
        "*", F.posexplode(features).alias("feature_index", "feature")
    )
    return flattened.drop("raw_data")


def write_bronze(raw_feeds: Mapping[str, DataFrame], warehouse: Warehouse) -> list[str]:
    """Overwrite each feed's bronze table and return the table names."""
    record = F.coalesce("feature", F.parse_json(F.lit("null"))).alias("record_data")
    tables = {
        f"bronze_{feed}": flatten_features(raw).select(record)
        for feed, raw in raw_feeds.items()
    }
    write_documents(tables, warehouse)
    return list(tables)


def describe_records(bronze: DataFrame, feed: str) -> DataFrame:
    """Return each bronze record as a JSON string, with its record key and attribute count."""
    return bronze.select(
        F.to_json("record_data").alias("record_data"),
        attribute_text("record_data", RECORD_KEYS[feed]).alias("record_key"),
        member_count("record_data", "$.attributes").alias("attribute_count"),
    )
