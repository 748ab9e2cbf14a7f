"""The raw layer: one row per archived document, with its file name and load time."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from civiclake.functions.documents import (
    array_length,
    member_names,
    require_parsed_document,
    parse_document,
)
from civiclake.session import (
    allow_duplicate_json_keys,
    default_settings,
    map_concurrently,
)
from civiclake.sources.inputs import FEEDS
from civiclake.sources.warehouse import Warehouse

_DOCUMENT_WRITE_OPTIONS = {
    # Documents are always read whole, so variant shredding only slows down reads and writes.
    "spark.sql.variant.inferShreddingSchema": "false",
    # A reader may decompress a whole row group at once, and JSON expands to many times its size.
    "parquet.block.size": str(16 << 20),
}


def parsed(raw: DataFrame) -> DataFrame:
    """Parse ``raw_data`` into a variant, consistently across sessions and document sizes.

    An unparseable document fails the job with its file name, since its features would otherwise
    be silently dropped. So does a document over the 128 MiB variant size limit.
    """
    if isinstance(raw.schema["raw_data"].dataType, VariantType):
        return raw
    allow_duplicate_json_keys(raw.sparkSession)
    document = require_parsed_document(parse_document("raw_data"), "source_file_name")
    return raw.withColumn("raw_data", F.when(F.col("raw_data").isNotNull(), document))


def load_files(
    read_feed: Callable[[str], DataFrame], warehouse: Warehouse, label: str = ""
) -> list[str]:
    """Overwrite the raw tables with the files that ``read_feed`` returns for each feed."""
    documents = map_concurrently(warehouse.spark, read_feed, FEEDS)
    return write_raw(dict(zip(FEEDS, documents)), warehouse, label)


def write_raw(
    raw_feeds: Mapping[str, DataFrame], warehouse: Warehouse, label: str = ""
) -> list[str]:
    """Overwrite each feed's raw table with parsed documents and return the table names."""
    tables = {f"raw_{feed}": parsed(raw) for feed, raw in raw_feeds.items()}
    write_documents(tables, warehouse, label)
    return list(tables)


def write_documents(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, label: str = ""
) -> None:
    """Overwrite tables using write options tuned for variant columns."""
    with default_settings(warehouse.spark, _DOCUMENT_WRITE_OPTIONS):
        warehouse.replace_all(tables, label=label)


def describe_documents(raw: DataFrame) -> DataFrame:
    """Return each document's file name, ``json_kind`` and ``feature_count``.

    The count is null if the document has no ``features`` array.
    """
    json_kind = (
        F.when(member_names("raw_data").isNotNull(), "object")
        .when(array_length("raw_data").isNotNull(), "array")
        .otherwise("scalar")
    )
    return parsed(raw).select(
        "source_file_name",
        json_kind.alias("json_kind"),
        array_length("raw_data", "$.features").cast("long").alias("feature_count"),
    )
