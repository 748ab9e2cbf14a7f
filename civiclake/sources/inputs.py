"""Schemas and readers for the six input tables.

A data folder stores each table as Parquet under ``<table>.parquet``. A warehouse populated by a
refresh can also be used as a data folder: its raw and silver tables have the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.files import Folder
from civiclake.sources.warehouse import Warehouse

FEEDS = ("requests", "parcels", "facilities")

RESPONSE_SCHEMA = "response_id bigint, dataset string, status_code int, body string, fetched_at timestamp_ntz"
RAW_SCHEMA = "source_file_name string, raw_data string, loaded_at timestamp_ntz"
REQUEST_SCHEMA = (
    "request_id string, request_type string, subrequest_type string, status string, "
    "city string, address string, council_district string, latitude double, longitude double, "
    "date_time_opened timestamp_ntz, date_time_closed timestamp_ntz, "
    "source_file_name string, loaded_at timestamp_ntz"
)
PARCEL_SCHEMA = (
    "parcel_id string, owner_name string, property_address string, property_city string, "
    "property_state string, property_zip_code string, land_use_description string, "
    "total_appraised_value double, land_appraised_value double, "
    "improvement_appraised_value double, acres double, sale_price double, "
    "source_file_name string, loaded_at timestamp_ntz"
)
SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    **{f"raw_{feed}": RAW_SCHEMA for feed in FEEDS},
    "request_records": REQUEST_SCHEMA,
    "parcel_records": PARCEL_SCHEMA,
}

_WAREHOUSE_TABLE_NAMES = {
    "request_records": "silver_requests",
    "parcel_records": "silver_parcels",
}

# Spark's default minimum split size is 4 MiB, but 128 KiB of JSON is enough to justify a task.
_MIN_SPLIT_BYTES = 4 << 20
_JSON_BYTES_PER_TASK = 128 << 10


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API responses: one row per fetch of a feed, successful or not."""
    return _read_json_table(spark, data_dir, "api_responses")


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's raw table: one row per archived file, with the full JSON document."""
    return _read_json_table(spark, data_dir, f"raw_{feed}")


def read_raw_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> dict[str, DataFrame]:
    """Return the raw table of each feed, keyed by feed name."""
    return {feed: read_raw(spark, data_dir, feed) for feed in feeds}


def scan_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Like :func:`read_raw_feeds` without repartitioning, for jobs that parse little or no JSON."""
    return {feed: read_table(spark, data_dir, f"raw_{feed}") for feed in FEEDS}


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed request records: one row per service request and snapshot."""
    return read_table(spark, data_dir, "request_records")


def read_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed parcel records: one row per parcel and snapshot."""
    return read_table(spark, data_dir, "parcel_records")


def read_silver(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = ("requests", "parcels")
) -> dict[str, DataFrame]:
    """Return the silver table of each feed, keyed by feed name."""
    readers = {"requests": read_requests, "parcels": read_parcels}
    return {feed: readers[feed](spark, data_dir) for feed in feeds}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table without repartitioning."""
    table_folder = input_table_folder(spark, data_dir, table)
    if not table_folder.exists():
        warehouse = Warehouse(spark, data_dir)
        name = _WAREHOUSE_TABLE_NAMES.get(table, table)
        if warehouse.has_table(name):
            return warehouse.read(name)
    return spark.read.schema(SCHEMAS[table]).parquet(table_folder.path)


def input_table_folder(spark: SparkSession, data_dir: str, table: str) -> Folder:
    """Return the location of an input table under ``data_dir``."""
    return Folder(spark, data_dir) / f"{table}.parquet"


def _read_json_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning it if it has too few input splits.

    JSON compresses so well that a single split can take seconds to parse. A table with enough
    splits for half the cores is never shuffled.
    """
    df = read_table(spark, data_dir, table)
    table_folder = input_table_folder(spark, data_dir, table)
    size = table_folder.size() if table_folder.exists() else 0
    num_tasks = min(spark.sparkContext.defaultParallelism, size // _JSON_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * (size // _MIN_SPLIT_BYTES + 1)
        else df
    )
