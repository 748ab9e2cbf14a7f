"""Data quality checks, audits and profiling jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from civiclake.linking.cities import find_misspelt_cities
from civiclake.operators.stacking import union_with_label
from civiclake.plans.feeds import PARCEL_FIELDS, REQUEST_FIELDS
from civiclake.quality import attributes, audits, checks, fetches, records
from civiclake.sources.inputs import (
    read_parcels,
    read_raw,
    read_raw_feeds,
    read_requests,
    read_responses,
    read_silver,
    scan_raw_feeds,
)
from civiclake.sources.warehouse import Warehouse

MAIN_PARCEL_COLUMNS = (
    "owner_name",
    "property_city",
    "land_use_description",
    "total_appraised_value",
)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows in the raw, bronze and silver layers."""
    return audits.count_layer_rows(read_raw_feeds(spark, data_dir))


def silver_preview(spark: SparkSession, data_dir: str, *, rows: int = 10) -> DataFrame:
    """Return a few arbitrary rows from each silver table as a spot check after a build."""
    requests = read_requests(spark, data_dir)
    parcels = read_parcels(spark, data_dir)
    return audits.preview_silver(requests, parcels, rows)


def bronze_attribute_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one attributes object from each feed to discover its field names."""
    return attributes.sample_attributes(scan_raw_feeds(spark, data_dir))


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate request and parcel IDs, both across and within snapshots."""
    duplicates_by_table = {
        "request_records": checks.find_duplicate_ids(
            read_requests(spark, data_dir), "request_id"
        ),
        "parcel_records": checks.find_duplicate_ids(
            read_parcels(spark, data_dir), "parcel_id"
        ),
    }
    return union_with_label(duplicates_by_table, "table_name")


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    *,
    accepted: Mapping[str, Sequence[str]] = checks.ACCEPTED_REQUEST_VALUES,
) -> DataFrame:
    """Find request values outside their column's accepted list. An empty result is a pass."""
    return checks.find_unaccepted_values(read_requests(spark, data_dir), accepted)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold totals with silver by reporting the rows each table counts and drops."""
    return audits.reconcile_gold(read_silver(spark, data_dir))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetches, accepted payloads, features and data staleness per feed and day."""
    return fetches.daily_health(read_responses(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed fetches during which refreshes used stale data."""
    return fetches.find_outages(read_responses(spark, data_dir))


def late_snapshots(
    spark: SparkSession, data_dir: str, *, grace_days: int = 1
) -> DataFrame:
    """Find loads with late-arriving files, and the snapshot dates to backfill after each."""
    return fetches.find_late_arrivals(read_silver(spark, data_dir), grace_days)


def city_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare spellings that split a city's totals in the gold tables, with their corrections."""
    return find_misspelt_cities(
        read_requests(spark, data_dir), read_parcels(spark, data_dir)
    )


def attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attribute names and JSON types in each feed's full archive."""
    return attributes.profile_attributes(read_raw_feeds(spark, data_dir))


def schema_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect declared fields that are added or removed between consecutive snapshots."""
    return attributes.detect_schema_drift(read_raw_feeds(spark, data_dir))


def fallback_key_audit(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = MAIN_PARCEL_COLUMNS
) -> DataFrame:
    """Report each parcel column's source keys and how often invalid values mask valid fallbacks."""
    fields_by_column = {field.column: field for field in PARCEL_FIELDS}
    audited_fields = [fields_by_column[column] for column in columns]
    return attributes.audit_fallbacks(
        read_raw(spark, data_dir, "parcels"), audited_fields
    )


def conversion_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return request coordinates and timestamps that become null on conversion."""
    unparseable = attributes.find_unparseable_values(
        read_raw(spark, data_dir, "requests"), REQUEST_FIELDS
    )
    return Warehouse(spark, output_dir).publish("conversion_quarantine", unparseable)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid requests separately, and return each invalid row's failed rules."""
    warehouse = Warehouse(spark, output_dir)
    quarantine = records.split_by_validity(read_requests(spark, data_dir), warehouse)
    return quarantine.select("request_id", "source_file_name", "reasons")


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew for every column of both silver tables."""
    profiles = {
        "request_records": records.profile_columns(read_requests(spark, data_dir)),
        "parcel_records": records.profile_columns(read_parcels(spark, data_dir)),
    }
    return union_with_label(profiles, "table_name")
