"""Address-level and geospatial reports, and request-to-parcel matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.analytics import estimates, maps, places
from civiclake.linking import addresses
from civiclake.sources.inputs import read_parcels, read_raw, read_requests
from civiclake.sources.warehouse import Warehouse


def repeat_report_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated reports of the same issue at the same address into episodes."""
    return places.sessionize_requests(read_requests(spark, data_dir))


def chronic_violation_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with three or more property violations within ninety days."""
    return places.chronic_addresses(read_requests(spark, data_dir))


def frequent_addresses(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent addresses in the request feed, such as call-centre defaults."""
    return estimates.dominant_places(read_requests(spark, data_dir), min_share)


def approx_rolling_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly address sketches per city; estimate monthly and trailing-year cardinality."""
    sketches = estimates.monthly_address_sketches(read_requests(spark, data_dir))
    stored_sketches = Warehouse(spark, output_dir).publish(
        "monthly_address_sketches", sketches
    )
    trailing_year = estimates.rolling_addresses(stored_sketches, months=12)
    return trailing_year.withColumnRenamed("span_addresses", "year_addresses")


def requests_to_parcels_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its parcel, owner and appraisal as of the time it was opened."""
    return places.join_parcels_asof(
        read_requests(spark, data_dir), read_parcels(spark, data_dir)
    )


def violation_rate_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute property violation rates by parcel land use."""
    return places.compute_violation_rates(
        read_requests(spark, data_dir), read_parcels(spark, data_dir)
    )


def top_violation_owners(
    spark: SparkSession, data_dir: str, *, per_city: int = 10
) -> DataFrame:
    """In each city, the owners whose parcels draw the most property violations."""
    requests = read_requests(spark, data_dir)
    parcels = read_parcels(spark, data_dir)
    return places.rank_owners_by_violations(requests, parcels, per_city)


def fuzzy_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest parcel address for each request address with no exact match."""
    return addresses.suggest_matches(
        read_requests(spark, data_dir), read_parcels(spark, data_dir)
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address into number, street, suffix and unit, and report its parcel match type."""
    return addresses.standardize_places(
        read_requests(spark, data_dir), read_parcels(spark, data_dir)
    )


def request_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and violations per map grid cell at three zoom levels."""
    return maps.build_heatmap(read_requests(spark, data_dir))


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells with a high density of property violations."""
    return maps.find_hotspots(read_requests(spark, data_dir))


def nearby_duplicate_reports(
    spark: SparkSession, data_dir: str, *, metres: float = 50.0, hours: float = 72.0
) -> DataFrame:
    """Pair each likely duplicate request with an earlier nearby request of the same category."""
    return maps.find_duplicate_reports(read_requests(spark, data_dir), metres, hours)


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest public-safety facility for every request feature with a geometry."""
    requests = read_raw(spark, data_dir, "requests")
    return maps.find_nearest_facilities(
        requests, read_raw(spark, data_dir, "facilities")
    )
