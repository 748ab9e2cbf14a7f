"""Reports on service requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.analytics import estimates, statuses, workload
from civiclake.linking.identities import build_identity_groups
from civiclake.plans.gold import build_deduplicated_city_summary
from civiclake.sources.inputs import read_parcels, read_raw, read_requests


def city_summary_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city summary from deduplicated requests and parcels, with dropped row counts."""
    return build_deduplicated_city_summary(
        read_requests(spark, data_dir), read_parcels(spark, data_dir)
    )


def approx_distinct_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct requests, parcels and owners per city."""
    requests = read_requests(spark, data_dir)
    parcels = read_parcels(spark, data_dir)
    return estimates.distinct_per_city(requests, parcels)


def request_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly request counts per city and category, month over month and year over year."""
    return workload.compute_monthly_trends(read_requests(spark, data_dir))


def request_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a city's request volume far exceeds recent levels, e.g. after storms."""
    return workload.detect_volume_spikes(read_requests(spark, data_dir))


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request resolution times in hours, per city and category."""
    return workload.compute_time_to_close(read_requests(spark, data_dir))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened requests, closed requests and the open backlog per city and day."""
    return workload.compute_daily_backlog(read_requests(spark, data_dir))


def district_scorecard(
    spark: SparkSession, data_dir: str, *, report_time: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Compare council districts by workload, violations and the age of open requests."""
    return workload.build_district_scorecard(
        read_requests(spark, data_dir), report_time
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request status transitions between snapshots for each pair of statuses."""
    return statuses.transitions(read_requests(spark, data_dir))


def operations_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request totals for every combination of the city, category and status filters."""
    return workload.build_filter_cube(read_requests(spark, data_dir))


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, *, per_city: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of requests, stratified by city, for manual review."""
    return workload.draw_audit_sample(read_requests(spark, data_dir), per_city, seed)


def request_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every GlobalID and OBJECTID to its canonical request ID."""
    return build_identity_groups(read_raw(spark, data_dir, "requests"))
