"""Reports on parcels, their appraisals and their owners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.analytics import appraisals, estimates, parcels
from civiclake.linking import owners
from civiclake.sources.inputs import read_parcels
from civiclake.sources.warehouse import Warehouse


def parcel_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each parcel's owner, land use and appraisal."""
    history_df = parcels.build_version_history(read_parcels(spark, data_dir))
    return Warehouse(spark, output_dir).publish("parcel_history", history_df)


def parcel_roll_diff(
    spark: SparkSession, data_dir: str, *, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Return parcels added or changed since an earlier parcel roll, with the changed columns."""
    return parcels.find_changed_parcels(read_parcels(spark, data_dir), since)


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcel ownership transfers with their prices, ignoring spelling-only name changes."""
    return parcels.find_ownership_transfers(read_parcels(spark, data_dir))


def appraisal_sale_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy and uniformity of appraisals against sale prices per city."""
    return appraisals.compute_sale_ratios(read_parcels(spark, data_dir))


def appraisal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appraisals that are outliers within their peer group and skew the averages."""
    return appraisals.find_appraisal_outliers(read_parcels(spark, data_dir))


def appraisal_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year appraisal growth per city, using parcels appraised in both years."""
    return appraisals.compute_yearly_growth(read_parcels(spark, data_dir))


def approx_appraisal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate appraisal percentiles per city."""
    return estimates.appraisal_percentiles(read_parcels(spark, data_dir))


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's parcels and their value, merging spelling variants of owner names."""
    return owners.build_owner_portfolios(read_parcels(spark, data_dir))


def resolve_owner_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each owner name to the entity (person or company) it refers to."""
    return owners.resolve_entities(read_parcels(spark, data_dir))
