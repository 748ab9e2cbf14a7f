"""Jobs that train a model and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.models import appraisals, forecast, request_types, slow_requests, zones
from civiclake.sources.inputs import read_parcels, read_requests
from civiclake.sources.warehouse import Warehouse

# Request models are trained on requests opened before this date and evaluated on the rest.
DEFAULT_CUTOFF = date(2025, 7, 1)


def estimate_appraisals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each parcel's actual appraisal and an out-of-sample estimate."""
    warehouse = Warehouse(spark, output_dir)
    return appraisals.estimate_and_report(read_parcels(spark, data_dir), warehouse)


def predict_slow_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each recent request stays open for more than a week."""
    warehouse = Warehouse(spark, output_dir)
    return slow_requests.train_and_score(
        read_requests(spark, data_dir), warehouse, cutoff
    )


def classify_request_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the main category of each request outside the training set."""
    warehouse = Warehouse(spark, output_dir)
    return request_types.train_and_score(
        read_requests(spark, data_dir), warehouse, cutoff
    )


def forecast_daily_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Return the daily request forecast per city, with a constant baseline and actual counts."""
    return forecast.forecast(read_requests(spark, data_dir), first_day, days)


def service_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster geolocated requests into zones, and return each with its zone and zone centre."""
    warehouse = Warehouse(spark, output_dir)
    return zones.assign_zones(read_requests(spark, data_dir), warehouse, count, seed)
