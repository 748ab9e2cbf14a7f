"""Appraised value analytics. All medians and quartiles are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining, is_finite
from civiclake.functions.snapshots import snapshot_time
from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.operators.groups import join_group_values
from civiclake.operators.joins import lookup_join
from civiclake.operators.quantiles import exact_quantiles
from civiclake.plans.current import current_parcels, latest_rows
from civiclake.sources.scratch import materialize

CITY = "property_city"
VALUE = "total_appraised_value"

# Lower prices are nominal amounts for gifts and transfers, not market sales.
MIN_MARKET_PRICE = 1000


def has_valid_appraisal() -> Column:
    """True if the total appraised value is finite and positive."""
    return is_finite(VALUE) & (F.col(VALUE) > 0)


def is_market_sale() -> Column:
    """True if the last sale price is finite and at least ``MIN_MARKET_PRICE``."""
    return is_finite("sale_price") & (F.col("sale_price") >= MIN_MARKET_PRICE)


def compute_sale_ratios(parcels: DataFrame) -> DataFrame:
    """Compute the median and weighted appraisal-to-sale ratios and their dispersion per city.

    ``dispersion`` is the mean absolute deviation from the median ratio, as a percentage of it.
    """
    latest_parcels = current_parcels(parcels, CITY, VALUE, "sale_price")
    sales = materialize(
        _filter_and_normalize_city(
            latest_parcels.where(has_valid_appraisal() & is_market_sale())
        )
        .withColumn("ratio", F.col(VALUE) / F.col("sale_price"))
        .drop("parcel_id")
    )
    medians = exact_quantiles(sales, [CITY], "ratio", {"median": 0.5})
    mean_abs_deviation = F.avg(F.abs(F.col("ratio") - F.col("median")))
    return (
        join_group_values(sales, medians, [CITY])
        .groupBy(CITY)
        .agg(
            F.count("*").alias("sold_parcels"),
            F.max("median").alias("median_ratio"),
            (F.sum(VALUE) / F.sum("sale_price")).alias("weighted_ratio"),
            F.try_divide(100 * mean_abs_deviation, F.max("median")).alias("dispersion"),
        )
    )


def find_appraisal_outliers(
    parcels: DataFrame, min_peers: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find parcels appraised more than ``iqr_multiplier`` IQRs outside their peer group's quartiles.

    Peer groups are keyed by city and land use. Groups smaller than ``min_peers`` are skipped.
    """
    peer_keys = [CITY, "land_use_description"]
    latest_parcels = current_parcels(parcels, *peer_keys, VALUE)
    appraised = materialize(
        _filter_and_normalize_city(
            latest_parcels.where(
                is_finite(VALUE) & is_not_blank("land_use_description")
            )
        )
    )
    quartiles = exact_quantiles(
        appraised,
        peer_keys,
        VALUE,
        {"lower_quartile": 0.25, "upper_quartile": 0.75},
        F.count("*").alias("peers"),
    )
    lower = F.col("lower_quartile")
    upper = F.col("upper_quartile")
    margin = iqr_multiplier * (upper - lower)
    side = F.when(F.col(VALUE) < lower - margin, "low").when(
        F.col(VALUE) > upper + margin, "high"
    )
    return (
        lookup_join(
            appraised,
            quartiles.where(F.col("peers") >= min_peers),
            peer_keys,
            ["parcel_id"],
        )
        .select("parcel_id", *peer_keys, VALUE, lower, upper, side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def compute_yearly_growth(parcels: DataFrame) -> DataFrame:
    """Compute median and total year-over-year appraisal growth per city and year.

    Only parcels that were also appraised in the previous year are included.
    """
    appraised = (
        parcels.where(has_valid_appraisal())
        .withColumn("snapshot_year", prevent_inlining(F.year(snapshot_time())))
        .where(F.col("snapshot_year").isNotNull())
    )
    year_window = Window.partitionBy("parcel_id").orderBy("snapshot_year")
    latest_per_year = latest_rows(
        appraised, "parcel_id", [CITY, VALUE], per=["snapshot_year"]
    )
    with_prior_year = latest_per_year.withColumn(
        "earlier", F.max(VALUE).over(year_window.rangeBetween(-1, -1))
    )
    growth_factors = materialize(
        _filter_and_normalize_city(with_prior_year.where(F.col("earlier").isNotNull()))
        .withColumn("factor", F.col(VALUE) / F.col("earlier"))
        .drop("parcel_id")
    )
    return exact_quantiles(
        growth_factors,
        [CITY, "snapshot_year"],
        "factor",
        {"median_factor": 0.5},
        F.count("*").alias("parcels"),
        (F.sum(VALUE) / F.sum("earlier")).alias("total_factor"),
    ).select(CITY, "snapshot_year", "parcels", "median_factor", "total_factor")


def _filter_and_normalize_city(parcels: DataFrame) -> DataFrame:
    return parcels.where(is_not_blank(CITY)).withColumn(CITY, upper_trimmed(CITY))
