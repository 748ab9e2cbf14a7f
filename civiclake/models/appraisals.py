"""Estimate appraised values from a parcel's other attributes."""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.analytics.appraisals import VALUE, has_valid_appraisal, is_market_sale
from civiclake.functions.columns import is_finite, null_to_zero
from civiclake.functions.text import upper_trimmed
from civiclake.operators.stacking import union_by_name
from civiclake.plans.current import current_parcels
from civiclake.quality.audits import report_metrics
from civiclake.session import map_concurrently
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

ESTIMATES_TABLE = "appraisal_estimates"
QUALITY_TABLE = "appraisal_estimate_quality"

_CATEGORICAL_COLUMNS = ("property_city", "property_zip_code", "land_use_description")
# Small enough to solve the regression exactly, in one pass over the parcels.
_NUM_HASHED_FEATURES = 1 << 10
# Prices and values are modelled as log ratios to this amount. It is also the fallback
# estimate when no other parcel has a value and this one has no sale price.
_TYPICAL_VALUE = 250_000.0
_MAX_LOG_RATIO = math.log(1e9)


def cross_fitted_estimates(parcels: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return ``actual_value`` and the out-of-fold ``predicted_value`` for every current parcel.

    Parcels are split into ``num_folds`` folds by a hash of their id, and each fold is predicted by
    a ridge regression trained on the others. A parcel's own appraisal therefore never leaks into
    its estimate, and every error is a held-out error. Estimates are null only if no parcel has a
    value.
    """
    features = _feature_columns()
    current_df = current_parcels(
        parcels, *_CATEGORICAL_COLUMNS, VALUE, "acres", "sale_price"
    )
    features_df = materialize(
        current_df.select(
            "parcel_id",
            F.when(has_valid_appraisal(), F.col(VALUE)).alias("actual_value"),
            F.pmod(F.xxhash64("parcel_id"), F.lit(num_folds)).alias("fold"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    has_label = F.col("actual_value").isNotNull()
    labelled_folds = set(
        features_df.where(has_label).agg(F.collect_set("fold")).first()[0]
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    encoded_df = hasher.transform(features_df).withColumn(
        "label", _log_value_ratio("actual_value")
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out_df = encoded_df.where(F.col("fold") == fold)
        if not labelled_folds - {fold}:
            return held_out_df.withColumn("prediction", F.col("log_price"))
        regression = LinearRegression(regParam=0.02, solver="normal")
        model = regression.fit(encoded_df.where(has_label & (F.col("fold") != fold)))
        return model.transform(held_out_df)

    clipped = F.least(
        F.greatest("prediction", F.lit(-_MAX_LOG_RATIO)), F.lit(_MAX_LOG_RATIO)
    )
    estimate = F.when(F.lit(bool(labelled_folds)), _TYPICAL_VALUE * F.exp(clipped))
    predictions = union_by_name(
        map_concurrently(parcels.sparkSession, predict_fold, range(num_folds))
    )
    return predictions.select(
        "parcel_id", "actual_value", estimate.alias("predicted_value")
    )


def estimate_and_report(parcels: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the estimates and their held-out error metrics, and return the estimates."""
    estimates = warehouse.publish(ESTIMATES_TABLE, cross_fitted_estimates(parcels))
    log_error = F.abs(F.log("predicted_value") - F.log("actual_value"))
    metrics = estimates.agg(
        F.count(log_error).alias("held_out"),
        F.percentile_approx(log_error, 0.5).alias("median_log_error"),
        F.avg(log_error).alias("mean_log_error"),
    )
    report_metrics(warehouse, QUALITY_TABLE, metrics)
    return estimates


def _feature_columns() -> dict[str, Column]:
    """Build the features. Sale price dominates, so sold and unsold parcels get separate weights."""
    is_sold = F.coalesce(is_market_sale(), F.lit(False))
    log_acres = F.when(is_finite("acres") & (F.col("acres") > 0), F.log("acres"))
    categories = {name: upper_trimmed(name) for name in _CATEGORICAL_COLUMNS}
    categories["property_zip_code"] = F.substring_index(
        categories["property_zip_code"], "-", 1
    )
    categories["has_acres"] = log_acres.isNotNull()
    return {
        **{
            name: F.concat_ws(":", is_sold, value) for name, value in categories.items()
        },
        "log_price": null_to_zero(F.when(is_sold, _log_value_ratio("sale_price"))),
        "log_acres_sold": null_to_zero(F.when(is_sold, log_acres)),
        "log_acres_unsold": null_to_zero(F.when(~is_sold, log_acres)),
    }


def _log_value_ratio(amount_col: str) -> Column:
    return F.log(amount_col) - math.log(_TYPICAL_VALUE)
