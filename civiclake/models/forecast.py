"""Forecast each city's daily request volume.

Most cities have too few requests for a model of their own, so the forecast is made for the whole
region and then allocated top-down::

    recent weekly volume × last year's seasonal change × weekday's share × city's share

Outliers such as storm days are capped first, because they are poor predictors of later weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.analytics.workload import OPENED, city_requests
from civiclake.functions.columns import null_to_zero
from civiclake.functions.times import calendar_day, day_of
from civiclake.sources.scratch import materialize

BASELINE_DAYS = 28

# 52 weeks, so that weekdays line up from one year to the next.
_YEAR_DAYS = 364
# Pad last year's two comparison periods by this many days on each side to stabilize their ratio.
_SEASON_MARGIN_DAYS = 14
# Pseudo-count added to both sides of the seasonal ratio to shrink it towards 1 on sparse data.
_SEASON_PRIOR = 100.0
_MAX_SEASONAL_CHANGE = 1.25


def forecast(requests: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return actual, baseline and predicted requests per city and day, starting at ``start_date``.

    Only requests opened before ``start_date`` are used for training. The baseline is the city's
    unadjusted daily mean over the preceding 28 days.
    """
    start = calendar_day(start_date)
    daily_counts = materialize(
        city_requests(requests, OPENED)
        .groupBy("city", F.datediff(day_of(OPENED), start).alias("day"))
        .agg(F.count("*").alias("requests"))
        .where(F.col("day") < days)
    )
    regional_df = _regional_daily_volume(daily_counts)

    history = daily_counts.where(F.col("day") < 0).join(
        regional_df.select("day", "damping"), "day", "left"
    )
    city_stats = history.groupBy("city").agg(
        (_sum_over_days(F.col("requests"), -BASELINE_DAYS, 0) / BASELINE_DAYS).alias(
            "baseline"
        ),
        _sum_over_days(F.col("requests") * F.col("damping"), -_YEAR_DAYS, 0).alias(
            "city_year"
        ),
    )
    return (
        city_stats.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("weekday", _weekday())
        .join(_daily_share_of_year(regional_df, days), "weekday", "left")
        .join(daily_counts, ["city", "day"], "left")
        .select(
            "city",
            F.date_add(start, F.col("day")).alias("forecast_date"),
            null_to_zero("requests").alias("actual_requests"),
            F.col("baseline").alias("baseline_requests"),
            null_to_zero(F.col("city_year") * F.col("share")).alias(
                "predicted_requests"
            ),
        )
    )


def _regional_daily_volume(daily_counts: DataFrame) -> DataFrame:
    """Return the region's outlier-capped ``volume`` for roughly the past year, one row per day."""
    earliest_day = -(_YEAR_DAYS + BASELINE_DAYS + _SEASON_MARGIN_DAYS)
    totals = (
        daily_counts.where(F.col("day").between(earliest_day, -1))
        .groupBy("day", _weekday().alias("weekday"))
        .agg(F.sum("requests").alias("total"))
    )
    weekday_window = Window.partitionBy("weekday").orderBy("day").rangeBetween(-42, 42)
    rolling_median = F.percentile("total", 0.5).over(weekday_window)
    volume = F.least("total", 1.25 * rolling_median + 3 * F.sqrt(rolling_median))
    return totals.withColumn("volume", volume).withColumn(
        "damping", F.expr("volume / total")
    )


def _daily_share_of_year(regional_df: DataFrame, days: int) -> DataFrame:
    """Return each weekday's expected daily volume as a ``share`` of the past year's total."""
    volume = F.col("volume")
    margin = _SEASON_MARGIN_DAYS

    def prior_year_volume(start: int, end: int) -> Column:
        total = _sum_over_days(
            volume, start - margin - _YEAR_DAYS, end + margin - _YEAR_DAYS
        )
        return total * BASELINE_DAYS / (end - start + 2 * margin)

    weekday_totals = regional_df.groupBy("weekday").agg(
        _sum_over_days(volume, -_YEAR_DAYS, 0).alias("year"),
        _sum_over_days(volume, -BASELINE_DAYS, 0).alias("recent"),
        prior_year_volume(-BASELINE_DAYS, 0).alias("before"),
        prior_year_volume(0, days).alias("after"),
    )
    global_window = Window.partitionBy()
    annual, recent, before, after = (
        F.sum(name).over(global_window)
        for name in ("year", "recent", "before", "after")
    )
    ratio = F.when(
        before > 0, (after + _SEASON_PRIOR) / (before + _SEASON_PRIOR)
    ).otherwise(1.0)
    seasonal_factor = F.least(
        F.greatest(ratio, F.lit(1 / _MAX_SEASONAL_CHANGE)), F.lit(_MAX_SEASONAL_CHANGE)
    )
    weekly_share = F.try_divide(recent * seasonal_factor * 7 / BASELINE_DAYS, annual)
    return weekday_totals.select(
        "weekday", (weekly_share * F.try_divide("year", annual)).alias("share")
    )


def _sum_over_days(value: Column, start_day: int, end_day: int) -> Column:
    return null_to_zero(
        F.sum(F.when(F.col("day").between(start_day, end_day - 1), value))
    )


def _weekday() -> Column:
    return F.pmod("day", F.lit(7))
