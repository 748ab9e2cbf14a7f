"""Request volume, time-to-close and backlog metrics.

Unless noted, requests are deduplicated to their latest record.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.functions.requests import is_violation
from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.functions.times import (
    day_of,
    hours_between,
    timestamp_ntz_literal,
    month_of,
)
from civiclake.operators.quantiles import exact_quantiles
from civiclake.operators.ranking import top_n_per_group
from civiclake.plans.current import current_requests
from civiclake.sources.scratch import materialize

OPENED = "date_time_opened"
CLOSED = "date_time_closed"
ROLLUP_LABEL = "ALL"

_LEVEL_BITS = {"city": 4, "request_type": 2, "status": 1}
# Every grouping set of the cube is a prefix of one of these sort orders.
_CUBE_ORDERS = (
    ("city", "request_type", "status"),
    ("request_type", "status"),
    ("status", "city"),
)


def city_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the current requests that have a non-blank city, with the city name normalised."""
    latest_requests = current_requests(requests, "city", *columns)
    return latest_requests.where(is_not_blank("city")).withColumn(
        "city", upper_trimmed("city")
    )


def compute_monthly_trends(requests: DataFrame) -> DataFrame:
    """Count requests per city, type and opening month, with the counts 1 and 12 months earlier."""
    counts = (
        city_requests(requests, "request_type", OPENED)
        .where(is_not_blank("request_type") & F.col(OPENED).isNotNull())
        .groupBy("city", "request_type", month_of(OPENED).alias("month"))
        .agg(F.count("*").alias("requests"))
    )
    month_number = F.year("month") * 12 + F.month("month")
    month_window = Window.partitionBy("city", "request_type").orderBy("month_number")

    def get_lagged_count(months: int) -> Column:
        return null_to_zero(
            F.sum("requests").over(month_window.rangeBetween(-months, -months))
        )

    return counts.withColumn("month_number", month_number).select(
        *counts.columns,
        get_lagged_count(1).alias("previous_month_requests"),
        get_lagged_count(12).alias("year_before_requests"),
    )


def detect_volume_spikes(
    requests: DataFrame,
    baseline_days: int = 28,
    factor: float = 3,
    min_requests: int = 5,
) -> DataFrame:
    """Find days on which a city's new requests exceed ``factor`` times its trailing daily mean."""
    most_frequent_first = F.struct((-F.col("count")).alias("rank"), "request_type")
    top_type = F.min(F.when(is_not_blank("request_type"), most_frequent_first))[
        "request_type"
    ]
    daily_counts = (
        city_requests(requests, "request_type", OPENED)
        .where(F.col(OPENED).isNotNull())
        .groupBy("city", day_of(OPENED).alias("opened_date"), "request_type")
        .count()
        .groupBy("city", "opened_date")
        .agg(F.sum("count").alias("requests"), top_type.alias("top_request_type"))
    )
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("opened_date"))
        .rangeBetween(-baseline_days, -1)
    )
    volume = F.col("requests")
    return (
        daily_counts.withColumn(
            "baseline",
            null_to_zero(F.sum(volume).over(baseline_window)) / baseline_days,
        )
        .where((volume >= min_requests) & (volume > factor * F.col("baseline")))
        .select("city", "opened_date", "requests", "baseline", "top_request_type")
    )


def compute_time_to_close(requests: DataFrame) -> DataFrame:
    """Compute mean, exact median and exact 90th percentile hours to close, per city and type."""
    durations = materialize(
        city_requests(requests, "request_type", OPENED, CLOSED)
        .where(is_not_blank("request_type") & (F.col(CLOSED) >= F.col(OPENED)))
        .select("city", "request_type", hours_between(OPENED, CLOSED).alias("hours"))
    )
    return exact_quantiles(
        durations,
        ["city", "request_type"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        F.count("*").alias("closed_requests"),
        F.avg("hours").alias("mean_hours"),
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute opened, closed and end-of-day backlog counts per city for each day with activity.

    Only the timestamps are used, not the status. Requests closed before they opened are excluded.
    """
    opened, closed = F.col(OPENED), F.col(CLOSED)
    daily_counts = (
        city_requests(requests, OPENED, CLOSED)
        .where(opened.isNotNull() & (closed.isNull() | (closed >= opened)))
        .select(
            "city", F.posexplode(F.array(opened, closed)).alias("is_closing", "time")
        )
        .where(F.col("time").isNotNull())
        .groupBy("city", day_of("time").alias("activity_date"))
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    running_window = Window.partitionBy("city").orderBy("activity_date")
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def build_district_scorecard(requests: DataFrame, report_time: datetime) -> DataFrame:
    """Count requests, violations and open requests by age per council district at ``report_time``."""
    report_ts = timestamp_ntz_literal(report_time)
    is_open = F.col(CLOSED).isNull() | (F.col(CLOSED) > report_ts)

    def has_min_age(days: int) -> Column:
        return F.col(OPENED) <= timestamp_ntz_literal(
            report_time - timedelta(days=days)
        )

    districts = (
        current_requests(requests, "request_type", "council_district", OPENED, CLOSED)
        .where((F.col(OPENED) < report_ts) & is_not_blank("council_district"))
        .groupBy(F.trim("council_district").alias("council_district"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_violation()).alias("violations"),
            F.count_if(is_open).alias("open_requests"),
            F.count_if(is_open & ~has_min_age(30)).alias("open_under_30_days"),
            F.count_if(is_open & has_min_age(30) & ~has_min_age(90)).alias(
                "open_30_to_90_days"
            ),
            F.count_if(is_open & has_min_age(90)).alias("open_90_days_plus"),
        )
    )
    # The unpartitioned window sorts only one row per district, regardless of request count.
    rank_window = Window.orderBy(F.desc("open_requests"))
    return districts.withColumn("backlog_rank", F.rank().over(rank_window))


def build_filter_cube(requests: DataFrame) -> DataFrame:
    """Count rows and distinct requests for every combination of city, type and status filters.

    All snapshot rows are included. A rolled-up dimension shows 'ALL', and ``level`` is a bitmask
    of the rolled-up dimensions: 4 for city, 2 for type and 1 for status.

    A plain cube would shuffle eight copies of every row to count distinct requests. Instead, the
    first row per request and group is flagged at each level. The flags are additive, so only the
    finest-grained aggregates are expanded to the other levels.
    """
    normalized = requests.withColumn("city", upper_trimmed("city"))
    combinations = normalized.groupBy(
        F.when(is_not_blank("request_id"), F.col("request_id")).alias("request_id"),
        *[
            F.when(is_not_blank(name), F.col(name)).otherwise("").alias(name)
            for name in _LEVEL_BITS
        ],
    ).count()

    first_row_flags = {}
    for sort_order in _CUBE_ORDERS:
        request_window = Window.partitionBy("request_id").orderBy(*sort_order)
        for grouping_set in (
            sort_order[:depth] for depth in range(len(sort_order) + 1)
        ):
            level = sum(
                bit for name, bit in _LEVEL_BITS.items() if name not in grouping_set
            )
            is_duplicate = F.row_number().over(request_window) > 1
            for name in grouping_set:
                is_duplicate &= F.col(name) == F.lag(name).over(request_window)
            first_row_flags.setdefault(
                f"first_at_{level}", F.col("request_id").isNotNull() & ~is_duplicate
            )

    return (
        combinations.withColumns(first_row_flags)
        .groupBy(*_LEVEL_BITS)
        .agg(
            F.sum("count").alias("rows"),
            F.array(*map(F.count_if, sorted(first_row_flags))).alias("firsts"),
        )
        .select("*", F.posexplode("firsts").alias("level", "requests"))
        .groupBy(
            "level", *[_value_or_rollup_label(name).alias(name) for name in _LEVEL_BITS]
        )
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("requests").alias("distinct_requests"),
        )
    )


def draw_audit_sample(
    requests: DataFrame, samples_per_city: int, seed: int
) -> DataFrame:
    """Draw a reproducible uniform sample of requests, stratified by city, with sampling weights.

    Requests are ordered by a seeded hash of their id, so the sample is independent of row order
    and partitioning.
    """
    population = city_requests(requests, "request_type", "status")
    hash_order = [F.xxhash64(F.lit(seed), "request_id"), "request_id"]
    sample = top_n_per_group(population, ["city"], hash_order, samples_per_city, "draw")
    population_sizes = population.groupBy("city").agg(
        F.count("*").alias("city_requests")
    )
    weight = F.col("city_requests") / F.least("city_requests", F.lit(samples_per_city))
    return (
        sample.join(population_sizes, "city")
        .select("city", "draw", "request_id", "request_type", "status", "city_requests")
        .withColumn("weight", weight)
    )


def _value_or_rollup_label(dimension: str) -> Column:
    is_rolled_up = F.col("level").bitwiseAND(_LEVEL_BITS[dimension]) > 0
    return F.when(is_rolled_up, ROLLUP_LABEL).otherwise(F.col(dimension))
