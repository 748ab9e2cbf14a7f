"""Address-level analytics: repeat requests, chronic violations and parcel matching.

Requests can be heavily skewed towards one address, because call centres fill in a default. That
address is treated like any other, and no step shuffles all of its rows into a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining, null_to_zero
from civiclake.functions.places import (
    PARCEL_PLACE,
    PLACE,
    place_columns,
    get_parcels_with_place,
    placed_requests,
)
from civiclake.functions.requests import is_violation
from civiclake.functions.snapshots import snapshot_time
from civiclake.functions.text import is_not_blank, tidied, upper_trimmed
from civiclake.functions.times import epoch_day
from civiclake.operators.asof import asof_join, find_asof_blocks
from civiclake.operators.ranking import max_row_per_group, top_n_per_group
from civiclake.operators.sequences import Blocks, find_blocks, running_aggregate
from civiclake.operators.stacking import union_by_name
from civiclake.plans.current import current_parcels, current_requests

OPENED = "date_time_opened"
LAND_USE = "land_use_description"


def sessionize_requests(
    requests: DataFrame, gap_days: int = 7, min_requests: int = 2
) -> DataFrame:
    """Group requests into sessions by place and type, splitting on gaps longer than ``gap_days``.

    Requests are pre-aggregated into time buckets of ``gap_days`` days. All requests in a bucket
    belong to the same session, so only the buckets need to be sorted.
    """
    session_keys = [*PLACE, "request_type"]
    buckets = (
        placed_requests(current_requests(requests, *session_keys, OPENED))
        .where(is_not_blank("request_type") & F.col(OPENED).isNotNull())
        .withColumn("request_type", upper_trimmed("request_type"))
        .groupBy(*session_keys, F.floor(epoch_day(OPENED) / gap_days).alias("period"))
        .agg(
            F.min(OPENED).alias("first_opened"),
            F.max(OPENED).alias("last_opened"),
            F.count("*").alias("requests"),
        )
    )
    bucket_window = Window.partitionBy(*session_keys).orderBy("period")
    gap = F.col("first_opened") - F.lag("last_opened").over(bucket_window)
    return (
        buckets.withColumn(
            "episode", F.count_if(gap > timedelta(gap_days)).over(bucket_window)
        )
        .groupBy(*session_keys, "episode")
        .agg(
            F.min("first_opened").alias("first_opened"),
            F.max("last_opened").alias("last_opened"),
            F.sum("requests").alias("requests"),
        )
        .where(F.col("requests") >= min_requests)
        .drop("episode")
    )


def chronic_addresses(
    requests: DataFrame, days: int = 90, threshold: int = 3
) -> DataFrame:
    """Find places with at least ``threshold`` violations within ``days`` days, bounds inclusive.

    The sliding-window count is a running sum of deltas: each violation is added when it is opened
    and subtracted ``days`` days later.
    """

    def filter_violations(df: DataFrame) -> DataFrame:
        dated_violations = df.where(is_violation() & F.col(OPENED).isNotNull())
        return placed_requests(dated_violations).withColumnRenamed(OPENED, "time")

    latest_requests = current_requests(requests, *PLACE, "request_type", OPENED)
    opened_counts = filter_violations(latest_requests).groupBy(*PLACE, "time").count()
    time, count = F.col("time"), F.col("count")
    entry_event = F.struct(time, count.alias("change"))
    expiry_event = F.struct(
        (time + timedelta(days)).alias("time"), (-count).alias("change")
    )
    running_counts = running_aggregate(
        opened_counts.select(*PLACE, F.inline(F.array(entry_event, expiry_event))),
        PLACE,
        block=find_blocks(requests, PLACE, ["time"], filter_violations),
        order=["time", F.desc("change")],
        aggregate=F.sum,
        value="change",
        name="before",
    ).withColumn("recent", null_to_zero("before") + F.col("change"))
    return (
        running_counts.where(F.col("change") > 0)
        .groupBy(*PLACE)
        .agg(
            F.sum("change").alias("violations"),
            F.max("recent").alias(f"peak_in_{days}_days"),
            F.min(F.when(F.col("recent") >= threshold, F.col("time"))).alias(
                "first_flagged_at"
            ),
        )
        .where(F.col("first_flagged_at").isNotNull())
    )


def join_parcels_asof(requests: DataFrame, parcels: DataFrame) -> DataFrame:
    """Join each request to the latest parcel record at its place as of its opening time, if any."""
    output_cols = ["parcel_id", "owner_name", LAND_USE, "total_appraised_value"]
    tie_break_cols = parcels.columns[: parcels.columns.index(output_cols[-1]) + 1]
    snapshots = get_parcels_with_place(
        parcels.where(is_not_blank("parcel_id"))
    ).withColumn("parcel_snapshot_at", prevent_inlining(snapshot_time()))
    versions = max_row_per_group(
        snapshots, [*PLACE, "parcel_snapshot_at"], tie_break_cols
    )
    joined = asof_join(
        current_requests(requests, *PLACE, OPENED).withColumns(place_columns()),
        versions.select(*PLACE, "parcel_snapshot_at", *output_cols),
        PLACE,
        event_time=OPENED,
        version_time="parcel_snapshot_at",
        block=_plan_skewed_place_blocks(requests, parcels),
    )
    return joined.select("request_id", *output_cols, "parcel_snapshot_at")


def get_violation_reports(requests: DataFrame) -> DataFrame:
    """Select ``request_id`` and place from violation rows that have both, in batch or streaming."""
    violations = requests.where(is_violation() & is_not_blank("request_id"))
    return placed_requests(violations).select("request_id", *PLACE)


def select_parcel_per_place(latest_parcels: DataFrame, *columns: str) -> DataFrame:
    """Select one parcel per place, with the place's parcel count as ``parcels_at_address``.

    Where parcels share an address, the smallest id is chosen to avoid double-counting violations.
    """
    return (
        get_parcels_with_place(latest_parcels)
        .groupBy(*PLACE)
        .agg(
            F.min(F.struct("parcel_id", *columns)).alias("liable"),
            F.count("*").alias("parcels_at_address"),
        )
        .select(*PLACE, "liable.*", "parcels_at_address")
    )


def compute_violation_rates(requests: DataFrame, parcels: DataFrame) -> DataFrame:
    """Count parcels, parcels with violations, and violations per 1,000 parcels by land use."""
    latest_parcels = current_parcels(parcels, *PARCEL_PLACE, LAND_USE)
    parcel_counts = (
        latest_parcels.where(is_not_blank(LAND_USE))
        .groupBy(LAND_USE)
        .agg(_count("parcels"))
    )
    violation_counts = (
        _count_violations_by_parcel(requests, latest_parcels, LAND_USE)
        .groupBy(LAND_USE)
        .agg(_count("offenders"), F.sum("violations").alias("violations"))
    )
    return parcel_counts.join(violation_counts, LAND_USE, "left").select(
        LAND_USE,
        "parcels",
        null_to_zero("offenders").alias("parcels_with_violations"),
        null_to_zero("violations").alias("violations"),
        (1000 * null_to_zero("violations") / F.col("parcels")).alias(
            "violations_per_1000"
        ),
    )


def rank_owners_by_violations(
    requests: DataFrame, parcels: DataFrame, owners_per_city: int
) -> DataFrame:
    """Return the top owners in each city, ranked by total violations on their parcels."""
    owner_keys = ["city", "owner_name"]
    latest_parcels = current_parcels(parcels, *PARCEL_PLACE, "owner_name")

    def aggregate_by_owner(df: DataFrame, agg_expr: Column) -> DataFrame:
        with_owner = df.where(is_not_blank("owner_name"))
        return with_owner.groupBy("city", tidied("owner_name").alias("owner_name")).agg(
            agg_expr
        )

    violation_counts = aggregate_by_owner(
        _count_violations_by_parcel(requests, latest_parcels, "owner_name"),
        F.sum("violations").alias("violations"),
    )
    return (
        top_n_per_group(
            violation_counts,
            ["city"],
            [F.desc("violations"), "owner_name"],
            owners_per_city,
        )
        .join(
            aggregate_by_owner(
                get_parcels_with_place(latest_parcels), _count("parcels")
            ),
            owner_keys,
        )
        .select("city", "position", "owner_name", "parcels", "violations")
    )


def _plan_skewed_place_blocks(requests: DataFrame, parcels: DataFrame) -> Blocks | None:
    parcel_places = parcels.select(*PARCEL_PLACE, "source_file_name").toDF(
        *PLACE, "source_file_name"
    )
    combined = union_by_name([requests.select(*PLACE, OPENED), parcel_places])
    return find_asof_blocks(
        combined, PLACE, F.coalesce(OPENED, snapshot_time()), placed_requests
    )


def _count_violations_by_parcel(
    requests: DataFrame, latest_parcels: DataFrame, column: str
) -> DataFrame:
    """Count violations per parcel, pre-aggregating both sides by place to avoid join skew."""
    violations_per_place = (
        get_violation_reports(requests)
        .groupBy(*PLACE)
        .agg(F.count_distinct("request_id").alias("violations"))
    )
    return select_parcel_per_place(latest_parcels, column).join(
        violations_per_place, PLACE
    )


def _count(alias: str) -> Column:
    return F.count("*").alias(alias)
