"""Reports updated incrementally from the request and parcel streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.analytics.places import select_parcel_per_place, get_violation_reports
from civiclake.analytics.statuses import (
    summarize_status_history,
    get_status_per_snapshot,
)
from civiclake.functions.columns import null_to_zero
from civiclake.functions.places import PARCEL_PLACE, PLACE
from civiclake.functions.requests import is_violation
from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.functions.times import day_of
from civiclake.operators.joins import lookup_join, semi_join
from civiclake.operators.ranking import max_row_per_group
from civiclake.plans.current import current_parcels
from civiclake.plans.gold import (
    CITY_SUMMARY,
    build_city_summary,
    parcel_tallies,
    request_tallies,
)
from civiclake.sources.keyed_table import KeyedTable
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.runner import StreamJob, deduplicate_stream

NOTICES_TABLE = "violation_notices"
STATUS_HISTORY_TABLE = "request_status_history"


def summarize_cities(
    requests: DataFrame, parcels: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Replace the city summary table after each batch. Streaming state is one row per city."""
    summary = build_city_summary(request_tallies(requests), parcel_tallies(parcels))

    def write_batch(batch: DataFrame, label: str) -> None:
        warehouse.replace(CITY_SUMMARY, batch, label=label)

    return StreamJob(
        warehouse, CITY_SUMMARY, summary, write_batch, "complete", state_partitions=1
    )


def daily_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of distinct request and violation counts per city and opened date."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("city", "opened_date").agg(
            F.sum("requests").alias("requests"), F.sum("violations").alias("violations")
        )

    return KeyedTable(warehouse, "daily_request_counts", sum_counts)


def count_daily_requests(requests: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count each request once per city and opened date, no matter how late it arrives.

    Violations are deduplicated separately because a request can be reclassified as one later.
    """
    violation_flags = F.when(is_violation(), F.lit([0, 1])).otherwise(F.lit([0]))
    events = requests.where(
        is_not_blank("request_id", "city") & F.col("date_time_opened").isNotNull()
    ).select(
        "request_id",
        upper_trimmed("city").alias("city"),
        day_of("date_time_opened").alias("opened_date"),
        F.explode(violation_flags).alias("violations"),
    )
    increments = deduplicate_stream(events, events.columns).select(
        "city", "opened_date", (1 - F.col("violations")).alias("requests"), "violations"
    )
    counts_table = daily_counts_table(warehouse)
    return StreamJob(
        warehouse, counts_table.storage, increments, counts_table.upsert, "update"
    )


def request_lifecycles_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of request lifecycles, each with its source status history ``revision``."""
    return KeyedTable(
        warehouse,
        "request_lives",
        lambda lifecycles: max_row_per_group(lifecycles, ["request_id"], ["revision"]),
    )


def track_statuses(requests: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Recompute and upsert the lifecycle summary of every request in each batch.

    Late data can fall anywhere in a request's history, so the full history must be retained. It is
    stored in a narrow table rather than in per-request state, which could grow without bound.
    Each batch scans that table once and shuffles only the history of the affected requests.
    """
    lifecycles_table = request_lifecycles_table(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        warehouse.append(
            STATUS_HISTORY_TABLE, get_status_per_snapshot(batch), label=label
        )
        commits = warehouse.live_commits(STATUS_HISTORY_TABLE)
        history = warehouse.read(STATUS_HISTORY_TABLE, commits)
        affected_ids = warehouse.read(STATUS_HISTORY_TABLE, commits[-1:]).select(
            "request_id"
        )
        lifecycles = summarize_status_history(
            materialize(semi_join(history, affected_ids))
        )
        lifecycles_table.upsert(
            lifecycles.withColumn("revision", F.lit(commits[-1].number)), label
        )

    return StreamJob(warehouse, lifecycles_table.storage, requests, write_batch)


def issue_notices(
    requests: DataFrame, parcels: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append one notice per violation and place, addressed to the matching parcel's owner.

    ``parcels`` is a static DataFrame. It is deduplicated once into a lookup table with one row per
    place, which is filtered to each batch's join keys before the join.
    """
    latest_parcels = current_parcels(parcels, *PARCEL_PLACE, "owner_name")
    owner_lookup = materialize(select_parcel_per_place(latest_parcels, "owner_name"))
    violations = deduplicate_stream(
        get_violation_reports(requests), ["request_id", *PLACE]
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        matched_owners = semi_join(owner_lookup, batch.select(PLACE))
        notices = lookup_join(
            batch, matched_owners, PLACE, ["request_id"], "left"
        ).select(
            *batch.columns,
            "parcel_id",
            "owner_name",
            null_to_zero("parcels_at_address").alias("parcels_at_address"),
        )
        warehouse.append(NOTICES_TABLE, notices, label=label)

    return StreamJob(warehouse, NOTICES_TABLE, violations, write_batch, "update")
