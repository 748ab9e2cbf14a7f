"""Request status transitions between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.operators.sequences import with_next_row
from civiclake.plans.current import find_history_blocks

CLOSED_STATUS = "CLOSED"


def get_status_per_snapshot(requests: DataFrame) -> DataFrame:
    """Return each request's normalised status per file, taking the maximum if duplicates conflict."""
    return (
        requests.where(is_not_blank("request_id", "status"))
        .groupBy("request_id", "source_file_name")
        .agg(F.max(upper_trimmed("status")).alias("status"))
    )


def transitions(requests: DataFrame) -> DataFrame:
    """Count snapshot-to-snapshot transitions and distinct requests for each pair of statuses."""
    return (
        _get_status_transitions(requests)
        .where(F.col("next").isNotNull())
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("request_id").alias("requests"),
        )
    )


def summarize_status_history(requests: DataFrame) -> DataFrame:
    """Return each request's first and current status and its snapshot, change and reopening counts."""
    is_status_change = F.col("status") != F.col("next.status")
    return (
        _get_status_transitions(requests)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by("status", "source_file_name").alias("first_status"),
            F.max_by("status", "source_file_name").alias("current_status"),
            F.count_if(is_status_change).alias("status_changes"),
            F.count_if(is_status_change & (F.col("status") == CLOSED_STATUS)).alias(
                "reopenings"
            ),
        )
    )


def _get_status_transitions(requests: DataFrame) -> DataFrame:
    return with_next_row(
        get_status_per_snapshot(requests),
        ["request_id"],
        block=find_history_blocks(requests, "request_id"),
        position="source_file_name",
        columns=["status"],
    )
