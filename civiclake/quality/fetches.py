"""Monitoring for failed and late fetches, which do not stop the pipeline and could go unnoticed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.functions.snapshots import snapshot_time
from civiclake.functions.times import day_of
from civiclake.operators.sequences import collapse_runs, find_blocks
from civiclake.operators.stacking import union_with_label
from civiclake.plans.ingest import ACCEPTED, validate_responses
from civiclake.plans.silver import LINEAGE_COLUMNS


def daily_health(responses: DataFrame) -> DataFrame:
    """Count fetches, accepted fetches, features and days since the last success per feed and day.

    Calendar days with no fetches between a feed's first and last fetch are filled with zero counts.
    """
    daily_counts_df = (
        validate_responses(responses)
        .groupBy("dataset", day_of("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("verdict") == ACCEPTED).alias("accepted"),
            null_to_zero(F.sum("feature_count")).alias("features"),
        )
    )
    window = Window.partitionBy("dataset").orderBy("day")
    gap_filled_df = daily_counts_df.withColumns(
        {
            "last_success": F.max(F.when(F.col("accepted") > 0, F.col("day"))).over(
                window
            ),
            "idle_days": null_to_zero(
                F.datediff(F.lead("day").over(window), "day") - 1
            ),
        }
    ).withColumn("days_later", F.explode(F.sequence(F.lit(0), "idle_days")))

    fetch_date = F.date_add("day", F.col("days_later"))
    return gap_filled_df.select(
        "dataset",
        fetch_date.alias("fetch_date"),
        *[
            F.when(F.col("days_later") == 0, F.col(metric)).otherwise(0).alias(metric)
            for metric in ("fetches", "accepted", "features")
        ],
        F.datediff(fetch_date, "last_success").alias("stale_days"),
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Return each run of consecutive failed fetches per feed, with its recovery time, if any."""
    order_columns = ["fetched_at", "response_id"]
    runs_df = collapse_runs(
        validate_responses(responses),
        ["dataset"],
        block=find_blocks(responses, ["dataset"], order_columns),
        position=F.struct(*order_columns),
        value=F.col("verdict") != ACCEPTED,
    )
    return runs_df.where("value").select(
        F.col("start.response_id").alias("first_response_id"),
        "dataset",
        F.col("start.fetched_at").alias("started_at"),
        F.col("length").alias("failures"),
        F.col("next_start.fetched_at").alias("recovered_at"),
    )


def count_daily_verdicts(validated_df: DataFrame) -> DataFrame:
    """Count validated responses per feed, day and verdict."""
    return validated_df.groupBy(
        "dataset", day_of("fetched_at").alias("fetch_date"), "verdict"
    ).agg(
        F.count("*").alias("responses"), F.max("response_id").alias("last_response_id")
    )


def find_late_arrivals(silver: Mapping[str, DataFrame], grace_days: int) -> DataFrame:
    """Summarize files loaded more than ``grace_days`` after their snapshot, per feed and load date.

    Their snapshot date range is the range to backfill after that load.
    """
    return (
        union_with_label(
            {feed: df.select(*LINEAGE_COLUMNS) for feed, df in silver.items()}, "feed"
        )
        .groupBy("feed", "source_file_name")
        .agg(
            day_of(F.min("loaded_at")).alias("load_date"), F.count("*").alias("records")
        )
        .withColumn("snapshot_date", day_of(snapshot_time()))
        .where(F.datediff("load_date", "snapshot_date") > grace_days)
        .groupBy("feed", "load_date")
        .agg(
            F.count("*").alias("late_files"),
            F.sum("records").alias("late_records"),
            F.min("snapshot_date").alias("first_snapshot_date"),
            F.max("snapshot_date").alias("last_snapshot_date"),
        )
    )
