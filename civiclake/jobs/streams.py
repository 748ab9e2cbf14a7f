"""Streaming jobs that process all available data in the ``data_dir`` tables and then stop.

Rerunning a job with the same ``output_dir`` processes only data that arrived since the last run.
To run a job continuously, see :meth:`civiclake.streaming.runner.StreamJob.start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.stacking import union_by_name
from civiclake.plans.gold import CITY_SUMMARY, GROUPING_COLUMNS
from civiclake.plans.incremental import CurrentRecords
from civiclake.quality.fetches import count_daily_verdicts
from civiclake.sources.inputs import read_parcels
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming import layers, reports
from civiclake.streaming.replay import TableStream, catch_up


def stream_screen_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route responses to archive or quarantine; count stored rows per feed, day and verdict."""
    warehouse = Warehouse(spark, output_dir)
    responses = TableStream(warehouse, data_dir, "api_responses", "responses")
    catch_up(layers.route_responses(responses.rows, warehouse), responses)
    routes = (layers.ARCHIVE, layers.QUARANTINE)
    return count_daily_verdicts(
        union_by_name(layers.read_route(warehouse, route) for route in routes)
    )


def stream_silver_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each request snapshot's typed rows to silver once; return the table's main columns."""
    warehouse = Warehouse(spark, output_dir)
    documents = TableStream(warehouse, data_dir, "raw_requests", "request_documents")
    catch_up(layers.append_silver(documents.rows, warehouse, "requests"), documents)
    return warehouse.read("silver_requests").select(
        "source_file_name",
        "feature_index",
        "request_id",
        "request_type",
        "status",
        "city",
    )


def stream_current_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming parcel rows into the current parcels table and return it."""
    warehouse = Warehouse(spark, output_dir)
    parcels = TableStream(warehouse, data_dir, "parcel_records", "parcels")
    catch_up(layers.upsert_current(parcels.rows, warehouse, "parcels"), parcels)
    return CurrentRecords(warehouse, "parcels").read()


def stream_city_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the city summary from the request and parcel streams and return it."""
    warehouse = Warehouse(spark, output_dir)
    requests = TableStream(
        warehouse,
        data_dir,
        "request_records",
        "request_tallies",
        GROUPING_COLUMNS["requests"],
    )
    parcels = TableStream(
        warehouse,
        data_dir,
        "parcel_records",
        "parcel_tallies",
        GROUPING_COLUMNS["parcels"],
    )
    catch_up(
        reports.summarize_cities(requests.rows, parcels.rows, warehouse),
        requests,
        parcels,
    )
    return warehouse.read(CITY_SUMMARY)


def stream_daily_request_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return distinct request and violation counts per city and date opened."""
    warehouse = Warehouse(spark, output_dir)
    columns = ("request_id", "request_type", "city", "date_time_opened")
    requests = TableStream(warehouse, data_dir, "request_records", "openings", columns)
    catch_up(reports.count_daily_requests(requests.rows, warehouse), requests)
    return reports.daily_counts_table(warehouse).read()


def stream_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track and return each request's current status, status changes and reopenings."""
    warehouse = Warehouse(spark, output_dir)
    columns = ("request_id", "status", "source_file_name")
    requests = TableStream(warehouse, data_dir, "request_records", "statuses", columns)
    catch_up(reports.track_statuses(requests.rows, warehouse), requests)
    return reports.request_lifecycles_table(warehouse).read().drop("revision")


def stream_violation_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue one notice per newly seen violation to the parcel's owner; return all notices."""
    warehouse = Warehouse(spark, output_dir)
    columns = ("request_id", "request_type", "city", "address")
    requests = TableStream(
        warehouse, data_dir, "request_records", "request_places", columns
    )
    parcels = read_parcels(spark, data_dir)
    catch_up(reports.issue_notices(requests.rows, parcels, warehouse), requests)
    return warehouse.read(reports.NOTICES_TABLE)
