"""Streaming jobs for the pipeline layers: response validation, silver and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.plans.feeds import SILVER_FIELDS
from civiclake.plans.incremental import CurrentRecords
from civiclake.plans.ingest import ACCEPTED, validate_responses
from civiclake.plans.silver import LINEAGE_COLUMNS, conform
from civiclake.sources.inputs import RESPONSE_SCHEMA
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.runner import StreamJob

ROUTED_TABLE = "routed_responses"
ARCHIVE, QUARANTINE = "archive", "quarantine"

_ROUTED_SCHEMA = (
    f"{RESPONSE_SCHEMA}, verdict string, record_count long, route string, feed string"
)


def route_responses(responses: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append accepted responses to a per-feed archive and quarantine the rest.

    Both destinations are partitions of a single write, so each body is parsed once and each batch
    is committed to both atomically.
    """
    route = F.when(F.col("verdict") == ACCEPTED, ARCHIVE).otherwise(QUARANTINE)
    routed_responses = (
        validate_responses(responses)
        .drop("feature_count")
        .withColumns({"route": route, "feed": F.col("dataset")})
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        warehouse.append(
            ROUTED_TABLE, batch, label=label, partition_by=["route", "feed"]
        )

    return StreamJob(warehouse, ROUTED_TABLE, routed_responses, write_batch)


def read_route(warehouse: Warehouse, route: str) -> DataFrame:
    """Read the ``ARCHIVE`` or ``QUARANTINE`` responses, with their validation verdicts."""
    routed_responses = warehouse.read(ROUTED_TABLE, schema=_ROUTED_SCHEMA)
    return routed_responses.where(F.col("route") == route).drop("route", "feed")


def append_silver(raw: DataFrame, warehouse: Warehouse, feed: str) -> StreamJob:
    """Parse incoming documents and append their typed rows to silver, with ``feature_index``."""
    table = f"silver_{feed}"
    silver_rows = conform(
        raw, SILVER_FIELDS[feed], keep=(*LINEAGE_COLUMNS, "feature_index")
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        warehouse.append(table, batch, label=label)

    return StreamJob(warehouse, table, silver_rows, write_batch)


def upsert_current(records: DataFrame, warehouse: Warehouse, feed: str) -> StreamJob:
    """Upsert incoming silver rows into the feed's :class:`CurrentRecords`."""
    current = CurrentRecords(warehouse, feed)
    return StreamJob(warehouse, current.table.storage, records, current.merge)
