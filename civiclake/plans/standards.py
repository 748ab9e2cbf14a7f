"""The property-standards feed: code-violation cases, and the complaints that preceded them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.functions.conversions import to_time
from civiclake.functions.places import PLACE, place_columns, placed_requests
from civiclake.functions.requests import is_violation
from civiclake.functions.text import is_not_blank
from civiclake.operators.asof import asof_join, find_asof_blocks
from civiclake.operators.ranking import max_row_per_group
from civiclake.operators.sequences import find_blocks, running_aggregate
from civiclake.operators.stacking import union_by_name
from civiclake.plans.feeds import REQUEST_FIELDS, Field
from civiclake.plans.ingest import select_payloads
from civiclake.plans.raw import write_raw
from civiclake.plans.silver import conform
from civiclake.session import run_actions_concurrently
from civiclake.sources.archive import now_in_utc
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

REGISTER_TABLE = "standards_cases"

CASE_FIELDS = (
    Field("case_number", ("Case_Number",)),
    Field("problem", ("Problem",)),
    Field("city", ("City",)),
    Field("address", ("Address",)),
    Field("received_at", ("Date_Received",), to_time),
)

_OPENED = "date_time_opened"
_LAST = "last_complaint_at"


def write_case_register(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``raw_standards`` and the case register from responses; return the register."""
    payloads, _ = select_payloads(responses, warehouse)

    def get_raw_documents(feed: str) -> DataFrame:
        documents = payloads.where(F.col("dataset") == feed).drop("dataset")
        return documents.withColumn("loaded_at", now_in_utc())

    def load_cases() -> DataFrame:
        (table,) = write_raw({"standards": get_raw_documents("standards")}, warehouse)
        return materialize(latest_cases(warehouse.read(table)))

    cases, complaints = run_actions_concurrently(
        warehouse.spark,
        load_cases,
        lambda: materialize(
            cumulative_complaints(
                conform(get_raw_documents("requests"), REQUEST_FIELDS)
            )
        ),
    )
    blocks = find_asof_blocks(
        union_by_name([cases, complaints]), PLACE, F.coalesce("received_at", _LAST)
    )
    register = asof_join(
        cases,
        complaints,
        PLACE,
        event_time="received_at",
        version_time=_LAST,
        block=blocks,
    )
    prior_complaints = null_to_zero("prior_complaints").alias("prior_complaints")
    return warehouse.publish(
        REGISTER_TABLE, register.select(*cases.columns, prior_complaints, _LAST)
    )


def latest_cases(raw: DataFrame) -> DataFrame:
    """Return the latest record for each non-blank case number, with its location normalized."""
    order_columns = ["source_file_name", "feature_index"]
    cases = conform(raw, CASE_FIELDS, keep=order_columns).where(
        is_not_blank("case_number")
    )
    latest = max_row_per_group(cases, ["case_number"], order_columns)
    return latest.drop(*order_columns).withColumns(place_columns())


def cumulative_complaints(requests: DataFrame) -> DataFrame:
    """Return a running count of distinct property-violation requests by location and open time.

    Snapshots can disagree on when a request was opened, so it counts from its earliest open time.
    """
    complaints = placed_requests(
        requests.where(is_violation() & is_not_blank("request_id"))
    )
    open_events = materialize(
        complaints.select(*PLACE, "request_id", F.col(_OPENED).alias(_LAST))
        .dropna()
        .distinct()
    )
    first_open_events = open_events.groupBy(*PLACE, "request_id").agg(
        F.min(_LAST).alias(_LAST)
    )
    new_complaint_counts = (
        union_by_name([open_events.drop("request_id"), first_open_events])
        .groupBy(*PLACE, _LAST)
        .agg(F.count("request_id").alias("new"))
    )
    running_counts = running_aggregate(
        new_complaint_counts,
        PLACE,
        block=find_blocks(open_events, PLACE, [_LAST]),
        order=[_LAST],
        aggregate=F.sum,
        value="new",
        name="before",
    )
    total = null_to_zero("before") + F.col("new")
    return running_counts.select(*PLACE, _LAST, total.alias("prior_complaints"))
