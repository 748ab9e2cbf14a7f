"""Validate fetched responses and write the accepted payloads to the archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import prevent_inlining
from civiclake.functions.documents import array_length, member_names, parse_single_value
from civiclake.functions.snapshots import snapshot_file_name
from civiclake.operators.joins import anti_join
from civiclake.session import allow_duplicate_json_keys, run_actions_concurrently
from civiclake.sources.archive import Archive
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ACCEPTED = "ok"
REJECTIONS_TABLE = "rejected_responses"

# The only status that carries a payload, and the length of body excerpts in the rejection report.
HTTP_OK = 200
EXCERPT_CHARACTERS = 300


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``verdict``, ``feature_count`` and ``record_count`` to a batch or stream of responses.

    The verdict is the first that applies:

    - ``http_error``: the status is missing or not 200;
    - ``invalid_json``: the body is not exactly one JSON value;
    - ``api_error``: the body has a top-level ``error`` member, even a null one;
    - ``bad_shape``: the body is a scalar, or its ``features`` member is not an array;
    - ``ok``.

    Both counts are null unless the verdict is ``ok``. ``record_count`` is the number of features
    or, in a body without them, of top-level elements or members.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    is_http_ok = F.col("status_code").eqNullSafe(HTTP_OK)
    json_shape = F.struct(
        F.col("_document").isNotNull().alias("is_json"),
        member_names("_document").alias("members"),
        array_length("_document").alias("elements"),
        array_length("_document", "$.features").alias("features"),
    )
    members, element_count, feature_count = (
        F.col(f"_outline.{name}") for name in ("members", "elements", "features")
    )
    is_scalar = members.isNull() & element_count.isNull()
    verdict = (
        F.when(~is_http_ok, "http_error")
        .when(~F.col("_outline.is_json"), "invalid_json")
        .when(F.array_contains(members, "error"), "api_error")
        .when(
            is_scalar
            | (F.array_contains(members, "features") & feature_count.isNull()),
            "bad_shape",
        )
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    record_count = F.coalesce(feature_count, element_count, F.array_size(members))
    return (
        responses.withColumn(
            "_document", F.when(is_http_ok, parse_single_value("body"))
        )
        .withColumn("_outline", prevent_inlining(json_shape))
        .withColumn("verdict", verdict)
        .withColumn("feature_count", F.when(is_accepted, feature_count).cast("long"))
        .withColumn("record_count", F.when(is_accepted, record_count).cast("long"))
        .drop("_document", "_outline")
    )


def ingest(responses: DataFrame, archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Archive the payloads from :func:`select_payloads` and return each response's outcome."""
    payloads, outcomes = select_payloads(responses, warehouse)
    new_file_count = archive.land(payloads)
    logger.info(
        "Archived %d new files; rejections are in %s", new_file_count, REJECTIONS_TABLE
    )
    return outcomes


def select_payloads(
    responses: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write the rejection report; return the payloads to archive and each response's outcome.

    File names have one-second resolution. Accepted responses are deduplicated by file name,
    keeping the latest fetch; duplicates and rejected responses have a null ``file_name``. Bodies
    are parsed once and selected using narrow metadata rows, so they are never shuffled between
    the scan and the write.
    """
    is_rejected = F.col("verdict") != ACCEPTED
    excerpt = F.when(is_rejected, F.substring("body", 1, EXCERPT_CHARACTERS))
    validated = materialize(
        validate_responses(responses).withColumn("body_excerpt", excerpt).drop("body")
    )
    file_name = snapshot_file_name("dataset", "fetched_at")
    latest_per_file = (
        validated.where(~is_rejected)
        .groupBy(file_name.alias("file_name"))
        .agg(F.max("response_id").alias("response_id"))
    )
    outcomes = validated.join(latest_per_file, "response_id", "left").select(
        "response_id", "dataset", "verdict", "record_count", "file_name"
    )
    rejections = validated.where(is_rejected).drop("feature_count", "record_count")
    selected, _ = run_actions_concurrently(
        warehouse.spark,
        lambda: anti_join(
            responses, outcomes.where("file_name IS NULL").select("response_id")
        ),
        lambda: warehouse.replace(REJECTIONS_TABLE, rejections),
    )
    payloads = selected.select("dataset", file_name, "body")
    return payloads.toDF("dataset", "source_file_name", "raw_data"), outcomes
