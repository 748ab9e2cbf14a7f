"""Deduplicate snapshot payloads, keeping a manifest from which every file can be restored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import lookup_join, anti_join
from civiclake.operators.stacking import union_with_label
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

MANIFEST_TABLE = "archive_manifest"
PAYLOAD_TABLE = "archive_payloads"


def compact(raw_feeds: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write the payload and manifest tables and return the manifest. The input is not modified.

    Files in the same feed with identical content are duplicates, and the one whose name sorts
    first is kept. Files are grouped by SHA-256 digest to avoid shuffling the payloads.
    """
    files = union_with_label(raw_feeds, "feed").withColumn(
        "raw_data", F.expr("string(raw_data)")
    )
    digests = materialize(
        files.select(
            "feed",
            "source_file_name",
            F.sha2("raw_data", 256).alias("digest"),
            F.octet_length("raw_data").cast("long").alias("payload_bytes"),
        )
    )
    groups = digests.groupBy("feed", "digest").agg(
        F.min("source_file_name").alias("kept_file_name"), F.count("*").alias("copies")
    )
    kept_file_name = F.coalesce("kept_file_name", "source_file_name")
    duplicate_groups = groups.where(F.col("copies") > 1)
    joined = lookup_join(
        digests, duplicate_groups, ["feed", "digest"], ["source_file_name"], "left"
    )
    manifest = joined.select(
        "feed",
        "source_file_name",
        kept_file_name.alias("kept_file_name"),
        (kept_file_name != F.col("source_file_name")).alias("is_copy"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        "payload_bytes",
    )

    # Write payloads first so that a stored manifest never references a missing payload.
    unique_files = anti_join(
        files, manifest.where("is_copy").select("feed", "source_file_name")
    )
    warehouse.replace(
        PAYLOAD_TABLE,
        unique_files.select(
            "feed", F.col("source_file_name").alias("kept_file_name"), "raw_data"
        ),
    )
    return warehouse.publish(MANIFEST_TABLE, manifest)


def restore(warehouse: Warehouse) -> DataFrame:
    """Return ``feed``, ``source_file_name`` and ``raw_data`` for each compacted archive file."""
    manifest = warehouse.read(MANIFEST_TABLE)
    payloads = warehouse.read(PAYLOAD_TABLE)
    # Force a sort-merge join: payloads compress so well that they look small enough to broadcast.
    files = manifest.join(payloads.hint("merge"), ["feed", "kept_file_name"])
    return files.select("feed", "source_file_name", "raw_data")
