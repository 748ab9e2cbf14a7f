"""Tests for catalog registration, data quality check failures and expiry of superseded data."""

from __future__ import annotations

from pathlib import Path

import pytest

from civiclake.jobs import layers
from civiclake.plans.publishing import register_in_catalog
from civiclake.quality.checks import FailedChecksError
from civiclake.sources.warehouse import Warehouse
from tests.builders import request, write_tables
from tests.comparison import assert_rows_equal


def test_new_session_reads_catalog_tables_after_each_publish(
    spark, empty_dir, tmp_path
):
    output_dir = str(tmp_path / "it's a warehouse")
    report_df = layers.publish_warehouse(spark, empty_dir, output_dir, database="town")
    assert [check.passed for check in report_df.collect()] == [True] * 10
    assert len(spark.newSession().catalog.listTables("town")) == 11

    rows = [request(None, request_type=""), request("a", request_type="Noise")]
    data_dir = write_tables(tmp_path / "data", request_records=rows)
    with pytest.raises(
        FailedChecksError, match="^silver_requests.request_id has 1 nulls$"
    ):
        layers.publish_warehouse(spark, data_dir, output_dir, database="town")
    assert_rows_equal(
        spark.newSession().table("town.requests_by_status"), [("Open", 2)]
    )


def test_registration_updates_schema_and_preserves_managed_tables(spark, warehouse):
    for df in (spark.range(2), spark.range(3).toDF("number")):
        warehouse.replace("t", df)
        register_in_catalog(warehouse, ["t"], "village")
    assert spark.table("village.t").columns == ["number"]
    assert warehouse.read("t", warehouse.commits("t")[:1]).count() == 2

    spark.range(5).write.saveAsTable("village.theirs")
    warehouse.replace("theirs", spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        register_in_catalog(warehouse, ["theirs"], "village")
    assert spark.table("village.theirs").count() == 5


def test_expiry_deletes_only_data_written_and_superseded_by_current_run(
    spark, warehouse
):
    def get_commit_labels_with_data() -> set[str]:
        files = Path(warehouse.folder.path).rglob("*.parquet")
        return {file.parent.name.rpartition(".")[2] for file in files}

    Warehouse(spark, warehouse.folder.path).replace(
        "t", spark.range(1), label="foreign"
    )
    warehouse.append("grown", spark.range(1), label="old")
    warehouse.replace("t", spark.range(2), label="replaced")
    warehouse.replace("t", spark.range(3), label="live")
    warehouse.append("grown", spark.range(1), label="new")

    assert warehouse.expire_superseded() > 0 and warehouse.expire_superseded() == 0
    assert get_commit_labels_with_data() == {"foreign", "old", "live", "new"}
    assert warehouse.read("t").count() == 3 and warehouse.has_label("t", "replaced")
    remaining = (
        layers.superseded_data(spark, warehouse.folder.path)
        .where("bytes > 0")
        .collect()
    )
    assert [(row.table_name, row.path.rpartition(".")[2]) for row in remaining] == [
        ("t", "foreign")
    ]
