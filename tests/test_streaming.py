"""Tests that streaming jobs match batch results despite out-of-order input and crashes."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.jobs import streams
from civiclake.jobs.catalog import get_all_jobs, load_reference_sql
from civiclake.sources.archive import Archive
from civiclake.sources.inputs import PARCEL_SCHEMA
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.layers import append_silver, upsert_current
from civiclake.streaming.runner import read_parquet_stream
from tests.builders import (
    make_arrow_table,
    make_document,
    file_name,
    make_dataframe,
    parcel,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.faults import crash

# Streaming job name -> (source tables, last table written by each micro-batch).
STREAMS = {
    "stream_screen_responses": (["api_responses"], "routed_responses"),
    "stream_silver_requests": (["raw_requests"], "silver_requests"),
    "stream_current_parcels": (["parcel_records"], "current_parcels_log"),
    "stream_city_summary": (
        ["request_records", "parcel_records"],
        "city_operations_summary",
    ),
    "stream_daily_request_counts": (["request_records"], "daily_request_counts_log"),
    "stream_status_changes": (["request_records"], "request_lives_log"),
    "stream_violation_notices": (["request_records"], "violation_notices"),
}


def write_input_batch(
    source_dir: str, data_dir: Path, tables: list[str], batch_id: int, num_batches: int
) -> None:
    """Write one slice of each table's randomly ordered rows as a Parquet file in its directory."""
    for table in tables:
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        indices = random.Random(0).sample(range(len(rows)), len(rows))
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(indices[batch_id::num_batches]), table_dir / f"{batch_id}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_unordered_input_and_crashes(
    spark, awkward_dir, tmp_path, name
):
    source_tables, sink_table = STREAMS[name]
    data_dir = tmp_path / "data"
    ignore_sources = shutil.ignore_patterns(
        *[f"{table}.parquet" for table in source_tables]
    )
    shutil.copytree(awkward_dir, data_dir, ignore=ignore_sources)

    def run_job():
        return get_all_jobs()[name](spark, str(data_dir), str(tmp_path / "warehouse"))

    for batch_id in range(3):
        write_input_batch(awkward_dir, data_dir, source_tables, batch_id, 4)
    for crash_point in ("before", "after"):
        with crash(crash_point, sink_table):
            run_job()
    write_input_batch(awkward_dir, data_dir, source_tables, 3, 4)
    assert_matches_sql(run_job(), load_reference_sql(name), awkward_dir)


def test_single_file_is_split_into_batches_and_processed_once(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        streams.stream_silver_requests(spark, awkward_dir, warehouse.folder.path)
        assert len(warehouse.commits("silver_requests")) == 3
    assert len(warehouse.read("silver_requests").columns) == 14


def test_single_file_dir_is_split_into_batches_and_accepts_new_files(
    spark, awkward_dir, tmp_path
):
    data_dir = tmp_path / "data"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_input_batch(awkward_dir, data_dir, ["raw_requests"], 0, 3)
    streams.stream_silver_requests(spark, str(data_dir), warehouse.folder.path)
    assert len(warehouse.commits("silver_requests")) == 3

    for batch_id in (1, 2):
        write_input_batch(awkward_dir, data_dir, ["raw_requests"], batch_id, 3)
    silver_df = streams.stream_silver_requests(
        spark, str(data_dir), warehouse.folder.path
    )
    assert_matches_sql(
        silver_df, load_reference_sql("stream_silver_requests"), awkward_dir
    )


def test_append_silver_streams_directly_from_archive(spark, warehouse, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    job = append_silver(archive.follow("parcels"), warehouse, "parcels")
    for days in ([5], [5, 1]):
        files = [make_document("parcels", day, {"APN": day}) for day in days]
        archive.land(make_dataframe(spark, "raw_parcels", files))
        job.catch_up()
    silver_df = warehouse.read("silver_parcels").select("parcel_id", "source_file_name")
    assert_rows_equal(
        silver_df, [(str(day), file_name("parcels", day)) for day in (1, 5)]
    )


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = upsert_current(
        read_parquet_stream(spark, str(input_dir), PARCEL_SCHEMA), warehouse, "parcels"
    )
    query = job.start("100 milliseconds")
    try:
        pq.write_table(
            make_arrow_table("parcel_records", [parcel("1"), parcel("")]),
            input_dir / ".new",
        )
        (input_dir / ".new").rename(input_dir / "new.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read("current_parcels_log").count() == 1
    assert warehouse.read("parcels_without_id").count() == 1


@pytest.mark.parametrize(
    ("label", "complaint"), [("", "another job"), ("batch_0", "_checkpoints")]
)
def test_stream_rejects_sink_table_of_unknown_origin(
    spark, empty_dir, warehouse, label, complaint
):
    warehouse.replace("silver_requests", spark.range(1), label=label)
    with pytest.raises(ValueError, match=complaint):
        streams.stream_silver_requests(spark, empty_dir, warehouse.folder.path)
