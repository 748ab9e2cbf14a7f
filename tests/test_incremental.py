"""Tests for incremental tables, covering replays, overlapping loads and crash recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from civiclake.jobs import incremental
from civiclake.plans.gold import SUMMARIES, PARTIAL_AGGREGATORS
from civiclake.plans.incremental import (
    CurrentRecords,
    IncrementalSummary,
    SilverAppender,
    DailySilverTable,
)
from civiclake.plans.loads import Load, split_into_loads
from civiclake.sources.inputs import read_silver
from civiclake.sources.warehouse import Warehouse
from tests.builders import (
    make_document,
    file_name,
    make_dataframe,
    request,
    write_tables,
)
from tests.comparison import assert_rows_equal
from tests.faults import crash


def make_load(spark, load_day: int, *rows: dict) -> Load:
    timestamped_rows = [
        row | {"loaded_at": datetime(2025, 2, load_day)} for row in rows
    ]
    return Load(make_dataframe(spark, "request_records", timestamped_rows))


def test_loads_include_each_row_once_when_load_times_are_equal(spark):
    loads = split_into_loads(
        make_dataframe(spark, "request_records", [request("a")] * 2), 3
    )
    assert [load.rows.count() for load in loads] == [0, 0, 2]
    assert len({load.label for load in loads}) == 3


def test_late_files_and_replays_do_not_overwrite_current_rows(spark, warehouse):
    first_load = make_load(
        spark, 1, request("a", day=5, status="Closed"), request("b"), request(" ")
    )
    late_load = make_load(
        spark, 2, request("a", day=2, city="Alder"), request("c"), request(None)
    )
    current = CurrentRecords(warehouse, "requests")
    for load in (first_load, late_load, first_load, late_load):
        current.merge_load(load)

    expected = [("a", "Closed", None), ("b", "Open", None), ("c", "Open", None)]
    assert_rows_equal(current.read().select("request_id", "status", "city"), expected)
    assert_rows_equal(
        warehouse.read(current.quarantine).select("request_id"), [(" ",), (None,)]
    )


def test_failed_merge_preserves_table_and_retry_adds_no_duplicates(spark, warehouse):
    current = CurrentRecords(warehouse, "requests")
    current.merge_load(make_load(spark, 1, request("a")))
    second_load = make_load(
        spark, 2, request("a", day=2, status="Closed"), request(None)
    )
    with crash("before", current.table.storage):
        current.merge_load(second_load)
    assert_rows_equal(current.read().select("status"), [("Open",)])

    current.merge_load(second_load)
    assert_rows_equal(current.read().select("status"), [("Closed",)])
    assert warehouse.read(current.quarantine).count() == 1


@pytest.mark.parametrize("table", ["housing_by_land_use", "requests_by_city_type"])
def test_overlapping_loads_after_restart_match_full_rebuild(
    spark, warehouse, sample_dir, table
):
    feed = SUMMARIES[table].feed
    records_df = read_silver(spark, sample_dir)[feed]
    IncrementalSummary(warehouse, table).fold_in(split_into_loads(records_df, 2)[0])

    restarted_summary = IncrementalSummary(
        Warehouse(spark, warehouse.folder.path), table
    )
    for load in split_into_loads(records_df, 3):
        restarted_summary.fold_in(load)
    assert_rows_equal(
        restarted_summary.read(),
        SUMMARIES[table].of(PARTIAL_AGGREGATORS[feed](records_df)),
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_silver_load_ingests_each_file_exactly_once_after_crash(spark, warehouse, when):
    files = [
        make_document("parcels", 5, {"APN": "1"}, None),
        make_document("parcels", 6),
    ]
    appender = SilverAppender(warehouse, "parcels")
    with crash(when, appender.table):
        appender.load(make_dataframe(spark, "raw_parcels", files))

    late_file = make_document("parcels", 1, {"APN": "2"})
    appender.load(make_dataframe(spark, "raw_parcels", [*files, late_file]))
    expected_by_day = {5: (1, 2), 6: (1, 0), 1: (2, 1)}
    expected_rows = [
        (file_name("parcels", day), *values) for day, values in expected_by_day.items()
    ]
    assert_rows_equal(appender.loaded_files(), expected_rows)


def test_ledger_compaction_does_not_cause_reingestion(spark, warehouse):
    files_df = make_dataframe(
        spark, "raw_parcels", [make_document("parcels", 1, {"APN": "1"})]
    )
    appender = SilverAppender(warehouse, "parcels")
    appender.load(files_df)
    appender.load(files_df)
    warehouse.consolidate(appender.ledger)
    appender.load(files_df)
    assert_rows_equal(appender.loaded_files(), [(file_name("parcels", 1), 1, 1)])


def test_append_to_fully_rebuilt_silver_table_raises(spark, warehouse):
    warehouse.replace("silver_parcels", make_dataframe(spark, "parcel_records", []))
    with pytest.raises(ValueError, match="another job"):
        SilverAppender(warehouse, "parcels").load(
            make_dataframe(spark, "raw_parcels", [])
        )


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, warehouse):
    def get_file_mtimes() -> set:
        paths = Path(warehouse.folder.path).rglob("*.parquet")
        return {(path, path.stat().st_mtime_ns) for path in paths}

    silver = DailySilverTable(warehouse, "requests")
    on_time_rows = [request("on time", day) for day in (1, 2, 3)]
    silver.rebuild(make_dataframe(spark, "request_records", on_time_rows))
    mtimes_before = get_file_mtimes()

    full_df = make_dataframe(
        spark,
        "request_records",
        on_time_rows + [request("late", day) for day in (1, 2)],
    )
    for _ in range(2):
        silver.rebuild(full_df, date(2025, 1, 2), date(2025, 1, 2))
    expected_counts = {1: 1, 2: 2, 3: 1}
    assert_rows_equal(
        silver.days(),
        [(date(2025, 1, day), count, 1) for day, count in expected_counts.items()],
    )
    assert mtimes_before <= get_file_mtimes()
    assert silver.table.read().columns == [*full_df.columns, "snapshot_date"]


def test_initial_backfill_writes_all_days_and_later_runs_only_requested_days(
    spark, tmp_path
):
    on_time_rows = [request("a", day) for day in (1, 2, 3)]
    for name, rows, expected_counts in [
        ("first", on_time_rows, [1, 1, 1]),
        ("second", on_time_rows * 2, [1, 1, 2]),
    ]:
        data_dir = write_tables(tmp_path / name, request_records=rows)
        days_df = incremental.backfill_snapshot_days(
            spark, data_dir, str(tmp_path / "warehouse"), first_day=date(2025, 1, 3)
        )
        assert [
            day.record_count for day in sorted(days_df.collect())
        ] == expected_counts


def test_identical_rows_are_counted_once_per_batch_id(spark, warehouse):
    summary = IncrementalSummary(warehouse, "requests_by_status")
    for batch_id in ("valid_1", "1", "1"):
        summary.fold_in(replace(make_load(spark, 1, request("a")), batch_id=batch_id))
    assert_rows_equal(summary.read(), [("Open", 2)])


@pytest.mark.parametrize("when", ["before", "after"])
def test_incremental_summary_counts_rows_exactly_once_after_crash(
    spark, warehouse, when
):
    summary = IncrementalSummary(warehouse, "requests_by_status")
    with crash(when, summary.table):
        summary.fold_in(make_load(spark, 1, request("a")))
    summary.fold_in(make_load(spark, 1, request("b")))
    warehouse.expire_superseded()
    summary.fold_in(make_load(spark, 1, request("a"), request("b"), request("b")))
    assert_rows_equal(summary.read(), [("Open", 3)])
