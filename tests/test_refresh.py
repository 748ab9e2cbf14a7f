"""Tests for ingestion and end-to-end refreshes against a manually verified dataset."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.jobs import gold, layers
from civiclake.plans import compaction, refresh
from civiclake.plans.gold import GOLD_TABLES
from civiclake.plans.ingest import REJECTIONS_TABLE, ingest
from civiclake.plans.refresh import CHECK_REPORT_TABLE, ROW_COUNT_TABLE, Refresh
from civiclake.sources.archive import Archive
from civiclake.sources.inputs import FEEDS
from civiclake.sources.warehouse import Warehouse
from tests import small_town
from tests.builders import make_document, make_dataframe, response, write_tables
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def responses_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("responses"), api_responses=small_town.RESPONSES
    )


@pytest.fixture(scope="module")
def refreshed(spark, responses_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse after running the daily refresh twice on the same responses."""
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    for _ in range(2):
        layers.daily_refresh(spark, responses_dir, output_dir)
    return Warehouse(spark, output_dir)


@pytest.fixture
def documents(spark):
    return {
        "requests": make_dataframe(
            spark, "raw_requests", [make_document("requests", 1, {"City": "Alder"})]
        ),
        "parcels": make_dataframe(
            spark, "raw_parcels", [make_document("parcels", 1, {"City": "Birch"})]
        ),
    }


@pytest.mark.parametrize("table", small_town.EXPECTED)
def test_refreshed_table_matches_expected_rows(refreshed, table):
    actual_df = refreshed.read(table).drop("source_file_name", "loaded_at")
    timestamp_casts = {
        name: actual_df[name].cast("string")
        for name in actual_df.columns
        if "time" in name
    }
    assert_rows_equal(
        actual_df.withColumns(timestamp_casts), small_town.EXPECTED[table]
    )


def test_row_counts_and_failed_checks_are_reported(refreshed):
    assert dict(refreshed.read(ROW_COUNT_TABLE).collect()) == {
        "raw_requests": 3,
        "raw_parcels": 1,
        "raw_facilities": 0,
        "silver_requests": 8,
        "silver_parcels": 5,
    }
    report_df = refreshed.read(CHECK_REPORT_TABLE)
    assert report_df.count() == 10
    assert_rows_equal(
        report_df.where("NOT passed").select("table_name", "column_name", "failures"),
        [
            ("silver_requests", "request_id", 2),
            ("silver_requests", "request_type", 2),
            ("housing_by_city", "average_appraised_value", 1),
        ],
    )


def test_jobs_accept_warehouse_as_input(spark, refreshed):
    summary_df = gold.city_operations_summary(spark, refreshed.folder.path)
    assert_rows_equal(summary_df, small_town.EXPECTED["city_operations_summary"])
    rebuilt_df = layers.build_silver_requests(spark, refreshed.folder.path)
    assert_rows_equal(rebuilt_df, refreshed.read("silver_requests"))


def test_raw_tables_load_from_existing_archive(spark, refreshed, empty_dir):
    archive_dir = (refreshed.folder / "archive").path
    summary_df = layers.load_raw_layer(spark, empty_dir, archive_dir=archive_dir)
    expected = [("requests", 8), ("requests", 1), ("requests", 0), ("parcels", 5)]
    assert_rows_equal(summary_df.select("feed", "feature_count"), expected)


def test_ingest_archives_latest_fetch_per_second_and_reports_rejections(
    spark, warehouse, tmp_path
):
    fetched_at = datetime(2025, 1, 1)
    responses = [
        response(1, "[1]", fetched_at=fetched_at),
        response(2, "[1, 2]", fetched_at=fetched_at.replace(microsecond=5)),
        response(3, "<html>" * 100, fetched_at=fetched_at),
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    result_df = ingest(
        make_dataframe(spark, "api_responses", responses), archive, warehouse
    )

    file_name = "raw_data/requests/requests_20250101_000000.json"
    expected = [
        (1, "ok", 1, None),
        (2, "ok", 2, file_name),
        (3, "invalid_json", None, None),
    ]
    assert_rows_equal(result_df.drop("dataset"), expected)
    archived_files = [
        path for path in (tmp_path / "archive").rglob("*") if path.is_file()
    ]
    assert (
        archived_files == [tmp_path / "archive" / file_name]
        and archived_files[0].read_text() == "[1, 2]"
    )
    rejections_df = warehouse.read(REJECTIONS_TABLE).select(
        "response_id", "verdict", "body_excerpt"
    )
    assert_rows_equal(rejections_df, [(3, "invalid_json", "<html>" * 50)])


def test_restart_skips_completed_stages(spark, warehouse, documents):
    completed_stages = Refresh(warehouse, "monday").from_documents(
        documents, stop_after="silver"
    )
    assert completed_stages == ["raw", "silver"] and not warehouse.has_table(
        "requests_by_type"
    )

    reopened = Warehouse(spark, warehouse.folder.path)
    assert Refresh(reopened, "monday").from_documents(documents) == ["gold", "checks"]
    assert Refresh(reopened, "monday").from_documents(documents) == []
    assert all(len(reopened.commits(table)) == 1 for table in reopened.tables())


def test_partially_failed_stage_is_retried_then_resumed(
    warehouse, documents, monkeypatch
):
    store_gold, attempts = refresh.store_gold, []

    def store_one_table_and_fail(silver, warehouse, label):
        attempts.append(label)
        store_gold(silver, warehouse, GOLD_TABLES[:1], label)
        raise OSError("deliberate")

    run = Refresh(warehouse, "monday", retry_delay_seconds=0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="deliberate"):
        patch.setattr(refresh, "store_gold", store_one_table_and_fail)
        run.from_documents(documents)
    assert len(attempts) == 4 and not warehouse.has_table(CHECK_REPORT_TABLE)

    assert run.from_documents(documents) == ["gold", "checks"]
    assert [len(warehouse.commits(table)) for table in GOLD_TABLES] == [1] * 9
    expected = [("ALDER", 1, 0, 0, 0.0), ("BIRCH", 0, 0, 1, 0.0)]
    assert_rows_equal(warehouse.read("city_operations_summary"), expected)


def read_raw_files(data_dir: str) -> list[tuple[str, str, str]]:
    return [
        (feed, row["source_file_name"], row["raw_data"])
        for feed in FEEDS
        for row in pq.read_table(Path(data_dir) / f"raw_{feed}.parquet").to_pylist()
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_bronze_preserves_every_feature(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_fields = {"requests": "GlobalID", "parcels": "APN", "facilities": "GLOBALID"}

    def normalize_json(text: str) -> str:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    expected = Counter()
    for feed, _, text in read_raw_files(data_dir):
        payload = json.loads(text)
        features = payload.get("features") if isinstance(payload, dict) else None
        for feature in features if isinstance(features, list) else []:
            attributes = (
                feature.get("attributes") if isinstance(feature, dict) else None
            )
            key, attribute_count = None, None
            if isinstance(attributes, dict):
                key = attributes.get(key_fields[feed])
                attribute_count = len(attributes)
            key = None if key is None else str(key)
            expected[
                feed, normalize_json(json.dumps(feature)), key, attribute_count
            ] += 1

    records = layers.build_bronze_layer(spark, data_dir).collect()
    assert (
        Counter((feed, normalize_json(text), *rest) for feed, text, *rest in records)
        == expected
    )


def test_compacted_archive_restores_every_file(spark, awkward_dir, warehouse):
    layers.compact_snapshot_archive(spark, awkward_dir, warehouse.folder.path)
    files = read_raw_files(awkward_dir)
    assert_rows_equal(compaction.restore(warehouse), files)
    distinct_payloads = {(feed, text) for feed, _, text in files}
    assert (
        warehouse.read(compaction.PAYLOAD_TABLE).count()
        == len(distinct_payloads)
        < len(files)
    )
