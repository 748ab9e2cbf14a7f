"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from civiclake.analytics import places, statuses
from civiclake.plans.current import current_requests
from civiclake.plans.feeds import REQUEST_FIELDS
from civiclake.plans.gold import (
    SUMMARIES,
    build_city_summary,
    parcel_tallies,
    request_tallies,
)
from civiclake.plans.silver import conform
from civiclake.quality import attributes, fetches
from civiclake.sources.inputs import read_parcels, read_requests, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[list[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in scans]


def count_lenient_parses(plan: str) -> int:
    """Count the lenient JSON parse expressions in a physical plan."""
    return len(re.findall(r"parseJson\(.*?, (?:true|false), false\)", plan))


def test_silver_parses_once_in_jvm_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        conform(read_table(spark, sample_dir, "raw_requests"), REQUEST_FIELDS)
    )
    assert count_lenient_parses(plan) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_reports_parse_json_once(spark, sample_dir, plan_of):
    responses_df = read_table(spark, sample_dir, "api_responses")
    raw_by_feed = {"requests": read_table(spark, sample_dir, "raw_requests")}
    reports = [fetches.find_outages(responses_df), fetches.daily_health(responses_df)]
    reports += [
        attributes.detect_schema_drift(raw_by_feed),
        attributes.profile_attributes(raw_by_feed),
    ]
    assert [count_lenient_parses(plan_of(report_df)) for report_df in reports] == [
        1
    ] * 4


def test_gold_table_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    summary_df = SUMMARIES["requests_by_status"].of(
        request_tallies(read_requests(spark, sample_dir))
    )
    plan = plan_of(summary_df)
    assert get_scanned_columns(plan) == [["status"]] and "IsNotNull(status)" in plan


def test_city_summary_shuffles_only_partial_aggregates(spark, sample_dir, plan_of):
    requests_df = read_requests(spark, sample_dir)
    parcels_df = read_parcels(spark, sample_dir)
    plan = plan_of(
        build_city_summary(request_tallies(requests_df), parcel_tallies(parcels_df))
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan and "Join" not in plan


def test_deduplication_prunes_columns_and_limits_groups_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(current_requests(read_requests(spark, sample_dir), "request_type"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert get_scanned_columns(plan) == [
        ["request_id", "request_type", "source_file_name"]
    ]


@pytest.mark.parametrize("report", [statuses.transitions, places.chronic_addresses])
def test_window_partitions_are_split_for_hot_keys(
    spark, awkward_dir, plan_of, request, report
):
    requests_df = read_requests(spark, awkward_dir)
    assert "_block" not in plan_of(report(requests_df))
    request.getfixturevalue("tiny_tasks")
    assert re.search(r"hashpartitioning\(.*_block", plan_of(report(requests_df)))


def test_asof_join_plan_has_no_join_operator(spark, sample_dir, plan_of):
    requests_df = read_requests(spark, sample_dir)
    parcels_df = read_parcels(spark, sample_dir)
    assert "Join" not in plan_of(places.join_parcels_asof(requests_df, parcels_df))
