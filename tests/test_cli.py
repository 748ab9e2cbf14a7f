"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from civiclake.cli import build_parser, main
from civiclake.jobs.catalog import get_all_jobs
from tests import small_town
from tests.builders import write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_options_are_parsed_by_parameter_type():
    def parse(job: str, *options: str):
        return build_parser().parse_args([job, "--data-dir", "data", *options])

    backfill_args = parse(
        "backfill_snapshot_days", "--first-day", "2025-02-01", "--output-dir", "none"
    )
    assert (backfill_args.first_day, backfill_args.output_dir) == (
        date(2025, 2, 1),
        None,
    )
    assert parse("dashboard_kpi_cards", "--selections", "A", "B").selections == [
        "A",
        "B",
    ]
    assert parse("nearby_duplicate_reports", "--metres", "20").metres == 20.0
    accepted_values = parse(
        "check_accepted_values", "--accepted", '{"status": ["Open"]}'
    ).accepted
    assert accepted_values == {"status": ["Open"]}


def test_result_is_printed_or_written_to_parquet(spark, awkward_dir, tmp_path, capsys):
    command = ["busiest_cities", "--data-dir", awkward_dir, "--count", "2"]
    main(command)
    assert "ALDER" in capsys.readouterr().out
    main([*command, "--result-dir", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_fail_on_checks_exits_with_error_and_keeps_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", api_responses=small_town.RESPONSES)
    command = [
        "daily_refresh",
        "--data-dir",
        data_dir,
        "--output-dir",
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit, match="Checks failed: .*silver_requests.request_id"):
        main([*command, "--database", "small_town", "--fail-on-checks"])
    expected = small_town.EXPECTED["city_operations_summary"]
    assert spark.newSession().table(
        "small_town.city_operations_summary"
    ).count() == len(expected)
