"""Unit tests for column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions import (
    conversions,
    documents,
    geography,
    snapshots,
    text,
    times,
)
from tests.builders import make_dataframe


def assert_maps(
    spark, expression: Callable[[Column], Column], expected: Mapping
) -> None:
    input_df = make_dataframe(spark, "given string", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", expression(F.col("given"))).collect()) == expected
    )


def test_is_blank_matches_only_null_empty_or_ascii_spaces(spark):
    expected = {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\u00a0": False,
        " a": False,
    }
    assert_maps(spark, text.is_blank, expected)


def test_normalization_preserves_non_space_whitespace(spark):
    assert_maps(
        spark,
        text.tidied,
        {" peña   alta ": "PEÑA ALTA", "a\t\tb": "A\t\tB", None: None},
    )


def test_to_number_parses_decimals_or_returns_null(spark):
    valid = {" 12 ": 12.0, "1.5e+05": 150000.0, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "$1,200",
        "3,50",
        "1d",
        "0x10",
        "NaN",
        "inf",
        "",
        "1 2",
        "1\n",
        "١",
        None,
    ]
    assert_maps(spark, conversions.to_number, valid | dict.fromkeys(invalid))


def test_to_time_parses_epoch_millis_and_iso_ignoring_offset(spark):
    valid = {
        "1720000000123": datetime(2024, 7, 3, 9, 46, 40, 123000),
        "1.720000000123E12": datetime(2024, 7, 3, 9, 46, 40, 123000),
        "20240310": datetime(1970, 1, 1, 5, 37, 20, 310000),
        "-62135596800000": datetime.min,
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.5-06:00": datetime(2024, 3, 10, 2, 30, 0, 500000),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
    }
    invalid = ["253402300800000", "-62135596800001", "1e999", "2023-02-29", "2024-03"]
    invalid += [
        "2024-3-1",
        "0000-01-01",
        "2024-03-10 24:00:00",
        "03/10/2024",
        "today",
        "",
        None,
    ]
    assert_maps(spark, conversions.to_time, valid | dict.fromkeys(invalid))


def test_document_must_contain_exactly_one_json_value(spark):
    valid = ['{"a": 1}', " [1]\n", "7", '"x"', "null"]
    invalid = [
        "{} junk",
        "{}{}",
        "1,2",
        "[1]] junk",
        "1, 42] x",
        "[1",
        "{'a': 1}",
        "NaN",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        spark, lambda body: documents.parse_single_value(body).isNotNull(), expected
    )


def test_attribute_text_formats_numbers_as_plain_decimals_and_preserves_strings(spark):
    def extract_attribute(value: Column) -> Column:
        feature = F.parse_json(
            F.format_string('{"attributes": {"Id": %s, "ID": 0}}', value)
        )
        return documents.attribute_text(feature, "Id")

    expected = {
        "25000000.5": "25000000.5",
        "12.0": "12",
        "1e5": "100000",
        "1e21": "1000000000000000000000",
        "2.5e-7": "0.00000025",
        "99999999999999999999": "99999999999999999999",
        '"1.0E21"': "1.0E21",
        '"12.0"': "12.0",
        "null": None,
    }
    assert_maps(spark, extract_attribute, expected)


def test_snapshot_time_requires_valid_timestamp(spark):
    expected = {
        "raw_data/a/a_20240310_023000.json": datetime(2024, 3, 10, 2, 30),
        "raw_data/a/a_20240230_000000.json": None,
        "raw_data/a/a_20240101_000060.json": None,
        "raw_data/a/latest.json": None,
    }
    assert_maps(spark, snapshots.snapshot_time, expected)


def test_file_name_truncates_fetch_time_to_seconds(spark):
    def build_file_name(timestamp: Column) -> Column:
        return snapshots.snapshot_file_name(F.lit("a"), timestamp.cast("timestamp_ntz"))

    assert_maps(
        spark,
        build_file_name,
        {"2024-03-10 02:30:59.999999": "raw_data/a/a_20240310_023059.json"},
    )


def test_hours_between_ignores_daylight_saving(spark):
    def hours_since_midnight(timestamp: Column) -> Column:
        return times.hours_between(
            times.timestamp_ntz_literal(datetime(2024, 3, 10)),
            timestamp.cast("timestamp_ntz"),
        )

    assert_maps(
        spark, hours_since_midnight, {"2024-03-10 02:30:00": 2.5, "2024-03-11": 24.0}
    )


def test_haversine_distance_across_antimeridian(spark):
    def make_point(longitude: float) -> Column:
        return F.struct(
            F.lit(0.0).alias("latitude"), F.lit(longitude).alias("longitude")
        )

    distance_df = spark.range(1).select(
        geography.haversine_metres(make_point(179.5), make_point(-179.5))
    )
    assert distance_df.first()[0] == pytest.approx(111_194.93, abs=0.01)
