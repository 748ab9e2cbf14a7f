"""Tests for shuffle costs, with automatic broadcast joins disabled to simulate large inputs."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from civiclake.linking.owners import resolve_entities
from civiclake.operators import joins
from civiclake.operators.groups import join_group_values
from civiclake.plans.compaction import compact, restore
from civiclake.plans.incremental import SilverAppender
from civiclake.plans.ingest import ingest
from civiclake.session import MAX_ROWS_PER_TASK_SETTING, overridden_settings
from civiclake.sources.archive import Archive
from civiclake.sources.inputs import read_table
from civiclake.streaming import reports
from tests.builders import (
    SMALL_TASK_SETTINGS,
    make_document,
    make_dataframe,
    parcel,
    request,
    response,
    write_tables,
)
from tests.comparison import assert_rows_equal
from tests.shuffles import PAYLOAD_BYTES, make_incompressible_text, shuffled


@pytest.fixture(autouse=True, params=["few keys", "many keys"])
def no_automatic_broadcast(request, spark) -> Iterator[None]:
    limits = SMALL_TASK_SETTINGS if request.param == "many keys" else {}
    with overridden_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **limits}
    ):
        yield


@pytest.mark.parametrize("filter_words", [1, 4, 1 << 21])
def test_semi_and_anti_joins_are_exact_for_any_bloom_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    rows = [(key, "x") for key in [*range(200), 3, None]]
    df = make_dataframe(spark, "key int, _word string", rows)
    keys = range(0, 300, 3)
    keys_df = make_dataframe(spark, "key int", zip(keys))
    assert_rows_equal(
        joins.semi_join(df, keys_df), [row for row in rows if row[0] in keys]
    )
    assert_rows_equal(
        joins.anti_join(df, keys_df), [row for row in rows if row[0] not in keys]
    )


def test_semi_and_anti_joins_preserve_column_order_and_names(spark):
    df = spark.range(60).select(F.lit("x").alias("a.b"), F.col("id").alias("key"))
    keys_df = spark.range(30).toDF("key")
    assert_rows_equal(joins.semi_join(df, keys_df), [("x", key) for key in range(30)])
    assert_rows_equal(
        joins.anti_join(df, keys_df), [("x", key) for key in range(30, 60)]
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (1000, False)])
def test_group_values_are_broadcast_only_within_byte_limit(
    spark, monkeypatch, width, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(10).selectExpr("id % 2 AS key")
    values_df = make_dataframe(
        spark, "key bigint, value string", [(key, "x" * width) for key in (0, 1)]
    )
    joined_df = join_group_values(df, values_df, ["key"])
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert_rows_equal(joined_df, [(row_id % 2, "x" * width) for row_id in range(10)])


def test_entity_resolution_matches_typos_in_token_shared_by_all_owners(spark):
    # Synthetic owners, each paired with a variant that deliberately misspells the shared surname.
    first_names = [f"{letter * 3}A" for letter in "BCDFGHJKLMNPQRSTVWXZ"]
    pairs = [
        (f"MILLBROOK, {name}", f"MILLBRO{name[0]}K, {name}") for name in first_names
    ]
    rows = [parcel(name, owner_name=name) for pair in pairs for name in pair]
    resolved_df = resolve_entities(make_dataframe(spark, "parcel_records", rows))
    entities = resolved_df.groupBy("entity").agg(F.collect_list("owner_name")).collect()
    assert sorted(sorted(row[1]) for row in entities) == sorted(map(sorted, pairs))


def test_skew_join_spreads_hot_key_with_multiple_matches_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    values_df = spark.range(180_000).selectExpr("id DIV 2 AS key", "id AS value")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        MAX_ROWS_PER_TASK_SETTING: "10000",
    }
    with overridden_settings(spark, settings):
        joined_df = joins.skew_join(skewed_df, values_df, ["key"], ["id"])
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("key") == 0)
        )
        hot_key_counts = [count for _, count in counts_df.collect()]
        assert (
            joined_df.count()
            == joined_df.where("key = value DIV 2").distinct().count()
            == 180_000
        )
    assert sum(hot_key_counts) == 60_000 and max(hot_key_counts) < 20_000


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    with overridden_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        is_correct = F.col("value").eqNullSafe(
            F.when(F.col("key") < 500, -F.col("key"))
        )
        counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(is_correct))
            .collect()
        )
    partition_sizes = [size for _, size in counts]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 20_000


def test_writes_do_not_shuffle_payloads(spark, warehouse, tmp_path):
    responses = [
        response(
            n, json.dumps([make_incompressible_text(n)]), status_code=200 + n % 2 * 300
        )
        for n in range(30)
    ]
    files = [
        make_document(
            "parcels", day, {"Legal_Text": make_incompressible_text(day // 2)}
        )
        for day in range(1, 31)
    ]
    data_dir = write_tables(
        tmp_path / "data", api_responses=responses, raw_parcels=files
    )
    raw_df = read_table(spark, data_dir, "raw_parcels")
    archive = Archive(spark, str(tmp_path / "files"))
    appender = SilverAppender(warehouse, "parcels")

    with shuffled(spark, tmp_path / "log") as metrics:
        ingest(read_table(spark, data_dir, "api_responses"), archive, warehouse)
        compact({"parcels": raw_df}, warehouse)
        appender.load(
            raw_df.where(F.col("source_file_name") < files[15]["source_file_name"])
        )
        appender.load(raw_df)
    assert 0 < metrics["bytes"] < PAYLOAD_BYTES
    stored_dfs = archive.read(), restore(warehouse), warehouse.read(appender.table)
    assert [df.count() for df in stored_dfs] == [15, 30, 30]


def test_small_incremental_batch_does_not_shuffle_full_history(
    spark, warehouse, tmp_path
):
    locations = [
        {"city": "A", "address": f"{n} {random.Random(n).random()}"}
        for n in range(20_000)
    ]
    history = [
        request(loc["address"], request_type="Property Violation", **loc)
        for loc in locations
    ]
    parcels = [
        parcel(loc["address"], property_city="A", property_address=loc["address"])
        for loc in locations
    ]
    data_dir = write_tables(tmp_path, request_records=history, parcel_records=parcels)
    requests_df, parcels_df = (
        read_table(spark, data_dir, f"{t}_records") for t in ("request", "parcel")
    )
    batch_df = make_dataframe(spark, "request_records", history[:20])

    with shuffled(spark, tmp_path / "first log") as initial_metrics:
        statuses = reports.track_statuses(requests_df, warehouse)
        statuses.store(requests_df, "first")
        notices = reports.issue_notices(requests_df, parcels_df, warehouse)
    with shuffled(spark, tmp_path / "log") as incremental_metrics:
        statuses.store(batch_df, "second")
        notices.store(batch_df.select("request_id", "city", "address"), "second")
    assert initial_metrics["rows"] > 20_000 and 0 < incremental_metrics["rows"] < 1_000
    assert (
        warehouse.read(reports.NOTICES_TABLE).where("parcel_id = request_id").count()
        == 20
    )
