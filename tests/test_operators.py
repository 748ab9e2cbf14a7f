"""Test distributed operators against brute-force references on small- and large-scale code paths."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.operators.asof import asof_join, find_asof_blocks
from civiclake.operators.components import connected_components
from civiclake.operators.groups import join_group_values
from civiclake.operators.nearest import with_nearest_site
from civiclake.operators.proximity import find_latest_nearby, join_neighbouring_cubes
from civiclake.operators.quantiles import exact_quantiles
from civiclake.operators.sequences import (
    collapse_runs,
    find_blocks,
    running_aggregate,
    with_next_row,
)
from civiclake.operators.similarity import edit_distance_join
from civiclake.session import (
    DEFAULT_MAX_ROWS_PER_TASK,
    MAX_ROWS_PER_TASK_SETTING,
    overridden_settings,
)
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal

BLOCK_EXPRESSIONS = {
    "uncut": None,
    "all keys cut": "at div 9",
    "one row per block": "at",
    "hot key cut": "if(key = 'hot', at div 9, null)",
}


@pytest.fixture(params=["one task", "many tasks"])
def any_scale(request):
    if request.param == "many tasks":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(params=BLOCK_EXPRESSIONS)
def block(request, spark):
    return BLOCK_EXPRESSIONS[request.param] and F.expr(BLOCK_EXPRESSIONS[request.param])


@pytest.fixture(scope="module")
def sequences() -> dict[str, list[tuple[int, int | None]]]:
    rng = random.Random(1)
    lengths = {"hot": 300, "short": 12, "single": 1}
    items_by_key = {
        key: [
            (position, rng.choice([1, 1, 1, 2, None]))
            for position in sorted(rng.sample(range(400), size))
        ]
        for key, size in lengths.items()
    }
    return items_by_key | {"constant": [(position, None) for position in range(40)]}


def make_sequence_df(spark, sequences):
    rows = [(key, *item) for key, items in sequences.items() for item in items]
    return make_dataframe(spark, "key string, at int, amount int", rows[::-1])


def test_running_sum(spark, sequences, block):
    def sum_amounts(items):
        amounts = [amount for _, amount in items if amount is not None]
        return sum(amounts) if amounts else None

    result_df = running_aggregate(
        make_sequence_df(spark, sequences),
        ["key"],
        block=block,
        order=["at"],
        aggregate=F.sum,
        value="amount",
        name="before",
    )
    expected = [
        (key, *item, sum_amounts(items[:index]))
        for key, items in sequences.items()
        for index, item in enumerate(items)
    ]
    assert_rows_equal(result_df, expected)


def test_with_next_row(spark, sequences, block):
    df = make_sequence_df(spark, sequences)
    result_df = with_next_row(
        df, ["key"], block=block, position="at", columns=["at", "amount"]
    )
    expected = [
        (key, item[0], *next_item)
        for key, items in sequences.items()
        for item, next_item in zip(items, [*items[1:], (None, None)])
    ]
    assert_rows_equal(result_df.select("key", "at", "next.*"), expected)


def test_collapse_runs(spark, sequences, block):
    expected = []
    for key, items in sequences.items():
        runs = [
            list(run) for _, run in itertools.groupby(items, key=lambda item: item[1])
        ]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(zip(runs, next_starts), 1):
            expected.append(
                (key, run_number, run[0][1], len(run), run[0][0], next_start)
            )
    df = make_sequence_df(spark, sequences)
    assert_rows_equal(
        collapse_runs(df, ["key"], block=block, position="at", value="amount"), expected
    )


def test_hot_key_is_split_into_blocks_despite_tied_timestamps(spark):
    df = spark.range(6_000_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "0 AS time"
    )
    blocked_df = find_blocks(df, ["key"], ["time", "id"]).attach(df).dropna()
    blocks = sorted(
        blocked_df.groupBy("_block", "key").agg(F.min("id"), F.max("id")).collect()
    )
    assert {key for _, key, _, _ in blocks} == {-1}
    assert all(earlier[3] + 3 == later[2] for earlier, later in zip(blocks, blocks[1:]))
    assert (
        max((max_id - min_id) / 3 for *_, min_id, max_id in blocks)
        < 2 * DEFAULT_MAX_ROWS_PER_TASK
    )
    assert find_blocks(df.where("key > 0"), ["key"], ["id"]) is None


def test_block_size_stays_bounded_with_many_split_points(spark):
    df = spark.range(1_500_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 900) AS key"
    )
    with overridden_settings(spark, {MAX_ROWS_PER_TASK_SETTING: "100"}):
        blocked_df = find_blocks(df, ["key"], ["id"]).attach(df)
    blocks = (
        blocked_df.groupBy("key", "_block")
        .agg(F.count("*"), F.min("id"), F.max("id"))
        .collect()
    )
    assert len(blocks) > 50_000 and max(block[2] for block in blocks) <= 400
    hot_blocks = sorted(block for block in blocks if block.key == -1)
    assert len(hot_blocks) > 128**2 and all(
        a[4] + 3 == b[3] for a, b in zip(hot_blocks, hot_blocks[1:])
    )


def test_asof_join(spark, any_scale):
    rng = random.Random(2)
    timestamps = [
        datetime(2024, 3, 9) + timedelta(hours=5 * step) for step in range(30)
    ]
    versions = [
        (key, ts, f"{key}@{ts}") for key in "ab" for ts in rng.sample(timestamps, 6)
    ]
    versions += [(None, timestamps[0], "no key"), ("a", None, "no time")]
    events = [
        (
            event_id,
            rng.choice(["a", "a", "b", "c", None]),
            rng.choice([*timestamps, None]),
        )
        for event_id in range(200)
    ]

    def get_version_asof(key, event_time):
        candidates = [
            (ts, name)
            for k, ts, name in versions
            if key and event_time and k == key and ts
        ]
        return max(
            (version for version in candidates if version[0] <= event_time),
            default=(None, None),
        )

    events_df = make_dataframe(
        spark, "number int, key string, time timestamp_ntz", events
    )
    joined_df = asof_join(
        events_df,
        make_dataframe(spark, "key string, since timestamp_ntz, name string", versions),
        ["key"],
        event_time="time",
        version_time="since",
        block=find_asof_blocks(events_df, ["key"], F.col("time")),
    )
    assert_rows_equal(
        joined_df, [(*event, *get_version_asof(*event[1:])) for event in events]
    )


def test_group_join_preserves_rows_and_spreads_hot_key_across_partitions(
    spark, any_scale
):
    df = spark.range(0, 3000, 1, 16).selectExpr("if(id % 3 = 0, 0, id % 50) AS key")
    values_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    with overridden_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_group_values(df, values_df, ["key"], "left")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 3000
    assert all(value == (-key if key < 40 else None) for key, value, _ in rows)
    assert len({partition_id for key, _, partition_id in rows if key == 0}) > 4


def test_exact_quantiles(spark, any_scale):
    rng = np.random.default_rng(3)
    groups = {
        "skewed": rng.lognormal(size=20_001),
        "narrow": 1 + rng.random(3_000) * 1e-12,
        "mostly equal": np.where(rng.random(3_000) < 0.7, 5.0, rng.normal(5, 1, 3_000)),
        "two values": np.repeat([-1.0, 1.0], 500),
        "just too large": np.arange(13.0),
        "single": np.array([7.0]),
    }
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "high": 0.999,
        "greatest": 1.0,
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    result_df = exact_quantiles(
        make_dataframe(spark, "key string, x double", rows), ["key"], "x", quantiles
    )
    for key, *values in result_df.collect():
        expected = np.quantile(groups.pop(key), list(quantiles.values()))
        assert values == pytest.approx(expected, rel=1e-15, abs=0)
    assert not groups


def test_connected_components(spark, any_scale):
    rng = random.Random(4)
    chain = [f"chain {index}" for index in rng.sample(range(400), 400)]
    components = [
        chain,
        ["hub", *(f"spoke {index}" for index in range(150))],
        ["one", "two"],
    ]
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in components[1])]
    edges += [("one", "two"), ("two", "one"), ("alone", "alone"), ("one", None)]

    labels_df = connected_components(
        make_dataframe(spark, "one string, other string", edges)
    )
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, components)
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for row_number, left_char in enumerate(left, 1):
        row = [row_number]
        for column, right_char in enumerate(right):
            substitution_cost = previous_row[column] + (left_char != right_char)
            row.append(
                min(row[-1] + 1, previous_row[column + 1] + 1, substitution_cost)
            )
        previous_row = row
    return previous_row[-1]


@pytest.mark.parametrize(("max_edits", "max_bucket_size"), [(2, 1000), (2, 6), (1, 3)])
def test_edit_distance_join(spark, max_edits, max_bucket_size):
    rng = random.Random(5)

    def generate_rows() -> list[tuple[str, str]]:
        prefixes = ["", "", "1 MAIN ST UNIT "]
        words = ("".join(rng.choices("AÉ😀", k=rng.randrange(7))) for _ in range(250))
        return sorted(
            {(rng.choice("xxxy"), rng.choice(prefixes) + word) for word in words}
        )

    left, right = generate_rows(), generate_rows()
    expected = [
        (left_key, text, match, edits)
        for (left_key, text), (right_key, match) in itertools.product(left, right)
        if left_key == right_key and (edits := edit_distance(text, match)) <= max_edits
    ]
    input_dfs = [
        make_dataframe(spark, "key string, text string", rows) for rows in (left, right)
    ]
    joined_df = edit_distance_join(
        *input_dfs, ["key"], "text", max_edits, max_bucket_size
    )
    assert_rows_equal(joined_df.distinct(), expected)


def test_edit_distance_join_with_long_common_prefix(spark):
    suffixes = ["".join(letters) for letters in itertools.product("ABCD", repeat=4)]
    prefix = "LONG É" * 600
    texts_df = make_dataframe(
        spark, "text string", [(f"X{prefix}ABCD",), (f"XYZ{prefix}ABCD",)]
    )
    candidates_df = make_dataframe(
        spark, "text string", [(prefix + suffix,) for suffix in suffixes]
    )
    joined_df = edit_distance_join(
        texts_df, candidates_df, [], "text", max_edits=2
    ).distinct()
    distances = [(suffix, 1 + edit_distance("ABCD", suffix)) for suffix in suffixes]
    expected = [
        (f"X{prefix}ABCD", prefix + suffix, edits)
        for suffix, edits in distances
        if edits <= 2
    ]
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("max_sites", [256, 12])
def test_nearest_site(spark, max_sites):
    rng = random.Random(6)

    def generate_point(bound: int) -> tuple[float, float]:
        return float(rng.randint(-bound, bound)), float(rng.randint(-bound, bound))

    sites = [(f"site {index:02d}", *generate_point(9)) for index in range(60)]
    points = [
        (index, *generate_point(rng.choice([10, 10, 60]))) for index in range(300)
    ]

    def find_nearest(x, y):
        return min((math.dist((x, y), coords), site_id) for site_id, *coords in sites)[
            ::-1
        ]

    result_df = with_nearest_site(
        make_dataframe(spark, "number int, x double, y double", points),
        make_dataframe(spark, "site_id string, x double, y double", sites[::-1]),
        max_sites,
    )
    assert_rows_equal(
        result_df, [(*point, *find_nearest(*point[1:])) for point in points]
    )


def test_nearest_site_without_sites(spark):
    points_df = make_dataframe(spark, "x double, y double", [(1.0, 2.0)])
    sites_df = make_dataframe(spark, "site_id string, x double, y double", [])
    assert_rows_equal(with_nearest_site(points_df, sites_df), [(1.0, 2.0, None, None)])


def test_links_events_at_max_time_gap_across_time_buckets(spark):
    max_gap = timedelta(hours=72)
    start = datetime(1969, 12, 20, microsecond=7)
    timestamps = [start + step * max_gap for step in range(12)]
    timestamps.append(timestamps[-1] + max_gap + timedelta(microseconds=1))
    events = [(ts, event_id, 60.0, 10.0) for event_id, ts in enumerate(timestamps)]
    events_df = make_dataframe(
        spark, "at timestamp_ntz, name int, latitude double, longitude double", events
    )
    links_df = find_latest_nearby(
        events_df, [], id_column="name", time_column="at", metres=50, within=max_gap
    )
    assert_rows_equal(
        links_df.select("id", "earlier_id"), [(n + 1, n) for n in range(11)]
    )


def test_candidate_pairs_per_event_do_not_grow_with_history_length(spark):
    def count_pairs_per_event(num_events: int) -> float:
        points_df = spark.range(num_events).selectExpr(
            "named_struct('time', timestamp_ntz'2024-01-01' + id * interval 1 hour) AS event",
            "1000 * rand(1) AS x",
            "1000 * rand(2) AS y",
            "0D AS z",
        )
        return (
            join_neighbouring_cubes(points_df, [], 50, timedelta(hours=72)).count()
            / num_events
        )

    assert count_pairs_per_event(20_000) < 1.2 * count_pairs_per_event(1_000)


def test_find_latest_nearby_with_dense_events(spark, any_scale):
    rng = random.Random(7)
    events = sorted(
        (
            datetime(2024, 1, 1) + timedelta(hours=rng.randrange(200)),
            f"event {index}",
            60 + rng.uniform(0, 0.003),
            10 + rng.uniform(0, 0.006),
        )
        for index in range(600)
    )

    def great_circle_metres(left, right) -> float:
        def to_unit_vector(event):
            lat = math.radians(event[2])
            lon = math.radians(event[3])
            cos_lat = math.cos(lat)
            return cos_lat * math.cos(lon), cos_lat * math.sin(lon), math.sin(lat)

        return (
            2
            * 6_371_000
            * math.asin(math.dist(to_unit_vector(left), to_unit_vector(right)) / 2)
        )

    expected = {
        later[1]: earlier[1]
        for earlier, later in itertools.combinations(events, 2)
        if later[0] - earlier[0] <= timedelta(hours=6)
        and great_circle_metres(earlier, later) <= 50
    }
    links_df = find_latest_nearby(
        make_dataframe(
            spark,
            "at timestamp_ntz, name string, latitude double, longitude double",
            events,
        ),
        [],
        id_column="name",
        time_column="at",
        metres=50,
        within=timedelta(hours=6),
    )
    assert_rows_equal(links_df.select("id", "earlier_id"), expected.items())
