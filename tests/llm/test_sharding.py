"""Tests that histogram sort produces ordered, size-balanced shards with contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from civiclake.llm import jobs
from civiclake.llm.sharding import shard, write_shards
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import corpus

ROWS_SCHEMA = "key bigint, tie bigint, size bigint"


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


@pytest.mark.parametrize("task_bytes", [1 << 28, 9_000])
def test_skewed_keys_are_balanced_within_tolerance(spark, task_bytes):
    rng = random.Random(1)
    keys = [7] * 3000 + [int(rng.lognormvariate(9, 6)) for _ in range(3000)]
    keys += [-rng.getrandbits(63) for _ in range(3000)]
    rows = [(key, rng.getrandbits(62), rng.randint(1, 50)) for key in keys]
    df = make_dataframe(spark, ROWS_SCHEMA, rows).repartition(5)
    shards = group_by_shard(shard(df, 7, "key", "size", "tie", 0.005, task_bytes))

    assert [
        tuple(row)[:3] for shard_rows in shards.values() for row in shard_rows
    ] == sorted(rows)
    target_size = sum(size for _, _, size in rows) / 7
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(7)]
    assert all(abs(size - target_size) <= 2 * 0.005 * target_size for size in sizes)


def test_key_is_not_split_across_shards_when_tolerance_allows(spark):
    rows = [(i // 4, i, 1) for i in range(2002)]
    shards = group_by_shard(
        shard(
            make_dataframe(spark, ROWS_SCHEMA, rows),
            3,
            "key",
            "size",
            "tie",
            tolerance=0.01,
        )
    )
    keys_per_shard = [{row.key for row in shard_rows} for shard_rows in shards.values()]
    assert sum(map(len, keys_per_shard)) == 501


def test_heavily_duplicated_row_is_split_across_balanced_shards(spark):
    rows = [(5, 5, 10)] * 3000 + [(key, 5, 10) for key in range(-1500, 1500)]
    shards = group_by_shard(
        shard(
            make_dataframe(spark, ROWS_SCHEMA, rows).repartition(5),
            10,
            "key",
            "size",
            "tie",
        )
    )
    assert [
        tuple(row)[:3] for shard_rows in shards.values() for row in shard_rows
    ] == sorted(rows)
    assert [len(shards[shard_id]) for shard_id in range(10)] == [600] * 10


def test_handles_oversized_row_and_null_values(spark):
    rows = [(None, None, None), (1, 0, 1), (2, 0, -4), (3, 0, 1000)]
    shards = group_by_shard(
        shard(make_dataframe(spark, ROWS_SCHEMA, rows), 4, "key", "size", "tie")
    )
    assert [[row.key for row in shard_rows] for shard_rows in shards.values()] == [
        [None, 1, 2],
        [3],
    ]


def test_edge_case_rows_are_preserved_with_a_single_shuffle(spark):
    rows = corpus.edge_case_documents()
    sharded_df = jobs.build_production_shards(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    assert corpus.get_physical_plan(sharded_df).count("Exchange") == 1
    assert set(group_by_shard(sharded_df)) <= set(range(40))
    assert_rows_equal(
        [row[:3] for row in corpus.check_and_drop_conflicting_columns(sharded_df)], rows
    )


def test_handles_empty_input_and_replaces_existing_shard_column(spark):
    df = make_dataframe(spark, "key bigint, shard string", [])
    sharded_df = shard(df, 3, "key", "key")
    assert sharded_df.dtypes == [
        ("key", "bigint"),
        ("shard", "int"),
        ("slot", "bigint"),
    ]
    assert sharded_df.count() == 0


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = shard(
        make_dataframe(spark, ROWS_SCHEMA, [(n, 0, 1) for n in range(30)]),
        3,
        "key",
        "size",
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [(row.key, row.slot) for row in second_shard_df.collect()] == [
        (10 + n, n) for n in range(10)
    ]


def test_job_balances_sample_documents(spark, sample_dir):
    texts = dict(
        jobs.read_corpus_table(spark, sample_dir, "documents")[
            "doc_id", "text"
        ].collect()
    )
    shards = group_by_shard(jobs.shard_assignments(spark, sample_dir))
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    target_size = sum(row.size for row in rows) / 40
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in shards[n]) - target_size) <= max_row_size
        for n in range(40)
    )
