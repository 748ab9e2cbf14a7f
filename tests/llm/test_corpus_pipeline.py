"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from civiclake.sources.scratch import materialize
from tests.builders import make_arrow_table
from tests.llm import corpus

JUNK = range(0, 200, 5)
COPY = 201
NEAR_COPY = 202
QUOTING = 203


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # Synthetic prose, with every fifth text deliberately corrupted.
    rng = random.Random(14)
    benchmark_text = corpus.prose(random.Random(15), 30)
    texts = [corpus.prose(rng, 4000 if doc_id == 2 else 100) for doc_id in range(201)]
    texts = [
        " | ".join(text.split()) if doc_id in JUNK else text
        for doc_id, text in enumerate(texts)
    ]
    texts += [texts[1], texts[2] + " End.", f"{corpus.prose(rng, 90)} {benchmark_text}"]
    rows = [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)]
    edge_case_rows = [
        (i, text and text[:40_000], source)
        for i, text, source in corpus.edge_case_documents()
    ]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(120)]
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(corpus.DOCUMENT_SCHEMA, rows + edge_case_rows),
        path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(corpus.BENCHMARK_SCHEMA, [(1, benchmark_text)]),
        path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels), path / "labels.parquet"
    )
    return str(path)


def test_each_stage_outputs_expected_documents(spark, folder):
    docs_df = corpus.with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    columns, id_counts_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == columns + ["shard", "slot"] * (name == "sharding")
        id_counts_by_stage.append(
            Counter(
                row[0] for row in corpus.check_and_drop_conflicting_columns(docs_df)
            )
        )

    filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    regular_ids = set(range(QUOTING + 1))
    assert regular_ids - set(filtered) == set(JUNK)
    assert (
        regular_ids & set(filtered - deduplicated) == {COPY, NEAR_COPY}
        and (filtered - deduplicated)[-5] == 1
    )
    assert deduplicated - decontaminated == {QUOTING: 1}
    assert all(count <= 2 * decontaminated[doc_id] for doc_id, count in mixed.items())
    assert mixed.total() > decontaminated.total() and sharded == mixed


def test_empty_corpus_produces_empty_output(spark, folder, tmp_path):
    for table in ("documents", "benchmark", "labels"):
        empty_table = pq.read_table(f"{folder}/{table}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.count() == 0
