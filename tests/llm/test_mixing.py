"""Tests that weighted fair queueing meets source targets overall and throughout the stream."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from civiclake.llm import jobs
from civiclake.llm.mixing import mix_sources
from tests.comparison import assert_rows_equal
from tests.llm import corpus


def make_documents_by_word_count(
    word_counts: dict[str | None, int], seed: int = 0
) -> list[tuple]:
    """Generate documents of one to five words that sum to each source's word count."""
    rng, rows = random.Random(seed), []
    for source, remaining in word_counts.items():
        while remaining:
            num_words = min(rng.randint(1, 5), remaining)
            rows.append((len(rows), "w " * num_words, source))
            remaining -= num_words
    return rows


def test_caps_targets_and_redistributes_excess(spark, tiny_tasks):
    # In code-point order the weights are Z 5, a 2, é 1 and null 5, and the budget is 3000. Z and
    # null are capped first; redistribution pushes source a over its cap too, so é gets the rest.
    rows = make_documents_by_word_count({"é": 1200, None: 100, "a": 600, "Z": 100})
    usage = jobs.build_production_mix(corpus.documents(spark, rows)).usage().collect()

    targets = {row.source: row.target for row in usage}
    assert targets == pytest.approx({"Z": 200, "a": 1200, "é": 1400, None: 200})
    assert sorted(row.id for row in usage) == list(range(len(rows)))
    assert all(row.taken in (row.size, 2 * row.size) for row in usage)
    for source, target in targets.items():
        assert (
            target - 5
            < sum(row.taken for row in usage if row.source == source)
            <= target
        )


def test_stream_is_ordered_by_finish_time_and_deterministic(spark):
    docs_df = corpus.documents(
        spark,
        make_documents_by_word_count({"big": 3000, "small": 400, "unwanted": 600}),
    )
    weights = {"big": 3, "small": 1}
    stream = (
        mix_sources(docs_df, weights, 0.6, 2).stream().orderBy("position").collect()
    )

    assert [row.position for row in stream] == list(range(len(stream)))
    token_counts, finish_times = Counter(), []
    for row in stream:
        token_counts[row.source] += len(row.text.split())
        finish_times.append(token_counts[row.source] / weights[row.source])
        assert row.epoch == (row.source == "small" and token_counts["small"] > 400)
    assert finish_times == sorted(finish_times)
    assert 2395 < token_counts.total() <= 2400 and abs(token_counts["small"] - 600) <= 5
    doc_ids = [row.doc_id for row in stream if row.source == "big"]
    assert doc_ids != sorted(doc_ids)
    assert_rows_equal(
        mix_sources(docs_df.repartition(7), weights, 0.6, 2).stream(), stream
    )


def test_documents_match_stream_without_shuffle(spark, tiny_tasks):
    docs_df = corpus.documents(
        spark, make_documents_by_word_count({"a": 900, None: 300, "b": 100})
    )
    mix = mix_sources(docs_df, [2, 1], budget_share=1.2, max_epochs=3)
    assert "hashpartitioning" not in corpus.get_physical_plan(mix.documents())
    assert_rows_equal(mix.documents(), mix.stream().drop("epoch", "position"))


def test_mix_includes_edge_case_documents(spark):
    rows = corpus.edge_case_documents()
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    full_mix = mix_sources(docs_df, [1], budget_share=3, max_epochs=2)
    assert_rows_equal(
        corpus.check_and_drop_conflicting_columns(full_mix.documents()), rows * 2
    )
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert_rows_equal(
        full_mix.usage().select("id", "taken"), [(i, 2 * size) for i, size in sizes]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web")]])
def test_selects_no_documents_when_corpus_has_no_tokens(spark, rows):
    mix = jobs.build_production_mix(corpus.documents(spark, rows))
    assert mix.documents().count() == 0
    assert_rows_equal(mix.usage(), [(1, "web", 0, 0, 0.0, 0)] * len(rows))


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(corpus.documents(spark, []), [1, -1])
