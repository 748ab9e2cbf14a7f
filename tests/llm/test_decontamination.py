"""Tests for suffix-array decontamination against a brute-force reference implementation."""

from __future__ import annotations

import random
import re

import pytest

from civiclake.llm import jobs
from civiclake.llm.decontamination import (
    longest_matches,
    remove_contaminated,
    with_overlap,
)
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import corpus


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matches(doc_tokens: list, item_tokens: list) -> list[tuple[int, int]]:
    """Return (match length, document start) for each candidate pair of token positions."""
    matches = []
    for start in (i for i, token in enumerate(doc_tokens) if token in item_tokens):
        for offset in range(len(item_tokens)):
            pairs = zip(
                [*doc_tokens[start : start + len(item_tokens)], None],
                [*item_tokens[offset:], ""],
            )
            matches.append((next(n for n, (a, b) in enumerate(pairs) if a != b), start))
    return matches


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    matches = []
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for length, start in find_matches(doc_tokens, item_tokens):
            if length >= min(window, len(item_tokens)):
                matched_positions.update(range(start, start + length))
                matched_ids.add("" if item_id is None else str(item_id))
                matches.append((length, start))
    bounds = sorted(
        matched_positions ^ {position + 1 for position in matched_positions}
    )
    return (
        len(doc_tokens),
        list(zip(bounds[::2], bounds[1::2])),
        sorted(matched_ids),
        max(matches, default=None),
    )


def make_random_text(rng: random.Random, num_words: int) -> str:
    return "".join(
        rng.choice("aAbcé") + rng.choice([" ", ", ", "_"]) for _ in range(num_words)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(2)
    items = [
        (item_id, make_random_text(rng, rng.choice([4, 5, 9, 25])))
        for item_id in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "one"),
        (3, "x y"),
        items[0],
        (22, "a " * 20),
    ]
    rows = [
        (doc_id, make_random_text(rng, rng.randint(0, 120)), "web")
        for doc_id in range(60)
    ]
    rows += [
        (100, f"b {items[7][1]} b", "web"),
        (101, "a " * 50, "web"),
        *corpus.edge_case_documents(),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    benchmark_df = make_dataframe(spark, corpus.BENCHMARK_SCHEMA, items)

    overlap_df = with_overlap(
        docs_df, benchmark_df, 6, "found", block_bytes=block_bytes
    )
    results = corpus.check_and_drop_conflicting_columns(overlap_df)
    assert_rows_equal([row[:3] for row in results], rows)
    for _, text, _, overlap in results:
        assert tuple(overlap) == brute_force_contamination(text, items, 6)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = corpus.documents(
        spark, [(1, "x a b", None), (2, "c d y", None)]
    ).coalesce(1)
    overlap_df = with_overlap(
        docs_df, make_dataframe(spark, corpus.BENCHMARK_SCHEMA, [(1, "a b c d")])
    )
    assert [row.overlap.spans for row in overlap_df.collect()] == [[], []]


def test_handles_long_repetitive_text_in_document_and_benchmark(spark):
    docs_df = corpus.documents(spark, [(1, "la " * 200_000, None)])
    row = with_overlap(
        docs_df, make_dataframe(spark, corpus.BENCHMARK_SCHEMA, [(1, "la " * 90_000)])
    ).first()
    assert tuple(row.overlap) == (200_000, [(0, 200_000)], ["1"], (90_000, 110_000))


def test_removes_documents_at_five_percent_overlap_without_shuffle(spark):
    item_text = " ".join(f"q{i}" for i in range(20))
    excerpt = " ".join(item_text.split()[3:16]).upper()
    clean_rows = [
        (2, excerpt + " pad" * 248, "web"),
        (3, excerpt.rpartition(" ")[0], "web"),
    ]
    clean_rows += corpus.edge_case_documents()
    docs_df = corpus.documents(spark, [(1, excerpt + " pad" * 247, "web"), *clean_rows])
    benchmark_df = make_dataframe(spark, corpus.BENCHMARK_SCHEMA, [(1, item_text)])
    clean_df = remove_contaminated(
        corpus.with_conflicting_columns(docs_df), benchmark_df
    )
    plan = corpus.get_physical_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_rows_equal(corpus.check_and_drop_conflicting_columns(clean_df), clean_rows)


def test_handles_empty_inputs(spark):
    docs_df = corpus.documents(spark, [(1, "a b", None)])
    empty_df = corpus.documents(spark, [])
    assert (
        remove_contaminated(
            docs_df, make_dataframe(spark, corpus.BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        with_overlap(
            empty_df, make_dataframe(spark, corpus.BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_finds_longest_matches_across_partitions(spark):
    rng = random.Random(3)
    texts = {doc_id: make_random_text(rng, 60) for doc_id in range(30)}
    items = {item_id: make_random_text(rng, 15) for item_id in range(8)}
    docs_df = corpus.documents(
        spark, [(*row, None) for row in texts.items()]
    ).repartition(4)
    benchmark_df = make_dataframe(
        spark, corpus.BENCHMARK_SCHEMA, [*items.items(), (99, "unknown")]
    )

    matches = longest_matches(docs_df, benchmark_df).collect()
    assert sorted(int(row.item_id) for row in matches) == list(items)
    for row in matches:
        item_tokens, doc_tokens = tokenize(items[int(row.item_id)]), tokenize(
            texts[row.doc_id]
        )
        assert row.words == max(
            max(find_matches(tokenize(t), item_tokens))[0] for t in texts.values()
        )
        assert (
            item_tokens[row.item_start :][: row.words]
            == doc_tokens[row.doc_start :][: row.words]
        )


def test_benchmark_overlap_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = jobs.benchmark_overlap(spark, data_dir)
    corpus.assert_matches_specification(result_df, "benchmark_overlap", data_dir)
    assert result_df.where("n_hit > 0").count() > 0
