"""Tests that SimHash covering masks find the same connected components as all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from civiclake.llm import jobs, simhash
from civiclake.session import overridden_settings
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import corpus
from tests.shuffles import PAYLOAD_BYTES, make_incompressible_text, shuffled


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 4


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("shared", [0, -(1 << 20) + 5])
def test_masks_cover_all_differences_within_hamming_radius(radius, shared):
    free_bits = [1 << bit for bit in range(64) if not shared >> bit & 1]
    differences = np.fromiter(map(sum, combinations(free_bits, radius)), np.uint64)
    masks = np.array(simhash.covering_masks(radius, shared))
    assert np.any(
        [differences & mask == 0 for mask in masks.view(np.uint64)], axis=0
    ).all()
    assert (masks & shared == shared).all() and (masks != shared).all()


@pytest.mark.parametrize("max_bucket", [2048, 60])
def test_spanning_edges_preserve_connectivity_of_dense_cluster_and_chain(
    spark, max_bucket
):
    rng = random.Random(4)

    def flip_random_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = [
        flip_random_bits(-12345, range(0, 63, 4), rng.randint(0, 6)) for _ in range(700)
    ]
    fingerprints += [flip_random_bits(-12345, range(63), 6) for _ in range(100)]
    for _ in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], range(63), rng.choice([4, 4, 4, 5]))
        )
    fingerprints = sorted(set(fingerprints))
    df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )

    edges = simhash.build_spanning_edges(df, 4, max_bucket).distinct().collect()
    pairs = [pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_job_matches_brute_force(spark, sample_dir):
    texts = jobs.read_corpus_table(spark, sample_dir, "documents")[
        "doc_id", "text"
    ].collect()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    component_ids = reference_connected_components(list(fingerprints), pairs)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(jobs.near_duplicates(spark, sample_dir), expected)


def test_every_edge_case_row_is_assigned_a_group(spark):
    rows = corpus.edge_case_documents()
    df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in simhash.find_near_duplicate_groups(df).collect()
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    assert_rows_equal(
        actual,
        [(doc_id, value, doc_id if value else -3) for doc_id, value in fingerprints],
    )


def test_deduplication_keeps_one_row_per_group(spark, tiny_tasks):
    rng = random.Random(6)
    edge_cases = corpus.edge_case_documents()
    text = corpus.prose(rng, 5000)
    duplicates = [(doc_id, text.replace("ba", "BA"), "web") for doc_id in range(10, 60)]
    near_duplicates = [
        (doc_id, f"{text} word{doc_id}", "web") for doc_id in range(60, 90)
    ]
    df = corpus.with_conflicting_columns(
        corpus.documents(spark, edge_cases + duplicates + near_duplicates)
    )
    deduplicated = corpus.check_and_drop_conflicting_columns(
        simhash.remove_near_duplicates(df)
    )
    assert_rows_equal(
        deduplicated,
        [duplicates[0], *(edge_cases[index] for index in (2, 3, 4, 6, 7, 9, 10))],
    )


def test_deduplication_without_broadcast_does_not_shuffle_text(
    spark, tiny_tasks, tmp_path
):
    df = corpus.documents(
        spark,
        [(doc_id, make_incompressible_text(doc_id % 4), "web") for doc_id in range(40)],
    )
    with (
        overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        shuffled(spark, tmp_path / "log") as shuffle_metrics,
    ):
        deduplicated = simhash.remove_near_duplicates(df).collect()
    assert_rows_equal(
        deduplicated,
        [(doc_id, make_incompressible_text(doc_id), "web") for doc_id in range(4)],
    )
    assert 0 < shuffle_metrics["bytes"] < PAYLOAD_BYTES


def test_handles_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(corpus.documents(spark, [])).collect() == []
    )
