"""Tests that the quality classifier is accurate on held-out data and uses only text features."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civiclake.llm import jobs
from civiclake.llm.ngrams import ngram_indicators
from civiclake.llm.quality import QualityModel, train_quality_model
from tests.builders import make_dataframe
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a synthetic low-quality version of `text` with repeated words or noisy separators."""
    words = text.split()
    repeated_words = " ".join(word for word in words[:6] for _ in range(12))
    return rng.choice([repeated_words, "!! ".join(words).upper(), " | ".join(words)])


def make_labelled_documents(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    texts = [corpus.prose(rng, rng.randint(15, 300)) for _ in range(count)]
    return [
        (n, text, 1) if n % 4 else (n, corrupt_text(rng, text), 0)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(300, seed=1)
    docs_df = corpus.documents(
        spark, [(n, t, None) for n, t, _ in rows] + corpus.edge_case_documents()
    )
    edge_case_labels = [
        (None, 0),
        (-1, None),
        (-4, 1),
        (-5, 0),
        (-5, 1),
        (-3, 7),
        (1, 1),
        (999, 0),
    ]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, label) for n, _, label in rows] + edge_case_labels
    )
    return train_quality_model(
        corpus.with_conflicting_columns(docs_df), labels_df, max_fit_rows=120
    )


def test_classifies_unseen_texts(spark, model):
    unseen_df = make_dataframe(
        spark,
        "doc_id bigint, text string, label int",
        make_labelled_documents(200, seed=2),
    )
    label_counts = model.keep_good(unseen_df).groupBy("label").count().collect()
    assert dict(label_counts) == {1: 150}


def test_scores_edge_case_rows_and_retains_long_clean_text(spark, model):
    docs_df = corpus.documents(spark, corpus.edge_case_documents())
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-1] == scores[-2]
    )
    retained_rows = corpus.check_and_drop_conflicting_columns(
        model.keep_good(corpus.with_conflicting_columns(docs_df))
    )
    assert sorted(row[0] for row in retained_rows if row[0] in (-4, -5)) == [
        -5,
        -5,
        -5,
        -4,
    ]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    unseen_df = make_dataframe(
        spark,
        "doc_id bigint, text string, label int",
        make_labelled_documents(8, seed=3),
    )
    scores = unseen_df.select(model.score("text"), loaded_model.score("text")).collect()
    assert all(before == after for before, after in scores)


def test_filters_out_text_with_corrupted_suffix(spark, model):
    rng = random.Random(3)
    clean_prefix = corpus.prose(rng, 30)
    rows = [
        (1, clean_prefix, None),
        (2, clean_prefix + " | ".join(corpus.prose(rng, 3000).split()), None),
    ]
    assert [
        row.doc_id for row in model.keep_good(corpus.documents(spark, rows)).collect()
    ] == [1]


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = corpus.documents(spark, [(1, "some text", None), (2, None, None)])
    constant_model = train_quality_model(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row[0] for row in docs_df.select(constant_model.score("text")).collect()
    ] == [score, score]


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [b"la la, LA", b"", b"la la\nend", b"!"]
    text_indices, features = ngram_indicators(texts)
    for i, text in enumerate(texts):
        assert (
            features[text_indices == i].tolist() == ngram_indicators([text])[1].tolist()
        )


def test_quality_scores_job_is_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert retention_rates[1] >= 0.97 and retention_rates[0] <= 0.1


def test_model_is_independent_of_held_out_labels_and_query_plan(
    spark, data_root, request
):
    data_dir = str(data_root / "sf0.001")
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(is_held_out.cast("int") - F.col("quality"))
    )
    baseline = jobs.train_production_quality_model(docs_df, labels_df)
    request.getfixturevalue("tiny_tasks")
    retrained = jobs.train_production_quality_model(
        docs_df.repartition(3), flipped_labels_df
    )
    assert (
        baseline.weights == retrained.weights
    ).all() and baseline.slope == retrained.slope
