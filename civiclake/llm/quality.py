"""Text quality classification using an SVM with naive Bayes features (NBSVM).

N-gram indicators are scaled by their log-count ratio between good and bad texts, and a linear
hinge-loss model is fitted on them (Wang and Manning, "Baselines and bigrams", ACL 2012) by dual
coordinate descent (Hsieh et al., ICML 2008). Spark counts the n-grams of all labelled texts.
Only the solver, which is sequential, runs on a bounded sample. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName
from civiclake.llm.ngrams import NUM_FEATURES, ngram_indicators
from civiclake.llm.texts import chunk_texts, map_text_chunks, utf8
from civiclake.operators.joins import JoinSide, semi_join
from civiclake.session import run_actions_concurrently
from civiclake.sources.scratch import materialize

MIN_SCORE = 0.7

_FOLDS = 3
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model over scaled, L2-normalised n-gram indicators, with sigmoid calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is good. Null is scored as an empty string."""

        def score_batch(texts: list[bytes]) -> np.ndarray:
            return _sigmoid(
                self.slope * self.margins(_extract_features(texts)) + self.intercept
            )

        return map_text_chunks(text, score_batch, "double")

    def keep_good(
        self,
        documents: DataFrame,
        min_score: float = MIN_SCORE,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``. Identical texts get the same score."""
        return documents.where(self.score(text_column) >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        table = pa.table({name: [value] for name, value in vars(self).items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model for scoring other corpora."""
        params = spark.read.parquet(path).first().asDict()
        vectors = {
            name: np.array(params[name], np.float32) for name in ("ratios", "weights")
        }
        return cls(**params | vectors)

    def margins(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Return the signed distance of each feature row from the decision boundary."""
        return (
            np.array(
                [self.weights[row] @ _scale_features(row, self.ratios) for row in rows]
            )
            + self.bias
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 10_000,
    max_fit_bytes: int = 32 << 20,
    cost: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on the documents that ``labels`` marks, by id, as good (1) or bad (0).

    Log-count ratios use all labelled texts. The hinge-loss model is fitted on a deterministic
    random sample of at most ``max_fit_rows`` distinct labelled texts and ``max_fit_bytes`` bytes;
    no other text is collected to the driver. Scores are calibrated on out-of-fold margins.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate labels count
    once, while duplicate documents count every time. With no bad examples, including for empty
    input, every score is 1; with only bad examples, every score is 0.
    """
    spark = documents.sparkSession
    label = F.col(label_column).try_cast("double")
    valid_labels = JoinSide.of(
        labels.where(label.isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.avg(label).alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    texts_df = documents.select(
        F.col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    if not valid_labels.is_small:
        texts_df = semi_join(texts_df, valid_labels.rows.select("id"))
    labelled_df = texts_df.join(valid_labels.hinted(), "id")
    examples_df = materialize(labelled_df.select("text", F.col("label").cast("int")))
    (counts, texts_per_label), (rows, row_labels) = run_actions_concurrently(
        spark,
        lambda: _compute_class_counts(examples_df),
        lambda: _sample_examples(examples_df, max_fit_rows, max_fit_bytes),
    )
    if not texts_per_label.all():
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, -np.inf if texts_per_label[0] else np.inf)

    out_of_fold_margins = np.zeros(len(rows))
    fold_ids = np.argsort(np.argsort(row_labels, kind="stable")) % _FOLDS
    for fold in range(_FOLDS):
        holdout_idx, train_idx = np.flatnonzero(fold_ids == fold), np.flatnonzero(
            fold_ids != fold
        )
        train_counts = counts.copy()
        for index in holdout_idx:
            train_counts[row_labels[index], rows[index]] -= 1
        model = _fit(
            [rows[index] for index in train_idx],
            row_labels[train_idx],
            train_counts,
            cost,
        )
        out_of_fold_margins[holdout_idx] = model.margins(
            [rows[index] for index in holdout_idx]
        )
    slope, intercept = _fit_platt_scaling(out_of_fold_margins, row_labels)
    return replace(
        _fit(rows, row_labels, counts, cost), slope=slope, intercept=intercept
    )


def _compute_class_counts(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency and the total document count, per label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last column holds the document count.
        counts = np.zeros((2, NUM_FEATURES + 1), np.int64)
        for batch in batches:
            for label, class_counts in enumerate(counts):
                for texts in chunk_texts(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    class_counts[:NUM_FEATURES] += np.bincount(
                        ngram_indicators(texts)[1], minlength=NUM_FEATURES
                    )
                    class_counts[NUM_FEATURES] += len(texts)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
        )

    partial_counts_df = examples_df.mapInArrow(
        count_partition, "feature long, bad long, good long"
    )
    features, *sums = (
        partial_counts_df.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, NUM_FEATURES + 1), np.int64)
    counts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return counts[:, :NUM_FEATURES], counts[:, NUM_FEATURES]


def _sample_examples(
    examples_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels of the lowest-hash distinct examples that fit both limits."""
    size = F.octet_length("text").cast("long").alias("size")
    hashed_df = examples_df.where(size <= max_bytes).withColumn(
        "draw", F.xxhash64("text", "label")
    )
    candidates = (
        hashed_df.select("draw", size)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    if not len(hashes):
        return [], np.zeros(0, int)
    sample = (
        hashed_df.where(F.col("draw") <= int(hashes[-1]))
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    rows = [
        row
        for texts in chunk_texts(sample["text"].combine_chunks())
        for row in _extract_features(texts)
    ]
    return rows, sample["label"].to_numpy()


def _extract_features(texts: list[bytes]) -> list[np.ndarray]:
    text_ids, features = ngram_indicators(texts)
    return np.split(
        features.astype(np.int32), np.searchsorted(text_ids, np.arange(1, len(texts)))
    )


def _scale_features(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[row]
    return values / (np.linalg.norm(values) or 1)


def _fit(
    rows: Sequence[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    """Minimise the hinge loss by dual coordinate descent, one example at a time."""
    smoothed = counts + 1.0
    log_prob_bad, log_prob_good = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios = np.where(counts.any(axis=0), log_prob_good - log_prob_bad, 0).astype(
        np.float32
    )
    vectors = [_scale_features(row, ratios) for row in rows]
    signs = (2 * labels - 1).tolist()

    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for index in rng.permutation(len(rows)).tolist():
            row, vector, sign = rows[index], vectors[index], signs[index]
            gradient = sign * (float(weights.take(row) @ vector) + bias) - 1
            # The bias is the weight of a constant feature, which adds 1 to the squared norm.
            dual = min(
                max(duals[index] - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if step := (dual - duals[index]) * sign:
                weights[row] += step * vector
                bias, duals[index], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method on smoothed labels."""
    num_good = labels.sum()
    targets = np.where(
        labels == 1, (num_good + 1) / (num_good + 2), 1 / (len(labels) - num_good + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Weak L2 regularisation towards a slope of 1 keeps small samples from flattening the scores.
    prior, l2_penalty = np.array([1.0, 0.0]), 0.1
    coefs = prior
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        gradient = inputs.T @ (probs - targets) + l2_penalty * (coefs - prior)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + l2_penalty * np.eye(2)
        coefs = coefs - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return tuple((coefs if coefs[0] > 0 else prior).tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values.astype(np.float64)))
