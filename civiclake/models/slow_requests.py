"""Predict at intake which requests will be slow to close."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.text import upper_trimmed
from civiclake.functions.times import timestamp_ntz_literal
from civiclake.operators.stacking import union_by_name
from civiclake.plans.current import current_requests
from civiclake.quality.audits import report_metrics
from civiclake.session import run_actions_concurrently
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

MODEL_TABLE = "slow_request_model"
QUALITY_TABLE = "slow_request_quality"
SLOW_AFTER = timedelta(hours=168)

_TEXT_FEATURES = ("request_type", "subrequest_type", "city", "council_district")
_FEATURE_COLUMNS = [f"{name}_trait" for name in (*_TEXT_FEATURES, "quarter")]
# Feature hashing keeps the model size fixed and gives unseen values a weight of zero.
_NUM_HASHED_FEATURES = 1 << 14
_SCORE_BINS = 10_000


def label_requests(requests: DataFrame) -> DataFrame:
    """Return current requests that have an opening time, labelled with ``is_slow``."""
    opened = F.col("date_time_opened")
    closed = F.col("date_time_closed")
    return (
        current_requests(
            requests, *_TEXT_FEATURES, "date_time_opened", "date_time_closed"
        )
        .where(opened.isNotNull())
        .withColumn("is_slow", closed.isNull() | (closed - opened > SLOW_AFTER))
        .drop("date_time_closed")
    )


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the features available at intake.

    Identical examples are first aggregated into weighted rows, so optimiser iterations stay cheap
    regardless of request volume. One null-feature example per class acts as a prior and keeps
    the fit well defined when a class is missing from the data.
    """
    prior = train_df.sparkSession.range(2).select(
        F.col("id").cast("boolean").alias("is_slow")
    )
    weighted = (
        union_by_name([_with_features(train_df), prior])
        .groupBy(*_FEATURE_COLUMNS, F.col("is_slow").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    return regression.fit(_hash_features(materialize(weighted)))


def score(requests: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``slow_probability`` to each request. A closing time is not required."""
    probability = vector_to_array(F.col("probability"))[1]
    scored = model.transform(_hash_features(_with_features(requests)))
    return scored.select(*requests.columns, probability.alias("slow_probability"))


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC (scores binned to four decimals) and the Brier score."""
    error = F.col("slow_probability") - F.col("is_slow").cast("double")
    bins = scored.groupBy(
        F.floor(F.col("slow_probability") * _SCORE_BINS).alias("bin")
    ).agg(
        F.count_if("is_slow").cast("double").alias("slow"),
        F.count_if(~F.col("is_slow")).cast("double").alias("fast"),
        F.sum(error * error).alias("squared_error"),
    )
    positives = F.col("slow")
    negatives = F.col("fast")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    return bins.withColumn("wins", positives * negatives_below).agg(
        F.sum(positives + negatives).cast("long").alias("scored_requests"),
        F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        F.try_divide(F.sum("squared_error"), F.sum(positives + negatives)).alias(
            "brier_score"
        ),
    )


def save_model(model: LogisticRegressionModel, warehouse: Warehouse) -> None:
    """Save the model to a new warehouse folder, then record its path in the model table."""
    folder = f"_models/slow_requests-{uuid.uuid4().hex}"
    model.save((warehouse.folder / folder).path)
    warehouse.replace(MODEL_TABLE, warehouse.spark.sql("SELECT ? AS folder", [folder]))


def load_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the most recently saved model from the warehouse."""
    folder = warehouse.read(MODEL_TABLE).first()["folder"]
    return LogisticRegressionModel.load((warehouse.folder / folder).path)


def train_and_score(
    requests: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Train on requests opened before ``cutoff``, score the rest, and save model and metrics."""
    labelled = materialize(label_requests(requests))
    is_train = F.col("date_time_opened") < timestamp_ntz_literal(cutoff)
    model = train(labelled.where(is_train))
    scored = score(labelled.where(~is_train), model)
    run_actions_concurrently(
        warehouse.spark,
        lambda: save_model(model, warehouse),
        lambda: report_metrics(warehouse, QUALITY_TABLE, quality(scored)),
    )
    return scored.select("request_id", "is_slow", "slow_probability")


def _with_features(requests: DataFrame) -> DataFrame:
    feature_exprs = [
        *map(upper_trimmed, _TEXT_FEATURES),
        F.quarter("date_time_opened").cast("string"),
    ]
    return requests.withColumns(dict(zip(_FEATURE_COLUMNS, feature_exprs)))


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(df)
