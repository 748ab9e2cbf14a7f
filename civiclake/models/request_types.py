"""Suggest the main category of requests that lack one.

The model is a table of rules, each giving the most frequent category for a context (a combination
of feature values). Prediction backs off to the most specific context with enough training examples.
Training is one aggregation, scoring is a few lookups, and the rules can be read and edited by hand.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import is_not_blank, upper_trimmed
from civiclake.functions.times import timestamp_ntz_literal
from civiclake.plans.current import current_requests
from civiclake.quality.audits import report_metrics
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

MODEL_TABLE = "request_type_rules"
QUALITY_TABLE = "request_type_quality"

# (feature columns, minimum training examples), ordered from most to least specific.
_BACKOFF_LEVELS = (
    (("subtype", "month"), 50),
    (("subtype",), 1),
    (("month",), 50),
    ((), 1),
)


def label_requests(requests: DataFrame) -> DataFrame:
    """Label current requests with ``actual_type``, null if blank or equal to the subtype."""
    has_valid_type = is_not_blank("request_type") & ~F.expr(
        "request_type <=> subrequest_type"
    )
    return current_requests(
        requests, "request_type", "subrequest_type", "date_time_opened"
    ).select(
        "request_id",
        "subrequest_type",
        "date_time_opened",
        F.when(has_valid_type, upper_trimmed("request_type")).alias("actual_type"),
    )


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``actual_type`` for each context with enough training examples."""
    contexts = [
        F.struct(
            _context_key(feature_cols).alias("context"),
            F.lit(min_examples).alias("needed"),
        )
        for feature_cols, min_examples in _BACKOFF_LEVELS
    ]
    most_frequent = F.min(F.struct((-F.col("votes")).alias("rank"), "actual_type"))
    return (
        _with_features(train_df)
        .groupBy("subtype", "month", "actual_type")
        .count()
        .select(F.inline(F.array(*contexts)), "actual_type", "count")
        .groupBy("context", "needed", "actual_type")
        .agg(F.sum("count").alias("votes"))
        .groupBy("context", "needed")
        .agg(
            most_frequent["actual_type"].alias("request_type"),
            F.sum("votes").alias("examples"),
        )
        .where(F.col("examples") >= F.col("needed"))
        .drop("needed")
    )


def apply_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_type``, which is null only if ``rules`` is empty."""
    scored = _with_features(requests)
    prediction_cols = []
    for level, (feature_cols, _) in enumerate(_BACKOFF_LEVELS):
        prediction_cols.append(f"_answer_{level}")
        lookup_df = rules.select(
            "context", F.col("request_type").alias(prediction_cols[-1])
        )
        if feature_cols:
            scored = scored.withColumn("context", _context_key(feature_cols)).join(
                lookup_df, "context", "left"
            )
        else:
            default_rule = lookup_df.where(
                F.col("context") == _context_key(feature_cols)
            ).drop("context")
            scored = scored.withColumn(prediction_cols[-1], default_rule.scalar())
    return scored.select(
        *requests.columns, F.coalesce(*prediction_cols).alias("predicted_type")
    )


def train_and_score(
    requests: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Train on labelled requests opened before ``cutoff`` and predict a type for all others.

    Writes the rules and their accuracy on the held-out labelled requests to the warehouse.
    """
    labelled = materialize(label_requests(requests))
    is_train = F.col("actual_type").isNotNull() & (
        F.col("date_time_opened") < timestamp_ntz_literal(cutoff)
    )
    rules = warehouse.publish(MODEL_TABLE, learn_rules(labelled.where(is_train)))
    scored = apply_rules(labelled.where(~is_train.eqNullSafe(True)), rules)
    is_correct = (F.col("predicted_type") == F.col("actual_type")).cast("int")
    metrics = scored.agg(
        F.count("actual_type").alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
    report_metrics(warehouse, QUALITY_TABLE, metrics)
    return scored.select("request_id", "actual_type", "predicted_type")


def _with_features(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "subtype": F.coalesce(upper_trimmed("subrequest_type"), F.lit("")),
            "month": F.coalesce(F.month("date_time_opened").cast("string"), F.lit("")),
        }
    )


def _context_key(feature_cols: tuple[str, ...]) -> Column:
    """Build a human-readable join key such as ``month=3;subtype=POTHOLE``."""
    return F.concat_ws(
        ";", *[F.concat(F.lit(f"{name}="), name) for name in sorted(feature_cols)]
    )
