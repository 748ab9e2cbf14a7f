"""Model tests: holdout metrics on sample data, data leakage, and sparse or edge-case input."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.jobs import models
from civiclake.models import appraisals, forecast, request_types, slow_requests, zones
from civiclake.sources.inputs import read_parcels, read_requests
from tests.builders import make_dataframe, parcel, request
from tests.comparison import assert_rows_equal

CUTOFF = date(2025, 7, 1)
BEFORE = datetime(2025, 6, 30)
AFTER = datetime(2025, 7, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_appraisal_estimates_beat_median_baseline(spark, data_dir, warehouse):
    predictions = models.estimate_appraisals(
        spark, data_dir, warehouse.folder.path
    ).toPandas()
    assert (
        predictions.parcel_id.is_unique
        and np.isfinite(np.log(predictions.predicted_value)).all()
    )
    labelled = predictions.dropna()
    error = np.log(labelled.predicted_value / labelled.actual_value).abs().median()
    assert (
        error
        <= 0.7
        * np.log(labelled.actual_value.median() / labelled.actual_value).abs().median()
    )
    report = warehouse.read(appraisals.QUALITY_TABLE).first()
    assert report.held_out == len(
        labelled
    ) and report.median_log_error == pytest.approx(error, 0.01)


def test_appraisal_estimate_has_no_target_leakage(spark, sample_dir):
    def estimate(value: float | None) -> float:
        target_df = make_dataframe(
            spark, "parcel_records", [parcel("own", total_appraised_value=value)]
        )
        estimates_df = appraisals.cross_fitted_estimates(
            read_parcels(spark, sample_dir).union(target_df)
        )
        return estimates_df.where("parcel_id = 'own'").first().predicted_value

    assert estimate(1e12) == pytest.approx(estimate(None), rel=1e-9)


@pytest.mark.parametrize("values", [[None, 0.0], [5.0, None], [5.0] * 9])
def test_estimates_require_only_one_appraised_parcel(spark, values):
    rows = [
        parcel(str(n), total_appraised_value=value) for n, value in enumerate(values)
    ]
    for row in appraisals.cross_fitted_estimates(
        make_dataframe(spark, "parcel_records", rows)
    ).collect():
        assert (
            0 < row.predicted_value < math.inf
            if any(values)
            else row.predicted_value is None
        )


def test_slow_request_model_meets_auc_threshold(spark, data_dir, warehouse):
    predictions = models.predict_slow_requests(
        spark, data_dir, warehouse.folder.path
    ).toPandas()
    num_slow = predictions.is_slow.sum()
    num_fast = (~predictions.is_slow).sum()
    slow_ranks = predictions.slow_probability.rank()[predictions.is_slow]
    auc = (slow_ranks.sum() - num_slow * (num_slow + 1) / 2) / (num_slow * num_fast)
    assert auc >= 0.75 and predictions.request_id.is_unique
    report = warehouse.read(slow_requests.QUALITY_TABLE).first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.001)


def test_saved_model_scores_requests_without_close_times(spark, sample_dir, warehouse):
    requests_df = read_requests(spark, sample_dir)
    scored_df = slow_requests.train_and_score(requests_df, warehouse, CUTOFF).drop(
        "is_slow"
    )
    unlabelled_df = slow_requests.label_requests(requests_df).drop("is_slow")
    rescored_df = slow_requests.score(
        unlabelled_df, slow_requests.load_model(warehouse)
    )
    assert_rows_equal(
        rescored_df.join(scored_df, "request_id", "left_semi").select(
            scored_df.columns
        ),
        scored_df,
    )


@pytest.mark.parametrize("examples", [0, 3])
def test_slow_labels_and_probabilities_with_little_training_data(
    spark, warehouse, examples
):
    week = timedelta(hours=168)
    close_times = {
        "a week": AFTER + week,
        "longer": AFTER + week + timedelta(0, 0, 1),
        "open": None,
    }
    rows = [request(f"old {n}", date_time_opened=BEFORE) for n in range(examples)]
    rows += [
        request(k, date_time_opened=AFTER, date_time_closed=v)
        for k, v in close_times.items()
    ]
    rows += [request("undated")]
    scored_df = slow_requests.train_and_score(
        make_dataframe(spark, "request_records", rows), warehouse, CUTOFF
    )
    valid_df = scored_df.where(F.col("slow_probability").between(0, 1)).drop(
        "slow_probability"
    )
    assert_rows_equal(valid_df, [("a week", False), ("longer", True), ("open", True)])


def test_request_type_classifier_meets_accuracy_threshold(spark, data_dir, warehouse):
    predictions = models.classify_request_type(
        spark, data_dir, warehouse.folder.path
    ).toPandas()
    assert predictions.request_id.is_unique and predictions.predicted_type.notna().all()
    labelled = predictions.dropna()
    accuracy = (labelled.actual_type == labelled.predicted_type).mean()
    assert accuracy >= 0.65
    assert_rows_equal(
        warehouse.read(request_types.QUALITY_TABLE), [(len(labelled), float(accuracy))]
    )


def test_unseen_subtypes_fall_back_to_majority_class(spark, warehouse):
    def make_typed_request(request_id, request_type, subtype, opened_at):
        fields = {"request_type": request_type, "subrequest_type": subtype}
        return request(request_id, date_time_opened=opened_at, **fields)

    rows = [
        make_typed_request("example 1", " roads", "Pothole", BEFORE),
        make_typed_request("example 2", "Waste", "Cart", BEFORE),
        make_typed_request("example 3", "Waste", "Bin", BEFORE),
        make_typed_request("copied", "Pothole", "Pothole", BEFORE),
        make_typed_request("recent", "Trees", "Limb", AFTER),
        make_typed_request("undated", "Roads", None, None),
    ]
    scored_df = request_types.train_and_score(
        make_dataframe(spark, "request_records", rows), warehouse, CUTOFF
    )
    expected = [("copied", None, "ROADS"), ("recent", "TREES", "WASTE")]
    assert_rows_equal(scored_df, [*expected, ("undated", "ROADS", "WASTE")])


@pytest.mark.parametrize(
    "first_day", [date(2025, 10, 1), date(2025, 4, 1), date(2024, 9, 1)]
)
def test_forecast_error_against_flat_baseline(spark, data_dir, first_day):
    predictions = models.forecast_daily_requests(
        spark, data_dir, first_day=first_day
    ).toPandas()
    assert (predictions.groupby("city").forecast_date.nunique() == 28).all()
    error = ((predictions.predicted_requests - predictions.actual_requests) ** 2).sum()
    baseline_error = (
        (predictions.baseline_requests - predictions.actual_requests) ** 2
    ).sum()
    assert error < baseline_error * (
        1 if predictions.actual_requests.sum() >= 1000 else 1.2
    )


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    def make_dated_request(request_id: str, city: str, offset_days: int) -> dict:
        return request(
            request_id, city=city, date_time_opened=AFTER + timedelta(offset_days)
        )

    rows = [
        make_dated_request(f"{week} {n}", "Alder", -7 * week)
        for week in range(1, 5)
        for n in range(7)
    ]
    rows += [
        make_dated_request("later", "Alder", 1),
        make_dated_request("new city", "Birch", 1),
    ]
    rows += [make_dated_request("long ago", "Cedar", -999)]
    forecast_df = forecast.forecast(
        make_dataframe(spark, "request_records", rows), CUTOFF, days=2
    )
    assert_rows_equal(
        forecast_df,
        [
            ("ALDER", date(2025, 7, 1), 0, 1.0, 7.0),
            ("ALDER", date(2025, 7, 2), 1, 1.0, 0.0),
            ("CEDAR", date(2025, 7, 1), 0, 0.0, 0.0),
            ("CEDAR", date(2025, 7, 2), 0, 0.0, 0.0),
        ],
    )


def test_zone_clusters_are_compact_and_converged(spark, data_dir, warehouse):
    assignments_df = models.service_zones(spark, data_dir, warehouse.folder.path)
    geolocated_df = zones.get_geolocated_requests(read_requests(spark, data_dir))
    rows = assignments_df.join(geolocated_df, "request_id", "full").toPandas()
    scale = np.array([1, zones.LONGITUDE_SCALE])
    points = rows[["latitude", "longitude"]].to_numpy() * scale
    stored_centroids = warehouse.read(zones.CENTRES_TABLE).orderBy("zone").toPandas()
    centroids = (
        stored_centroids[["centre_latitude", "centre_longitude"]].to_numpy() * scale
    )

    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert sorted(set(rows.zone)) == list(range(12))
    assert np.allclose(
        distances[np.arange(len(rows)), rows.zone], distances.min(axis=1)
    )
    for zone, centroid in enumerate(centroids):
        assert np.linalg.norm(points[rows.zone == zone].mean(axis=0) - centroid) <= 0.02
    assert (distances.min(axis=1) ** 2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("positions", [1, 12, 13])
def test_zone_count_is_capped_by_distinct_positions(spark, warehouse, positions):
    rows = [
        request(str(n), latitude=10.0 + n * n / 9, longitude=5.0)
        for n in range(positions)
    ]
    rows += [request(f"crowd {n}", latitude=10.0, longitude=5.0) for n in range(500)]
    assignments_df = zones.assign_zones(
        make_dataframe(spark, "request_records", rows), warehouse, 12, seed=0
    )
    assert_rows_equal(
        assignments_df.select("zone").distinct(),
        [(zone,) for zone in range(min(positions, 12))],
    )


def test_models_return_valid_predictions_for_edge_cases(spark, awkward_dir):
    predicates_by_job = {
        models.estimate_appraisals: "predicted_value BETWEEN 1e-9 AND 1e99",
        models.predict_slow_requests: "slow_probability BETWEEN 0 AND 1",
        models.classify_request_type: "predicted_type <> ''",
        models.forecast_daily_requests: "predicted_requests BETWEEN 0 AND 1e9",
        models.service_zones: "zone BETWEEN 0 AND 11",
    }
    for job, predicate in predicates_by_job.items():
        assert_rows_equal(
            job(spark, awkward_dir).selectExpr(predicate).distinct(), [(True,)]
        )
