"""Tests that predictive models beat their baselines on held-out rows without data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when, year

from callmetry.modelling import (
    churn,
    expected_latency,
    failure_risk,
    forecast,
    queries,
    ratings,
)
from callmetry.sources.inputs import read_logs, read_profiles
from tests.builders import offset_from_noon, rows

CUTOFF_TIME = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def calls(large_sample_dir):
    logs = pd.read_parquet(f"{large_sample_dir}/inference_logs.parquet")
    return logs.drop_duplicates("log_id").dropna(subset=["timestamp", "model"])


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_churn_scores_meet_auc_and_calibration_targets_on_holdout(
    spark, large_sample_dir
):
    scored = queries.churn_prediction(spark, large_sample_dir).toPandas()
    holdout = scored[scored.held_out].dropna()
    assert area_under_curve(holdout.is_churned, holdout.churn_probability) > 0.76
    assert holdout.churn_probability.mean() == pytest.approx(
        holdout.is_churned.mean(), abs=0.03
    )


def test_churn_scores_all_customers_and_ignores_holdout_labels(spark, awkward_dir):
    logs = read_logs(spark, awkward_dir)
    profiles = read_profiles(spark, awkward_dir)
    flipped_label = when(col("customer_id") % 5 == 0, 1 - col("is_churned"))
    modified_profiles = profiles.withColumn(
        "is_churned", flipped_label.otherwise(col("is_churned"))
    )
    original_scores, modified_scores = (
        rows(churn.predict_churn_risk(logs, df), "customer_id", "churn_probability")
        for df in (profiles, modified_profiles)
    )
    assert (
        original_scores == modified_scores and len(original_scores) == profiles.count()
    )
    assert all(0 <= probability <= 1 for _, probability in original_scores)


def test_churn_falls_back_to_base_rate_with_single_class(make):
    scored = churn.predict_churn_risk(
        make.logs(), make.profiles({"customer_id": 1}, {"customer_id": 2})
    )
    assert rows(scored, "churn_probability") == [(0.25,), (0.25,)]


def test_failure_risk_meets_auc_and_calibration_targets_on_holdout(
    spark, large_sample_dir
):
    holdout = (
        queries.call_failure_risk(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    assert area_under_curve(1 - holdout.is_success, holdout.failure_probability) > 0.72
    assert holdout.failure_probability.mean() == pytest.approx(
        1 - holdout.is_success.mean(), rel=0.25
    )


def test_failure_risk_has_no_target_or_temporal_leakage(spark, awkward_dir):
    logs = read_logs(spark, awkward_dir)
    profiles = read_profiles(spark, awkward_dir)
    change_time = expr("TIMESTAMP_NTZ '2025-02-01 00:01:00'")
    outcome = {
        "is_success": 0,
        "latency_ms": 9e9,
        "output_tokens": 0,
        "error_type": "timeout",
    }
    modified_logs = logs.withColumns(
        {
            name: when(col("timestamp") >= change_time, value).otherwise(col(name))
            for name, value in outcome.items()
        }
    )
    original_scores, modified_scores = (
        dict(
            rows(
                failure_risk.predict_failure_risk(df, profiles),
                "log_id",
                "failure_probability",
            )
        )
        for df in (logs, modified_logs)
    )
    holdout = logs.where(year("timestamp") >= 2025)
    assert set(original_scores) == {log_id for (log_id,) in rows(holdout, "log_id")}
    assert original_scores != modified_scores and all(
        0 <= score <= 1 for score in original_scores.values()
    )
    for (log_id,) in rows(holdout.where(col("timestamp") <= change_time), "log_id"):
        assert original_scores[log_id] == modified_scores[log_id]


def test_latency_prediction_beats_per_model_median(spark, large_sample_dir, calls):
    holdout = queries.latency_prediction(spark, large_sample_dir).toArrow().to_pandas()
    valid_calls = calls[(calls.is_success == 1) & (calls.latency_ms > 0)]
    assert sorted(holdout.log_id) == sorted(
        valid_calls[valid_calls.timestamp >= CUTOFF_TIME].log_id
    )
    medians = (
        valid_calls[valid_calls.timestamp < CUTOFF_TIME]
        .groupby("model")
        .latency_ms.median()
    )
    baseline_error = (holdout.latency_ms - holdout.model.map(medians)).abs().mean()
    assert (
        holdout.latency_ms - holdout.expected_latency_ms
    ).abs().mean() < 0.7 * baseline_error


def test_latency_prediction_ignores_holdout_labels_and_handles_unseen_inputs(make):
    holdout_call = {"timestamp": CUTOFF_TIME, "latency_ms": 9e9, "output_tokens": None}
    logs = make.logs(
        {"latency_ms": 250.0},
        holdout_call,
        {**holdout_call, "model": "new", "total_tokens": None},
    )
    result = rows(expected_latency.predict_latency(logs), "expected_latency_ms")
    assert result == [(pytest.approx(250),)] * 2


def test_forecast_beats_trailing_four_week_mean(spark, large_sample_dir, calls):
    holdout = queries.daily_volume_forecast(spark, large_sample_dir).toPandas()
    start = pd.Timestamp(holdout.date.min())
    history = calls[
        calls.timestamp.between(start - timedelta(days=28), start, inclusive="left")
    ]
    baseline = holdout.model.map(history.model.value_counts() / 28).fillna(0)
    assert holdout.groupby("model").size().tolist() == [28] * 6
    error = (holdout.actual_calls - holdout.forecast_calls).abs().sum()
    assert error < 0.6 * (holdout.actual_calls - baseline).abs().sum()


def test_forecast_repeats_weekly_pattern_and_ignores_actuals_in_horizon(make):
    history = [
        {"timestamp": offset_from_noon(days=day)}
        for day in range(42)
        for _ in range(day % 7)
    ]
    logs = make.logs(*history, *[{"timestamp": offset_from_noon(days=43)}] * 50)
    result = forecast.forecast_volume(
        logs, make.catalog("a", "idle"), date(2024, 7, 21), 7
    )
    expected = [*range(7), *[0] * 7]
    assert [row[-1] for row in rows(result)] == pytest.approx(expected)


def test_forecast_does_not_extrapolate_single_burst_on_idle_model(make):
    logs = make.logs(
        {},
        *[{"timestamp": offset_from_noon(days=230)}] * 100,
        {"timestamp": offset_from_noon(days=258)},
    )
    result = forecast.forecast_volume(logs, make.catalog("a"))
    assert sum(calls for (calls,) in rows(result, "forecast_calls")) <= 100


def test_recommendations_beat_per_model_mean_rating(spark, large_sample_dir, calls):
    result = (
        queries.model_recommendations(spark, large_sample_dir).toArrow().to_pandas()
    )
    assert (result.groupby("customer_id").recommended.sum() == 1).all()
    rated_calls = calls[(calls.is_success == 1) & calls.csat_score.between(1, 5)]
    means = (
        rated_calls[rated_calls.timestamp < CUTOFF_TIME]
        .groupby("model")
        .csat_score.mean()
    )
    holdout = rated_calls[rated_calls.timestamp >= CUTOFF_TIME].merge(
        result, on=["customer_id", "model"]
    )
    error = np.linalg.norm(holdout.csat_score - holdout.predicted_csat)
    assert error < 0.88 * np.linalg.norm(holdout.csat_score - holdout.model.map(means))


def test_recommendations_cover_untried_models_and_break_ties_by_name(make):
    logs = make.logs(
        {"model": "b"},
        {"customer_id": 2},
        {"customer_id": 3, "model": "c", "timestamp": CUTOFF_TIME},
        {"customer_id": 4, "model": "c", "is_success": 0},
    )
    assert rows(ratings.recommendations(logs, make.catalog("c", "b", "a"))) == [
        (1, "a", 0, 4.0, True),
        (1, "b", 1, 4.0, False),
        (2, "a", 1, 4.0, True),
        (2, "b", 0, 4.0, False),
    ]
