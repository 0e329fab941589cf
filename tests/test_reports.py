"""Tests for reports against hand-computed values, and for output file ordering and layout."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from callmetry.reports import publishing, rankings, trends, whatif
from callmetry.schemas import DAILY_METRICS
from tests.builders import rows


@pytest.fixture
def daily(make):
    defaults = {
        "date": date(2024, 1, 1),
        "model": "a",
        "total_calls": 1,
        "error_rate_pct": 0.0,
    }
    return lambda *facts: make.table(
        DAILY_METRICS, [{**defaults, **fact} for fact in facts]
    )


def read_report_lines(folder):
    return [
        line
        for part in sorted(folder.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_leaderboard_weights_days_equally_and_trend_weights_by_calls(daily):
    facts = daily(
        {"avg_csat": 5.0}, {"date": date(2024, 1, 2), "total_calls": 3, "avg_csat": 3.0}
    )
    assert rows(rankings.model_leaderboard(facts), "avg_csat") == [(4.0,)]
    assert rows(trends.csat_trend(facts)) == [("2024-01", 3.5)]


def test_leaderboard_file_is_sorted_by_csat_descending_then_name(
    daily, tmp_path, as_on_a_cluster
):
    scores = {"unrated": None, "b": 4.0004, "a": 4.0001, "best": 4.5, "worst": 1.0}
    facts = daily(
        *({"model": model, "avg_csat": score} for model, score in scores.items())
    )
    publishing.publish_model_leaderboard(facts, str(tmp_path))
    first_column = [
        line.split(",")[0] for line in read_report_lines(tmp_path / "model_leaderboard")
    ]
    assert first_column == ["model", "best", "a", "b", "worst", "unrated"]

    chart = rankings.model_leaderboard(facts, rank_before_rounding=True)
    assert [row.model for row in chart.collect()] == [
        "best",
        "b",
        "a",
        "worst",
        "unrated",
    ]


def test_trend_file_is_sorted_by_month_and_lift_compares_first_and_last(
    daily, tmp_path
):
    scores = {date(2025, 1, 9): 5.0, date(2024, 2, 1): 4.0, date(2024, 11, 5): 3.0}
    facts = daily(*({"date": day, "avg_csat": score} for day, score in scores.items()))
    trend = publishing.publish_csat_trend(facts, str(tmp_path))
    expected = ["month,weighted_csat", "2024-02,4.0", "2024-11,3.0", "2025-01,5.0"]
    assert read_report_lines(Path(tmp_path, "csat_trend")) == expected
    assert rows(trends.csat_trend_lift(trend)) == [
        ("2024-02", "2025-01", 4.0, 5.0, 25.0)
    ]


def test_heatmap_file_merges_years_and_has_only_months_with_facts(daily, tmp_path):
    facts = daily(
        {"model": "b", "date": date(2024, 10, 1), "error_rate_pct": 5.0},
        {"error_rate_pct": 10.0},
        {"date": date(2025, 1, 1), "error_rate_pct": 20.0},
    )
    publishing.publish_error_rate_heatmap(facts, str(tmp_path))
    expected = ["model,1,10", "a,15.0,0.0", "b,0.0,5.0"]
    assert read_report_lines(tmp_path / "error_rate_heatmap") == expected


def test_whatif_applies_each_uplift_and_caps_score(make):
    cases = [
        (None, None, 3.65, 4.29),
        (0.0, 0.0, 0.45, None),
        (3.0, 0.0, 3.45, 15.0),
        (3.0, 10.0, 3.7, 23.33),
        (3.5, 5.0, 3.65, 4.29),
        (4.0, 6.0, 4.4, 10.0),
        (4.9, 0.0, 5.0, 2.04),
    ]
    customers = make.frame(
        "avg_csat double, error_rate double", [case[:2] for case in cases]
    )
    assert rows(whatif.score_customers(customers).drop("baseline_csat")) == cases


def test_whatif_accepts_table_without_error_rates(make):
    scores = whatif.score_customers(make.frame("avg_csat double", [(4.0,)]))
    assert rows(scores) == [(4.0, 4.0, 4.15, 3.75)]


def test_lift_interval_matches_bootstrap(make):
    rng = np.random.default_rng(2)
    baseline = rng.uniform(2, 5, 400)
    improved = np.minimum(baseline + np.where(baseline < 3.5, 0.45, 0.15), 5)
    values = [("large", *pair) for pair in zip(baseline, improved, strict=True)]
    values += (
        [(None, 4.0, 5.0)] * 29 + [("same", 4.0, 5.0)] * 30 + [("zero", 0.0, 1.0)] * 30
    )
    scores = make.frame(
        "plan string, baseline_csat double, improved_csat double", values
    )
    large_plan, *other_plans = rows(whatif.lift_interval(scores))

    resample_idx = rng.integers(400, size=(10_000, 400))
    lifts = (
        improved[resample_idx].mean(axis=1) / baseline[resample_idx].mean(axis=1) - 1
    ) * 100
    assert large_plan[3:] == pytest.approx(
        np.percentile(lifts, [2.5, 97.5]), abs=0.1 * lifts.std()
    )
    assert other_plans == [
        ("same", 30, 25.0, 25.0, 25.0),
        ("unknown", 29, 25.0, None, None),
        ("zero", 30, None, None, None),
    ]
