"""Test each query against hand-computed results, covering ties, nulls, gaps and year boundaries."""

from datetime import date, datetime

import pytest

from callmetry import schemas
from callmetry.cli import discover_queries
from tests.awkward_data import write_tables
from tests.builders import offset_from_noon, call_rows, catalog_rows, profile_rows, rows

QUERIES = discover_queries()
MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))

# Model a has two calls on the same day in June and one in July; model b has one failed call.
SAMPLE_CALLS = [
    {"csat_score": 5, "latency_ms": 100.0, "cost_usd": 0.0049},
    {"csat_score": None, "latency_ms": 200.0, "cost_usd": 0.01},
    {
        "csat_score": 2,
        "latency_ms": 300.0,
        "timestamp": offset_from_noon(days=30),
        "customer_id": 9,
    },
    {
        "csat_score": 2,
        "model": "b",
        "is_success": 0,
        "customer_id": 2,
        "input_tokens": None,
    },
]
SAMPLE_PROFILES = [{"customer_id": customer_id} for customer_id in (1, 2, 3)]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        name,
        calls=SAMPLE_CALLS,
        profiles=SAMPLE_PROFILES,
        columns=(),
        **table_overrides
    ):
        base_tables = {
            "inference_logs": call_rows(*calls),
            "customer_profiles": profile_rows(*profiles),
        }
        data_dir = write_tables(
            tmp_path,
            {"model_catalog": catalog_rows("a"), **base_tables, **table_overrides},
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows(QUERIES[name](spark, data_dir), *columns)
        ]

    return run_query


def on(month, day=1, year=2024, **overrides):
    return {"timestamp": datetime(year, month, day), **overrides}


# Baseline CSAT scores of 5, 2 and 3.5 become 5, 2.7 and 3.65 in the what-if scenario.
LIFT = 100 * 0.85 / 10.5

EXPECTED_SAMPLE_RESULTS = {
    "usecase_performance": [
        ("qa", "a", 3, 30, 10, 200, 0.3383, 3.5, 1),
        ("qa", "b", 1, None, 10, 100, 1, 2, 0),
    ],
    "usage_by_customer": [
        (1, True, 2, 80, 0.015, 5, 0, "a", "qa"),
        (2, True, 1, 40, 1, 2, 100, "b", "qa"),
        (9, False, 1, 40, 1, 2, 0, "a", "qa"),
    ],
    "csat_trend_by_model": [(JUNE, "a", 5), (JUNE, "b", 2), (JULY, "a", 2)],
    "latency_csat_correlation": [("a", -1, 1), ("b", None, 2)],
    "csat_by_usecase": [("qa", 3.125, 1)],
    "daily_volume": [(date(2024, 6, 3), 3), (date(2024, 7, 3), 1)],
    "csat_whatif_summary": [(3, *(3.5, 11.35 / 3, LIFT) * 2)],
    "table_row_counts": [
        ("dim_customer_usage", 3),
        ("fact_daily_model_metrics", 3),
        ("fact_usecase_performance", 2),
        ("inference_logs", 4),
    ],
    "trend_analysis_job": [
        ("csat_by_usecase", "qa", 3.125),
        ("csat_trend", "2024-06", 4),
        ("csat_trend", "2024-07", 2),
        ("csat_trend_lift", "all", -50),
        ("csat_whatif_summary", "all", LIFT),
        ("error_rate_heatmap", "a|6", 0),
        ("error_rate_heatmap", "a|7", 0),
        ("error_rate_heatmap", "b|6", 100),
        ("error_rate_heatmap", "b|7", 0),
        ("latency_csat_correlation", "a", -1),
        ("latency_csat_correlation", "b", None),
        ("model_leaderboard", "a", 3.5),
        ("model_leaderboard", "b", 2),
        ("top_customers_by_spend", "1", 0.02),
        ("top_customers_by_spend", "2", 1),
        ("top_customers_by_spend", "3", 0),
    ],
    "csat_change_attribution": [
        (JULY, "a", "qa", 1, 0.5, 2, 5, -2.25, 0.375),
        (JULY, "b", "qa", 0, 0.5, None, 2, 0, 0.375),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_SAMPLE_RESULTS)
def test_reports_match_expected_sample_results(result, name):
    assert result(name) == EXPECTED_SAMPLE_RESULTS[name]


def test_dashboard_contains_expected_sample_points(result):
    points = result("dashboard_refresh_job")
    assert len(points) == 6 + 3 + 1 + 103 + 2
    for point in (
        ("leaderboard", "avg_latency_ms", "a", 225),
        ("leaderboard", "cost_k_usd", "a", 0.001015),
        ("csat_trend", "a", "2024-07", 2),
        ("csat_by_usecase", "weighted_csat", "qa", 3.125),
        ("csat_distribution", "lift", "pct", LIFT),
        ("daily_volume", "calls_k", "2024-06-03", 0.003),
    ):
        assert point in points


def test_use_case_chart_breaks_ties_by_name_and_sorts_nulls_last(result):
    scores = {"x": None, "qa": 3, "chat": 3, "z": 1}
    calls = [{"use_case": name, "csat_score": score} for name, score in scores.items()]
    assert result("csat_by_usecase_chart", calls) == [
        ("chat", 3, 2),
        ("qa", 3, 3),
        ("x", None, 4),
        ("z", 1, 1),
    ]


def test_weekly_metrics_use_iso_weeks_across_year_boundary(result):
    calls = [on(12, 29), on(12, 30), on(1, 5, 2025, latency_ms=300.0)]
    columns = ("iso_year", "week", "total_calls", "p95_latency_ms")
    assert result("weekly_model_metrics", calls, columns=columns) == [
        (2024, 52, 1, 100),
        (2025, 1, 2, 290),
    ]


def test_top_20_customers_break_ties_by_lowest_id(result):
    profiles = [{"customer_id": customer_id} for customer_id in range(22)]
    actual = result(
        "top_customers_by_spend",
        [{"customer_id": 21}],
        profiles,
        ("position", "customer_id"),
    )
    assert actual == list(enumerate([21, *range(19)], start=1))


def test_file_audit_classifies_each_line_once(result):
    # Synthetic lines: valid, truncated, missing ID, and invalid date.
    raw_lines = [
        ",".join(schemas.INFERENCE_LOGS.names),
        "",
        "A,2025-03-01 10:00:00" + "," * 11,
        "B,",
    ]
    raw_lines += ["," * 12, "C,2025-02-30 10:00:00" + "," * 11]
    line_rows = [
        {"file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    ]
    timestamp = datetime(2025, 3, 1, 10)
    assert result("log_file_audit", log_csv_lines=line_rows) == [
        ("f", 6, 2, 1, 1, 1, 1, timestamp, timestamp)
    ]


def test_outlier_timestamp_does_not_mark_other_calls_late(result):
    calls = (
        [on(6, 10)] * 5
        + [on(12, 31)]
        + [on(6, 10)] * 24
        + [on(6, 7)]
        + [on(6, 10)] * 20
    )
    assert result("late_call_profile", calls) == [
        (JUNE, 0, 49, 98),
        (JUNE, 3, 1, 100),
        (date(2024, 12, 1), 0, 1, 100),
    ]


def test_duplicate_is_billed_once_and_unknown_model_has_no_list_price(result):
    calls = [{"log_id": "twice"}] * 2 + [
        {"total_tokens": None, "cost_usd": -0.25},
        {"model": None},
    ]
    assert result("monthly_billing_lines", calls) == [
        (1, JUNE, "a", 2, 40, 0.75, 0.0012, 1),
        (1, JUNE, "unknown", 1, 40, 1, 0, 1),
    ]


def test_spend_concentration_preserves_precision_and_breaks_ties_by_id(result):
    costs = [(3, 1e13), (3, 2e-6), (3, -1e13), (2, 1e-6), (1, 1e-6), (None, 9.0)]
    calls = [
        {"customer_id": customer_id, "cost_usd": cost} for customer_id, cost in costs
    ]
    assert result("spend_concentration", calls) == [
        (1, 1e-6, 2, 75),
        (2, 1e-6, 3, 100),
        (3, 2e-6, 1, 50),
    ]


def test_weekly_report_has_no_previous_week_metrics_after_gap(result):
    calls = [
        on(6, 3),
        on(6, 16, csat_score=2),
        on(6, 10, customer_id=9),
        on(6, 24, is_success=0),
    ]
    assert result("weekly_account_report", calls) == [
        (1, date(2024, 6, 3), "a", 1, 0, 1, 4, 0, None, 4),
        (1, date(2024, 6, 10), "a", 1, 0, 1, 2, 1, 4, 3),
        (1, date(2024, 6, 24), "a", 1, 1, 1, 4, 0, None, 4),
    ]


def test_routes_to_best_fast_model_only_when_mean_csat_is_below_threshold(result):
    catalog = catalog_rows("a", x={"avg_latency_ms": 10.0}, y={"avg_latency_ms": 20.0})
    calls = [
        {"csat_score": 3},
        {"customer_id": 2, "csat_score": 3},
        {"customer_id": 2, "model": "y"},
    ]
    actual = result("latency_routing_candidates", calls, model_catalog=catalog)
    assert actual == [(1, "qa", 1, 100, 1, "y", 20, 0.0012)]


def test_csat_and_error_rate_at_thresholds_are_classified_good_and_normal(result):
    boundary_calls = [
        {"csat_score": 3 + n % 2, "is_success": int(n > 0)} for n in range(20)
    ]
    profiles = [
        {"customer_id": n, "is_churned": label}
        for n, label in enumerate([None, 1, 0, 1])
    ]
    assert result(
        "churn_by_experience", [*boundary_calls, {"customer_id": 2}], profiles
    ) == [
        ("starter", "good", "normal", 2, 1, 50),
        ("starter", "none", "none", 1, 1, 100),
    ]


def test_rolling_seven_day_window_drops_customer_on_day_eight(result):
    actual = result(
        "rolling_active_customers", [on(6, 1), on(6, 2, customer_id=2), on(6, 9)]
    )
    expected_counts = [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        *[(0, 2, 2, 0)] * 5,
        (0, 1, 2, 0),
        (1, 1, 2, 0),
    ]
    assert actual == [
        (date(2024, 6, day), *counts)
        for day, counts in enumerate(expected_counts, start=1)
    ]


def test_retention_uses_calendar_months_and_excludes_calls_before_signup_month(result):
    profiles = [{"customer_id": n, "signup_date": date(2024, 12, 31)} for n in (1, 2)]
    calls = [
        on(11, 30),
        on(12),
        on(12, 2, customer_id=2),
        on(1, 1, 2025),
        on(1, 2, 2025),
    ]
    cohort = date(2024, 12, 1)
    assert result("signup_cohort_retention", calls, profiles) == [
        (cohort, 0, 2, 2, 100),
        (cohort, 1, 2, 1, 50),
    ]


def test_usage_trend_counts_inactive_months_as_zero(result):
    calls = [*[on(5, 31)] * 4, on(7, 2, customer_id=2)]
    assert result("customer_usage_trend", calls) == [
        (1, 3, 0, -2, 32),
        (2, 1, 1, None, 0),
    ]


def test_model_migration_breaks_ties_by_first_seen_and_requires_consecutive_months(
    result,
):
    calls = [
        on(5),
        on(6, model="b"),
        on(6),
        on(8),
        on(5, customer_id=2),
        on(6, customer_id=2),
    ]
    assert result("favourite_model_migration", calls) == [
        (JUNE, "a", "a", 1, 50),
        (JUNE, "a", "b", 1, 50),
    ]


def test_cube_distinguishes_null_dimensions_from_subtotals(result):
    actual = result(
        "segment_usage_cube",
        profiles=[{}, {"customer_id": 2, "plan": None}, {"customer_id": 3}],
    )
    assert len(actual) == 12
    assert (5, "all", "starter", "all", 2, 1, 2, 0.0149, 5) in actual
    assert (0, "unknown", "unknown", "unknown", 1, 1, 1, 1, 2) in actual
    assert (7, "all", "all", "all", 3, 2, 3, 1.0149, 3.5) in actual


def test_hours_without_calls_have_null_error_rate(result):
    calls = [
        {"is_success": 0},
        {
            "is_success": None,
            "latency_ms": 300.0,
            "timestamp": offset_from_noon(days=1),
        },
    ]
    expected_by_hour = [
        (2, 1, 50, 290) if hour == 12 else (0, 0, None, None) for hour in range(24)
    ]
    assert result("hourly_error_profile", calls) == [
        ("a", hour, *row) for hour, row in enumerate(expected_by_hour)
    ]


def test_unrecognised_error_type_is_classified_as_other(result):
    errors = [
        {"error_type": error_type}
        for error_type in ("timeout", "timeout", "Timeout", None)
    ]
    assert result("error_type_breakdown", errors) == [
        (JUNE, "a", "other", 1, 25, 1, 1, 4),
        (JUNE, "a", "timeout", 2, 50, 1, 2, 4),
    ]


def test_error_budget_is_exhausted_only_when_exceeded(result):
    calls = [
        on(month, day, is_success=int(day % failure_interval > 0))
        for month, failure_interval in ((5, 20), (6, 9))
        for day in range(1, 21)
    ]
    assert result("error_budget_burn", calls) == [
        (MAY, "a", 20, 1, 100, None),
        (JUNE, "a", 20, 2, 200, date(2024, 6, 18)),
    ]


def test_tier_and_bucket_upper_bounds_are_inclusive(result):
    at_bound = {"latency_ms": 300.0, "cost_usd": 0.001}
    above_bound = {"latency_ms": 300.1, "cost_usd": None}
    assert result(
        "latency_cost_mix", [at_bound] * 3 + [{**above_bound, "total_tokens": 0}]
    ) == [
        ("a", "fast", "micro", 3, 75, 4, 0.25),
        ("a", "normal", "unknown", 1, 25, 4, None),
    ]


def test_tied_models_do_not_dominate_each_other(result):
    calls = [
        {},
        {"model": "b"},
        {"model": "c", "cost_usd": 2.0},
        {"model": "preview", "csat_score": 5},
    ]
    columns = ("model", "beaten_by", "on_frontier")
    catalog = catalog_rows("a", "b", "c")
    actual = result("model_frontier", calls, columns=columns, model_catalog=catalog)
    assert actual == [("a", 0, True), ("b", 0, True), ("c", 2, False)]


def test_anomaly_requires_seven_days_of_history_and_z_score_above_three(result):
    history = [90.0, 110.0] * 3 + [100.0]
    calls = [
        on(6, day, model=model, latency_ms=latency)
        for model, latest_latency in (("a", 129.0), ("b", 131.0))
        for day, latency in enumerate([*history, latest_latency], start=1)
    ]
    columns = (
        "is_anomaly",
        "model",
        "date",
        "history_days",
        "history_mean",
        "history_stddev",
    )
    *_, normal_row, anomalous_row = result(
        "daily_metric_anomalies", calls, columns=columns
    )
    assert anomalous_row == (True, "b", date(2024, 6, 8), 7, 100, 10)
    assert normal_row == (False, "b", date(2024, 6, 8), 7, 4, 0)


def test_hotspot_requires_minimum_lift_over_every_parent_segment(result):
    # Model b fails 30 of 50 calls, exactly 1.5 times the overall failure rate of 40 in 100.
    calls = [
        {"model": model, "is_success": int(n >= failure_count), "customer_id": None}
        for model, failure_count in (("b", 30), (None, 10))
        for n in range(50)
    ]
    actual = result("failure_hotspots", [*calls, {"is_success": None}])
    assert actual == [("model", "all", "b", "all", "all", "all", "all", 50, 30, 60, 40)]


def test_drift_reports_first_max_cdf_distance_between_consecutive_months(result):
    null_metrics = dict.fromkeys(
        ["input_tokens", "output_tokens", "cost_usd", "csat_score"]
    )
    latencies = {5: [1, 3], 6: [2, 4] * 3, 7: [9] * 6, 9: [1]}
    calls = [
        on(month, latency_ms=float(x), **null_metrics)
        for month in latencies
        for x in latencies[month]
    ]
    assert result("model_drift", calls) == [
        (JUNE, "a", "latency_ms", 6, 2, 0.5, 1, False),
        (JULY, "a", "latency_ms", 6, 6, 1, 4, True),
    ]
