"""Hand-computed cases for the curated tables."""

from datetime import date, datetime

from callmetry.curated import calls, customers, model_metrics
from tests.builders import rows


def test_bucket_upper_bounds_are_inclusive(make):
    costs = [-1.0, 0.001, 0.001001, 0.1, 0.100001, None]
    latencies = [-1.0, 300.0, 300.1, 3000.0, 3000.1, None]
    logs = make.logs(
        *({"cost_usd": c, "latency_ms": t} for c, t in zip(costs, latencies))
    )
    result = rows(calls.enrich_logs(logs), "log_id", "cost_bucket", "latency_tier")
    assert [row[1] for row in result] == [
        "micro",
        "micro",
        "low",
        "medium",
        "high",
        None,
    ]
    assert [row[2] for row in result] == [
        "fast",
        "fast",
        "normal",
        "slow",
        "timeout",
        None,
    ]


def test_enrich_logs_adds_date_parts_and_token_efficiency(make):
    logs = make.logs(
        {
            "timestamp": datetime(2024, 2, 29, 23, 59, 59),
            "output_tokens": 1,
            "total_tokens": 3,
        },
        {"timestamp": datetime(2024, 12, 30), "output_tokens": 0, "total_tokens": 0},
    )
    assert rows(
        calls.enrich_logs(logs), "date", "hour", "week", "month", "token_efficiency"
    ) == [
        (date(2024, 2, 29), 23, 9, 2, 0.3333),
        (date(2024, 12, 30), 0, 1, 12, None),
    ]


def test_pricing_ignores_logged_token_total_and_success_flag(make):
    failed_call = {
        "log_id": "L0",
        "input_tokens": 1000,
        "output_tokens": 500,
        "error_type": "timeout",
    }
    priced = calls.price_calls(
        make.logs(failed_call, failed_call, {"model": "A"}), make.catalog("a")
    )
    assert rows(priced) == [
        ("L0", "a", 1500, 0, 0.045, 1.0),
        ("L00002", "A", 40, 1, None, 1.0),
    ]


def test_daily_metrics_interpolate_p95_and_count_null_success_flag_as_error(make):
    null_metrics = dict.fromkeys(
        ["total_tokens", "latency_ms", "cost_usd", "csat_score"]
    )
    logs = make.logs(
        *({"latency_ms": latency} for latency in (100.0, 200.0, 300.0)),
        {"latency_ms": 400.0, "is_success": 0, "csat_score": 1},
        {"model": "b", "is_success": None, **null_metrics},
        {"model": None},
        {"timestamp": None},
    )
    assert rows(model_metrics.daily_model_metrics(logs)) == [
        (date(2024, 6, 3), "a", 4, 3, 160, 250.0, 385.0, 4.0, 3.25, 25.0),
        (date(2024, 6, 3), "b", 1, 0, 0, None, None, 0.0, None, 100.0),
    ]


def test_customer_usage_keeps_inactive_profiles_and_breaks_ties_by_first_call(make):
    models = [None, None, None, "b", "a", "a", "b"]
    logs = make.logs(
        *({"model": model, "cost_usd": None} for model in models),
        {"customer_id": 2, "cost_usd": 0.3746, "is_success": 0},
        {"customer_id": 9},
    )
    profiles = make.profiles(*({"customer_id": n} for n in (1, 2, 3)))
    columns = (
        "customer_id",
        "total_calls",
        "total_spend_usd",
        "error_rate",
        "favourite_model",
    )
    # Spend is rounded to three decimal places and then to two, so 0.3746 becomes 0.38.
    assert rows(customers.build_customer_usage(logs, profiles), *columns) == [
        (1, 7, 0.0, 0.0, "b"),
        (2, 1, 0.38, 100.0, "a"),
        (3, 0, 0.0, None, None),
    ]
