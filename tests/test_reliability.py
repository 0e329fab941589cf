"""Boundary tests for the reliability analyses, with hand-computed expected values."""

from datetime import date

from callmetry.operators.deduplication import ROWS_PER_TASK
from callmetry.reliability import capacity, errors, latency
from tests.builders import offset_from_noon, rows
from tests.comparison import shuffled_rows


def test_only_next_call_within_one_minute_counts_as_retry(make):
    calls = [(0, "a", 0), (0, "a", 0), (60, "b", 1), (200, "a", 0), (261, "a", 1)]
    logs = make.logs(
        *(
            {"timestamp": offset_from_noon(seconds=s), "model": m, "is_success": ok}
            for s, m, ok in calls
        )
    )
    assert rows(errors.summarize_retry_outcomes(logs).drop("error_reduction_pct")) == [
        ("a", 3, 1, 0, 1, 1)
    ]


def test_incident_spans_midnight_and_ends_at_hour_without_calls(make):
    logs = make.logs(
        *(
            {
                "timestamp": offset_from_noon(hours=hour),
                "customer_id": hour // 13,
                "is_success": int(n > 0),
            }
            for hour in (11, 12, 14)
            for n in range(5)
        )
    )
    assert rows(errors.detect_error_incidents(logs)) == [
        ("a", offset_from_noon(hours=11), offset_from_noon(hours=13), 10, 2, 1),
        ("a", offset_from_noon(hours=14), offset_from_noon(hours=15), 5, 1, 1),
    ]


def test_concurrency_includes_calls_from_earlier_days_and_treats_end_time_as_exclusive(
    make,
):
    calls = [
        (-86400, 1e300),
        (0, 1000.0),
        (1, 1000.1),
        (2, 1.0),
        (2, 0.0),
        (9, 1.0),
        (9, 1.0),
    ]
    logs = make.logs(
        *(
            {"timestamp": offset_from_noon(seconds=s), "latency_ms": ms}
            for s, ms in calls
        )
    )
    assert rows(capacity.compute_peak_concurrency(logs)) == [
        (date(2024, 6, 2), "a", 1, 1, offset_from_noon(days=-1)),
        (date(2024, 6, 3), "a", 5, 3, offset_from_noon(seconds=2)),
    ]


def test_call_at_p95_is_not_slow(make):
    logs = make.logs(
        *({"latency_ms": float(n)} for n in range(21)), *[{"model": "b"}] * 30
    )
    assert rows(latency.find_slow_calls(logs), "latency_ms", "p95_latency_ms") == [
        (20.0, 19.0)
    ]


def test_concurrency_bounds_shuffle_rows_per_task_despite_bursts(spark, make, settings):
    settings(ROWS_PER_TASK, "200")
    steady = [{"timestamp": offset_from_noon(seconds=10 * n)} for n in range(4000)]
    burst = [{"timestamp": offset_from_noon(seconds=50)}] * 2000
    duplicates = [{"log_id": "flood", "timestamp": offset_from_noon(seconds=50)}] * 2000
    with shuffled_rows(spark) as rows_per_task:
        result = rows(
            capacity.compute_peak_concurrency(make.logs(*steady, *burst, *duplicates))
        )
    assert result == [(date(2024, 6, 3), "a", 6001, 2002, offset_from_noon(seconds=50))]
    assert max(rows_per_task) < 1500
