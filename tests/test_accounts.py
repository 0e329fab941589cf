"""Hand-computed edge cases for the account analyses."""

from datetime import date

from callmetry.accounts import billing, engagement, health, revenue, subscriptions
from tests.builders import offset_from_noon, rows


def test_budget_is_exceeded_only_when_end_of_day_spend_is_strictly_greater(make):
    costs = [(0, 0.1), (0, 0.2), (1, 5.0), (1, -5.0), (2, 0.000001), (3, -0.150001)]
    logs = make.logs(
        *(
            {"timestamp": offset_from_noon(days=day), "cost_usd": cost}
            for day, cost in costs
        )
    )
    result = billing.compute_budget_utilisation(
        logs, make.profiles({"monthly_budget_usd": 0.3})
    )
    assert rows(result) == [(1, date(2024, 6, 1), 0.15, 0.3, 50.0, date(2024, 6, 5))]


def test_revenue_bridge_reconciles_opening_and_closing_revenue(make):
    spend = [(1, 0, 5.0), (1, 1, 7.0), (1, 2, 6.0), (2, 0, 3.0), (2, 2, 4.0)]
    logs = make.logs(
        *(
            {
                "customer_id": c,
                "timestamp": offset_from_noon(days=31 * m),
                "cost_usd": x,
            }
            for c, m, x in spend
        )
    )
    assert rows(revenue.compute_revenue_bridge(logs)) == [
        (date(2024, 6, 1), 0, 8, 0, 0, 0, 0, 8),
        (date(2024, 7, 1), 8, 0, 0, 2, 0, -3, 7),
        (date(2024, 8, 1), 7, 0, 4, 0, -1, 0, 10),
    ]


def test_plan_history_skips_noop_updates_and_leaves_gap_after_delete(make):
    updates = make.updates(
        {"changed_at": offset_from_noon(days=1)},
        {"changed_at": offset_from_noon(days=2), "plan": "overruled"},
        {"changed_at": offset_from_noon(days=2), "plan": None},
        {"changed_at": offset_from_noon(days=3), "is_deleted": 1},
        {"changed_at": offset_from_noon(days=4), "plan": None},
    )
    history = subscriptions.build_plan_history(make.profiles({}), updates)
    assert rows(history, "version", "plan", "valid_from", "valid_to", "is_current") == [
        (1, "starter", None, offset_from_noon(days=2), False),
        (2, None, offset_from_noon(days=2), offset_from_noon(days=3), False),
        (3, None, offset_from_noon(days=4), None, True),
    ]


def test_plan_takes_effect_at_exact_update_timestamp(make):
    updates = make.updates(
        {"plan": "growth"}, {"changed_at": offset_from_noon(hours=1), "is_deleted": 1}
    )
    logs = make.logs(
        *({"timestamp": offset_from_noon(seconds=s)} for s in (-1, 0, 3599, 3600))
    )
    result = subscriptions.compute_spend_by_plan(logs, make.profiles({}), updates)
    assert rows(result, "plan", "calls") == [
        ("growth", 2),
        ("starter", 1),
        ("unknown", 1),
    ]


def test_outreach_window_uses_calendar_days_not_active_days(make):
    scores = {0: 5, 6: 1, 7: 2}
    logs = make.logs(
        *(
            {"timestamp": offset_from_noon(days=d), "csat_score": s}
            for d, s in scores.items()
        )
    )
    result = rows(health.low_csat_outreach(logs), "date", "csat_7d", "needs_outreach")
    assert [row[1:] for row in result] == [(5.0, False), (3.0, False), (1.5, True)]


def test_gap_of_exactly_30_minutes_does_not_end_session(make):
    calls = [(0, "a"), (1799, "b"), (3599, None), (5400, "a")]
    logs = make.logs(
        *(
            {"timestamp": offset_from_noon(seconds=s), "model": model}
            for s, model in calls
        )
    )
    assert rows(
        engagement.sessionize_calls(logs),
        "session_start",
        "session_end",
        "calls",
        "models",
    ) == [
        (offset_from_noon(), offset_from_noon(seconds=3599), 3, 2),
        (offset_from_noon(seconds=5400), offset_from_noon(seconds=5400), 1, 1),
    ]
