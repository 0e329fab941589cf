"""Tests that fitted estimates match brute-force solutions or recover known synthetic effects."""

import random
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from callmetry.modelling import causal, queries, ratings, segments, unusual_behaviour
from callmetry.operators.deduplication import ROWS_PER_TASK
from callmetry.schemas import ACCOUNT_REVIEWS, USE_CASES
from callmetry.sources.inputs import read_logs, read_profiles
from tests.awkward_data import CATALOG
from tests.builders import offset_from_noon, rows
from tests.comparison import shuffled_rows


@pytest.fixture(scope="module")
def rated(awkward_dir):
    logs = pd.read_parquet(f"{awkward_dir}/inference_logs.parquet").drop_duplicates(
        "log_id"
    )
    return logs[
        logs.csat_score.between(1, 5) & logs.model.isin(m["model"] for m in CATALOG)
    ]


@pytest.fixture
def catalog(make):
    return make.catalog(
        "slow", "good", x={"avg_latency_ms": 1.0}, y={"avg_latency_ms": 2.0}
    )


def test_adjusted_scores_match_full_ridge_regression(spark, awkward_dir, rated):
    rated = rated.dropna(subset="customer_id")
    model_dummies = pd.get_dummies(rated.model)
    customer_dummies = pd.get_dummies(rated.customer_id)
    design = np.c_[model_dummies, customer_dummies].astype(float)
    penalty = np.diag([0] * model_dummies.shape[1] + [5] * customer_dummies.shape[1])
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ rated.csat_score
    )
    assert rows(queries.adjusted_model_csat(spark, awkward_dir)) == [
        (
            model,
            len(scores),
            pytest.approx(scores.mean()),
            pytest.approx(coefficient, abs=1e-10),
        )
        for (model, scores), coefficient in zip(
            rated.groupby("model").csat_score, coefficients
        )
    ]


def test_strengths_make_expected_points_equal_actual_points(spark, awkward_dir, rated):
    result = (
        queries.model_preference_ranking(spark, awkward_dir)
        .toPandas()
        .set_index("model")
    )
    means = rated.groupby(["customer_id", "model"]).csat_score.mean().unstack()
    totals = pd.DataFrame(0.0, result.index, ["matches", "points", "surplus"])
    for model, opponent in permutations(means.columns, 2):
        points = (np.sign(means[model] - means[opponent]).dropna() + 1) / 2
        win_prob = result.strength[model] / (
            result.strength[model] + result.strength[opponent]
        )
        residual = points.sum() + 0.5 - (len(points) + 1) * win_prob
        totals.loc[model] += [len(points), points.sum(), residual]
    assert (
        result[["matches", "points"]].values.tolist() == totals.values[:, :2].tolist()
    )
    assert totals.surplus.abs().max() < 1e-9 and result.strength.sum() == pytest.approx(
        1
    )


def test_ratings_scale_to_catalog_of_1500_models(make):
    # A cycle of pairwise comparisons: every model wins one with a 5 and loses one with a 3.
    names = [f"m{n:04}" for n in range(1500)]
    cyclic_ratings = [
        {"customer_id": n, "model": names[n - is_loser], "csat_score": 5 - 2 * is_loser}
        for n in range(1500)
        for is_loser in (0, 1)
    ]
    logs = make.logs(*cyclic_ratings)
    catalog = make.catalog(*names)
    assert rows(ratings.adjusted_csat(logs, catalog)) == [
        (name, 2, 4, pytest.approx(4)) for name in names
    ]
    equal_strength = pytest.approx(1 / 1500)
    assert rows(ratings.preference_ranking(logs, catalog)) == [
        (name, 2, 1, equal_strength) for name in names
    ]
    two_customer_logs = logs.withColumn("customer_id", logs["customer_id"] % 2)
    assert ratings.recommendations(two_customer_logs, catalog).count() == 3000


def test_returns_no_rows_without_ratings(make, catalog):
    for fit in (
        ratings.adjusted_csat,
        ratings.preference_ranking,
        ratings.recommendations,
    ):
        assert rows(fit(make.logs({"csat_score": None}), catalog)) == []


def test_bradley_terry_converges_on_extremely_imbalanced_outcomes():
    points = np.triu(np.full((6, 6), 1e9), 1) + 0.5 * (1 - np.eye(6))
    strength = ratings.fit_bradley_terry(points)
    win_prob = strength[:, None] / (strength[:, None] + strength[None, :])
    assert (points * win_prob.T).sum(axis=1) == pytest.approx(
        (points.T * win_prob).sum(axis=1)
    )


def test_csat_regression_matches_numpy(spark, awkward_dir, rated):
    valid_calls = rated[rated.is_success.isin([0, 1])].dropna(
        subset=["latency_ms", "total_tokens"]
    )
    result = rows(queries.csat_driver_regression(spark, awkward_dir))
    for row, (model, calls) in zip(result, valid_calls.groupby("model"), strict=True):
        features = [
            calls.latency_ms / 1000,
            1 - calls.is_success,
            calls.total_tokens / 1000,
        ]
        design = np.column_stack([np.ones(len(calls)), *features])
        coefficients, _, rank, _ = np.linalg.lstsq(design, calls.csat_score)
        assert row[:2] == (model, len(calls))
        assert row[2:6] == (
            pytest.approx(coefficients, abs=1e-8) if rank == 4 else (None,) * 4
        )


def test_segment_clustering_converges_and_explains_most_variance(spark, sample_dir):
    logs = pd.read_parquet(f"{sample_dir}/inference_logs.parquet").drop_duplicates(
        "log_id"
    )
    valid_calls = logs[logs.use_case.isin(USE_CASES)]
    points = pd.crosstab(
        valid_calls.customer_id, valid_calls.use_case, normalize="index"
    ).to_numpy()
    result = (
        queries.customer_segments(spark, sample_dir)
        .toPandas()
        .sort_values("customer_id")
    )

    centroids = np.array([points[result.segment == n].mean(axis=0) for n in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=0.005)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_points", [2, 5])
def test_up_to_k_distinct_points_get_separate_segments(make, distinct_points):
    # One distant point with many duplicates, and a few that differ by a single call.
    distant_point_calls = [{"customer_id": -n, "use_case": "chat"} for n in range(50)]
    nearby_point_calls = [
        {"customer_id": n, "use_case": "qa" if call >= n else "code_gen"}
        for n in range(1, distinct_points)
        for call in range(300)
    ]
    result = rows(
        segments.segment_customers(
            make.logs(*distant_point_calls, *nearby_point_calls)
        ),
        "segment",
        "distance",
    )
    assert {segment for segment, _ in result} == set(range(distinct_points))
    assert max(distance for _, distance in result) < 1e-9


def test_true_effects_are_recovered_despite_confounding(make, catalog):
    """Lenient customers mostly use the slow model, which masks the higher ratings of fast calls."""
    rng, calls = random.Random(4), []
    for customer in range(60):
        is_lenient = customer % 2
        for n in range(40):
            model = (
                "slow"
                if rng.random() < (0.9 if is_lenient else 0.1)
                else rng.choice("xy")
            )
            is_success = n % 10 != 0
            uplift = model != "slow" and rng.random() < 0.5
            calls.append(
                {
                    "customer_id": customer,
                    "timestamp": offset_from_noon(seconds=10 * n),
                    "model": model,
                    "latency_ms": 900.0 if model == "slow" else 100.0,
                    "is_success": int(is_success),
                    "csat_score": 1 + is_lenient + uplift + 2 * is_success,
                }
            )
    csat_by_latency = pd.DataFrame(calls).groupby("latency_ms").csat_score.mean()
    assert csat_by_latency[100.0] < csat_by_latency[900.0]

    invalid_calls = [
        {"customer_id": None},
        {"csat_score": 10},
        {"timestamp": None},
        {"is_success": None},
    ]
    profiles = make.profiles(*({"customer_id": customer} for customer in range(60)))
    result = causal.estimate_intervention_effects(
        make.logs(*calls, *invalid_calls), profiles, catalog
    ).toPandas()
    overall = result[result.plan == "all"].set_index("intervention")
    for name, true_effect in {"routing": 0.5, "fallback": 2.0}.items():
        estimate = overall.loc[name]
        assert (
            true_effect - 0.2
            < estimate.effect_low
            < true_effect
            < estimate.effect_high
            < true_effect + 0.2
        )
    assert overall.reach_pct["fallback"] == pytest.approx(10)
    assert overall.measured_uplift["fallback"] == pytest.approx(0.2, abs=0.02)
    assert overall.assumed_uplift["fallback"] == pytest.approx(0.3)


def test_speed_effect_can_be_positive_while_routing_effect_is_negative(make, catalog):
    calls = [("good", 900.0, 5), ("good", 2000.0, 4), ("x", 100.0, 3), ("y", 100.0, 3)]
    logs = make.logs(
        *({"model": m, "latency_ms": ms, "csat_score": s} for m, ms, s in calls)
    )
    result = causal.estimate_intervention_effects(
        logs, make.profiles({}), catalog
    ).where("plan = 'all'")
    assert rows(
        result, "intervention", "effect_per_call", "reach_pct", "measured_uplift"
    ) == [
        ("fallback", None, None, None),
        ("routing", -1.5, 50.0, -0.75),
        ("speed", 1.0, 25.0, 0.25),
    ]


def test_rarely_used_fast_model_is_a_routing_target(make, catalog):
    logs = make.logs(*[{"model": "slow"}] * 500, {"model": "x", "csat_score": 5})
    result = causal.estimate_intervention_effects(logs, make.profiles({}), catalog)
    routing = result.where("plan = 'all' AND intervention = 'routing'")
    assert rows(routing, "effect_per_call") == [(1.0,)]


def test_flags_only_accounts_deviating_from_both_history_and_peers(make):
    def build_call(customer, week, n):
        timestamp = offset_from_noon(weeks=week, minutes=5 * n)
        anomalies = {
            1: {"timestamp": offset_from_noon(weeks=week)},
            2: {"input_tokens": 50_000},
            3: {"is_success": n % 2},
            4: {"timestamp": timestamp.replace(hour=3)},
        }
        return {
            "customer_id": customer,
            "timestamp": timestamp,
            # Customer 5 always sends long prompts, and week 4 is an outage for all customers.
            "input_tokens": 50_000 if customer == 5 else [100, 200, None, 0][n % 4],
            "is_success": int(week != 4),
            **(anomalies.get(customer, {}) if week == 3 else {}),
        }

    logs = make.logs(
        *(
            build_call(c, week, n)
            for c in range(12)
            for week in range(5)
            for n in range(12)
        )
    )
    profiles = make.profiles(*({"customer_id": customer} for customer in range(11)))
    result = unusual_behaviour.detect_unusual_accounts(logs, profiles).collect()
    assert len(result) == 12
    assert {row.customer_id: row.signal for row in result if row.is_unusual} == {
        1: "bursts",
        2: "prompt_size",
        3: "error_rate",
        4: "night_share",
    }
    recent = unusual_behaviour.detect_unusual_accounts(
        logs, profiles, since=offset_from_noon(weeks=4).date()
    )
    assert rows(recent, "is_unusual") == [(False,)] * 12


def test_scores_all_active_customers_and_flags_injected_abuse_with_low_alert_rate(
    spark, make, large_sample_dir
):
    abusive_call = {
        "timestamp": offset_from_noon(weeks=20, hours=-9),
        "input_tokens": 90_000,
        "is_success": 0,
    }
    baseline = [
        {"customer_id": -1, "timestamp": offset_from_noon(weeks=n // 5, days=n % 5)}
        for n in range(100)
    ]
    injected_logs = make.logs(
        *baseline, *({"customer_id": -1 - n % 2, **abusive_call} for n in range(1000))
    )
    logs = read_logs(spark, large_sample_dir).union(injected_logs)
    result = unusual_behaviour.detect_unusual_accounts(
        logs, read_profiles(spark, large_sample_dir)
    )
    flags = dict(rows(result, "customer_id", "is_unusual"))
    active_customers = (
        logs.select("customer_id", "timestamp")
        .dropna()
        .select("customer_id")
        .distinct()
    )
    assert len(flags) == active_customers.count()
    assert flags[-1] and flags[-2] and sum(flags.values()) < 0.03 * len(flags)


def test_review_queue_agrees_with_manual_reviews(spark, large_sample_dir):
    queue = queries.account_review_queue(spark, large_sample_dir).toArrow().to_pandas()
    reviews = pd.read_parquet(
        f"{large_sample_dir}/account_reviews.parquet", dtype_backend="pyarrow"
    )
    has_confirmed_issue = queue.customer_id.isin(
        reviews[reviews.verdict.isin(["abusive", "broken"])].customer_id
    )
    reviewed = queue[queue.is_unusual & queue.verdict.notna()]
    assert queue.is_unusual[has_confirmed_issue].mean() > 0.7
    assert (reviewed.verdict != "cleared").mean() > 0.7
    assert queue.needs_review.equals(queue.is_unusual & queue.review_id.isna())


def test_review_queue_parallelism_scales_with_call_volume(spark, make, settings):
    settings(ROWS_PER_TASK, "200")
    baseline = [
        {"customer_id": customer, "timestamp": offset_from_noon(minutes=n)}
        for customer in range(100)
        for n in range(40)
    ]
    burst_calls = [
        {"customer_id": 0, "timestamp": offset_from_noon(seconds=n % 120)}
        for n in range(2000)
    ]
    logs = make.logs(*baseline, *burst_calls)
    reviews = make.table(ACCOUNT_REVIEWS, [])
    with shuffled_rows(spark) as rows_per_task:
        accounts = unusual_behaviour.detect_unusual_accounts(logs, make.profiles({}))
        queue = unusual_behaviour.build_review_queue(accounts, reviews).collect()
    pending_reviews = [
        (r.customer_id, r.calls, r.signal, r.value) for r in queue if r.needs_review
    ]
    assert pending_reviews == [(0, 2040, "bursts", pytest.approx(np.log(1021)))]
    assert len(queue) == 100 and max(rows_per_task) < 600


def test_long_histories_of_low_volume_accounts_are_distributed_across_tasks(
    spark, make, settings
):
    settings(ROWS_PER_TASK, "200")
    logs = make.logs(
        *(
            {"customer_id": c, "timestamp": offset_from_noon(weeks=n)}
            for c in range(200)
            for n in range(20)
        )
    )
    profiles = make.profiles({}).hint("broadcast")
    with shuffled_rows(spark) as rows_per_task:
        result = rows(
            unusual_behaviour.detect_unusual_accounts(logs, profiles),
            "customer_id",
            "score",
        )
    assert result == [(customer, 0.0) for customer in range(200)]
    assert max(rows_per_task) < 1000
