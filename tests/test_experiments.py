"""Hand-computed cases for the experiment analyses."""

from datetime import date

import pytest

from callmetry.experiments import periods, scorecard
from tests.builders import offset_from_noon, rows


def test_q_values_follow_benjamini_hochberg_and_skip_invalid_p_values(make):
    p_values = [0.01, 0.04, 0.04, 0.045, 0.5, -1.0, None]
    experiments = make.experiments(
        *({"p_value": p, "significant": 1} for p in p_values)
    )
    result = rows(
        scorecard.build_scorecard(experiments),
        "experiment_id",
        "q_value",
        "flag_agrees",
    )
    q_values = [0.05, 0.05625, 0.05625, 0.05625, 0.5, None, None]
    assert [row[1] for row in result] == pytest.approx(q_values)
    assert [row[2] for row in result] == [True, True, True, True, False, None, None]


def test_adjacent_experiments_do_not_overlap(make):
    experiments = make.experiments(
        {"duration_days": 2},
        {"start_date": date(2024, 6, 5)},
        {"start_date": date(2024, 6, 4), "duration_days": 2**63 - 1},
        {"metric": None},
        {"duration_days": 0},
    )
    result = rows(periods.count_overlapping_experiments(experiments))
    assert [row[2:] for row in result] == [(2, 1), (1, 1), (2, 2), (1, 0)]


def test_impact_compares_equal_length_windows(make):
    scores = {-3: 1, -2: 2, -1: 3, 0: 4, 1: 5, 2: 1}
    logs = make.logs(
        *(
            {"timestamp": offset_from_noon(days=d), "csat_score": s}
            for d, s in scores.items()
        )
    )
    experiments = make.experiments({"duration_days": 2}, {"model": "unused"})
    assert rows(periods.compute_window_impact(experiments, logs)) == [
        ("E0", 2, 2.5, 2, 4.5),
        ("E1", 0, None, 0, None),
    ]
