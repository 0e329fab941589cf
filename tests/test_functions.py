"""Tests for rounding, order-independent sums and calendar arithmetic."""

import random
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import day

from callmetry.functions import aggregates, calendar, numbers
from tests.builders import rows


def test_rounding_matches_numpy_at_halfway_values(make):
    values = [(2 * n + 1) / 2000 for n in range(-3000, 3000)]
    df = make.frame("x double", [(value,) for value in values])
    rounded = df.select("x", numbers.round_half_even("x", 3))
    assert rows(rounded) == list(zip(values, np.round(values, 3).tolist(), strict=True))


def test_undefined_results_and_missing_values_are_null(make):
    df = make.frame("x double, y double", [(None, 1.0), (0.0, 2.0), (8.0, 10.0)])
    result = df.select(numbers.clip("x", 1, 5), numbers.percent_change("x", "y"))
    assert rows(result) == [(None, None), (1.0, None), (5.0, 25.0)]


def test_stable_sum_is_exact_regardless_of_partitioning(make):
    micros = random.Random(1).choices(range(-(10**6), 10**8), k=5000)
    df = make.frame("x double", [(amount / 1e6,) for amount in micros])
    for num_partitions in (1, 7):
        total = (
            df.repartition(num_partitions).agg(aggregates.stable_sum("x")).first()[0]
        )
        assert total == float(Fraction(sum(micros), 10**6))


def test_stable_sum_preserves_precision_beyond_six_decimal_places(make):
    df = make.frame("x double", [(1e-9,), (2.5e-8,), (None,)])
    assert df.agg(aggregates.stable_sum("x")).first()[0] == pytest.approx(
        2.6e-8, abs=1e-20
    )


def test_weighted_mean_is_null_if_any_value_is_null(make):
    values = [(1, 5.0, 1), (1, 3.0, 3), (2, 5.0, 1), (2, None, 1), (3, 5.0, 0)]
    df = make.frame("key int, x double, weight long", values)
    means = df.groupBy("key").agg(aggregates.weighted_mean("x", "weight"))
    assert rows(means) == [(1, 3.5), (2, None), (3, None)]


def test_correlation_is_null_when_complete_pairs_have_zero_variance(make):
    constant_rows = [(1, float(x), 4.1) for x in range(50)] + [(1, None, 9.0)]
    values = [
        *constant_rows,
        (2, 1.0, 1.0),
        (3, 1.0, 6.0),
        (3, 2.0, 4.0),
        (3, 3.0, 2.0),
    ]
    df = make.frame("key int, x double, y double", values).repartition(7)
    result = df.groupBy("key").agg(aggregates.correlation("x", "y"))
    assert rows(result) == [(1, None), (2, None), (3, pytest.approx(-1))]


def test_time_buckets_ignore_dst_and_floor_pre_epoch_timestamps(make):
    times = [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(2024, 3, 10, 2, 30)]
    df = make.frame("time timestamp_ntz", [(time,) for time in times])
    result = df.select(
        calendar.from_epoch_micros(calendar.epoch_micros("time")),
        calendar.time_bucket_start(
            calendar.time_bucket("time", calendar.HOUR), calendar.HOUR
        ),
    )
    assert rows(result) == [
        (t, t.replace(minute=0, second=0, microsecond=0)) for t in times
    ]


@pytest.mark.parametrize("wanted", [[], [2], [2, 3, 4], [2, 4], [4, 2, 2]])
def test_is_on_days_selects_exactly_the_given_days(make, wanted):
    df = make.frame(
        "time timestamp_ntz", [(datetime(2024, 5, n, 23),) for n in range(1, 6)]
    )
    selected = df.filter(
        calendar.is_on_days("time", [date(2024, 5, n) for n in wanted])
    )
    assert rows(selected.select(day("time"))) == [(n,) for n in sorted(set(wanted))]


def test_is_on_days_handles_min_and_max_dates(make):
    df = make.frame("day date", [(date.min,), (date(2024, 1, 1),), (date.max,)])
    assert df.filter(calendar.is_on_days("day", [date.min, date.max])).count() == 2
