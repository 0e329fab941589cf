"""Tests for the general-purpose operators against brute-force reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from callmetry.operators import deduplication, lookups, scans
from callmetry.operators.histograms import compute_density_histogram
from callmetry.operators.least_squares import fit_least_squares
from callmetry.operators.neighbours import Timeline
from callmetry.operators.percentiles import aggregate_with_percentile
from callmetry.operators.ranges import MAX_RANGE_LENGTH, compute_range_totals
from tests.builders import offset_from_noon, rows
from tests.comparison import assert_same_rows, get_physical_plan


def make_edge_case_distributions():
    rng = random.Random(3)
    return {
        "single": [7.0],
        "constant": [0.1] * 40,
        "on a rank": [float(n) for n in range(21)],
        "both signs": [rng.uniform(-1e6, 1e6) for _ in range(300)] + [0.0, -0.0],
        "in one band": [1000 + rng.random() * 1e-3 for _ in range(300)] + [1001.0],
        "between clusters": [1 + n * 1e-9 for n in range(95)] + [1e300] * 5,
        "one hot value": [500.0] * 300 + [500 + rng.random() for _ in range(17)],
    }


@pytest.mark.parametrize(
    ("fraction", "max_sorted_values"), [(0.95, 1000), (0.5, 8), (1.0, 1000)]
)
def test_percentile_matches_numpy(make, fraction, max_sorted_values):
    groups = make_edge_case_distributions()
    values = [(key, x) for key, xs in groups.items() for x in xs]
    df = make.frame(
        "key string, x double", [*values, ("single", None), ("empty", None)]
    )
    result = aggregate_with_percentile(
        df, ["key"], "x", fraction, "p", max_sorted_values=max_sorted_values
    )
    expected = {
        key: pytest.approx(np.quantile(xs, fraction), 1e-13)
        for key, xs in groups.items()
    }
    assert dict(rows(result)) == {**expected, "empty": None}


def test_percentile_applies_weights_and_includes_totals(make):
    df = make.frame(
        "key int, x double, n long", [(1, 10.0, 18), (1, 10.2, 1), (1, 10.1, 1)]
    )
    totals = [F.sum("n").alias("n")]
    result = aggregate_with_percentile(
        df, ["key"], "x", 0.95, "p", totals=totals, weight="n"
    )
    assert rows(result) == [(1, 20, pytest.approx(10.105))]


def test_scans_match_window_functions_across_blocks(make, as_on_a_cluster):
    rng = random.Random(5)
    values = [
        (
            rng.choice(["hot"] * 8 + ["cold", None, None]),
            n,
            rng.choice([None] * 30 + [-n, n]),
        )
        for n in range(400)
    ]
    df = make.frame("key string, n long, x long", values)
    blocks = scans.with_even_blocks(df, ["key"], ["n"])
    assert blocks.where("key = 'hot'").select(scans.BLOCK_COLUMN).distinct().count() > 4

    x, n = col("x"), col("n")
    result = scans.scan(
        blocks,
        ["key"],
        ["n"],
        total=scans.group_sum(x),
        so_far=scans.running_sum(x),
        lowest=scans.running_min(x),
        highest=scans.running_max(x),
        known=scans.last_non_null(x),
        before=scans.lag_value(n),
        next=scans.lead_value(n),
    )
    ordered_window = Window.partitionBy("key").orderBy("n")
    expected = {
        "total": F.sum(x).over(Window.partitionBy("key")),
        "so_far": F.sum(coalesce(x, lit(0))).over(ordered_window),
        "lowest": F.min(x).over(ordered_window),
        "highest": F.max(x).over(ordered_window),
        "known": last(x, ignorenulls=True).over(ordered_window),
        "before": lag(n).over(ordered_window),
        "next": lead(n).over(ordered_window),
    }
    assert_same_rows(result.drop(scans.BLOCK_COLUMN), df.withColumns(expected))
    assignments = rows(
        result.select(scans.BLOCK_COLUMN, spark_partition_id(), "so_far")
    )
    assert all(block == partition_id for block, partition_id, _ in assignments)


@pytest.mark.parametrize("crowded", [False, True])
def test_next_row_is_found_across_slices_and_blocks(make, as_on_a_cluster, crowded):
    rng = random.Random(7)
    max_gap = timedelta(seconds=10)
    events = sorted(
        (n % 2, offset_from_noon(seconds=rng.randrange(2000)), n) for n in range(600)
    )
    expected = [
        (
            *row,
            (
                next_row[2]
                if next_row
                and next_row[0] == row[0]
                and next_row[1] - row[1] <= max_gap
                else None
            ),
        )
        for row, next_row in zip(events, [*events[1:], None], strict=True)
    ]
    df = make.frame("key int, time timestamp_ntz, id int", events)
    timeline = Timeline(["key"], "time", "id", max_gap)
    assert rows(timeline.with_next(df, col("id"), "next", crowded=crowded)) == expected


def test_timeline_detects_skew_only_for_large_bursts(spark):
    timeline = Timeline([], "time", "id", timedelta(minutes=1))
    uniform_time = expr("TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id")
    burst_time = least(uniform_time, expr("TIMESTAMP_NTZ '2024-01-04'"))
    assert not timeline.is_crowded(
        spark.range(400_000).withColumn("time", uniform_time)
    )
    assert timeline.is_crowded(spark.range(400_000).withColumn("time", burst_time))


def test_range_totals_match_direct_sums_despite_adjacent_outlier(make):
    points = {-41: 1e200, **{pos: pos / 4 for pos in range(-40, 40) if pos % 7}}
    ranges = [
        (start, start + n) for start in range(-40, 45, 3) for n in (1, 2, 7, 8, 33)
    ]
    ranges.append((-40, MAX_RANGE_LENGTH - 40))
    result = compute_range_totals(
        make.frame(
            "key int, start long, end long", [(1, *bounds) for bounds in ranges]
        ),
        make.frame(
            "key int, at int, x double",
            [(2, 0, 9.0), *((1, *p) for p in points.items())],
        ),
        ["key"],
        ["x"],
    )
    values_by_range = {
        (a, b): [x for pos, x in points.items() if a <= pos < b]
        for a, b in sorted(ranges)
    }
    assert rows(result) == [
        (1, *bounds, sum(xs) if xs else None) for bounds, xs in values_by_range.items()
    ]


def test_histogram_matches_numpy_including_values_on_bin_edges(make):
    series = {
        "grid": [round(1 + n * 0.002, 3) for n in range(2001)],
        "constant": [3.0, 3.0],
    }
    df = make.frame(
        "name string, x double", [(k, x) for k, xs in series.items() for x in xs]
    )
    result = compute_density_histogram(df, "name", "x", 50).orderBy("bin").toPandas()
    for name, values in series.items():
        counts, edges = np.histogram(values, 50)
        bins = result[result["name"] == name]
        assert bins["count"].tolist() == counts.tolist()
        assert [*bins.bin_left, bins.bin_right.iloc[-1]] == edges.tolist()
        assert bins.density.tolist() == pytest.approx(
            np.histogram(values, 50, density=True)[0]
        )


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(make):
    points = np.random.default_rng(9).normal(1000, 1, (60, 3))
    values = [
        *(("regular", a, b, y) for a, b, y in points),
        *(("collinear", a, 3 * a + 0.1, y) for a, _, y in points),
        *(("constant input", a, 0.7, y) for a, _, y in points),
        *(("too few", *point) for point in points[:2]),
        *(("constant target", a, b, 0.3) for a, b, _ in points),
    ]
    df = make.frame("key string, a double, b double, y double", values).repartition(5)
    result = fit_least_squares(df, ["key"], col("y"), {"a": col("a"), "b": col("b")})
    fits = {key: fit for key, _, *fit in rows(result)}

    solution, residual_ss, *_ = np.linalg.lstsq(
        np.c_[np.ones(60), points[:, :2]], points[:, 2]
    )
    r_squared = 1 - residual_ss[0] / (60 * points[:, 2].var())
    assert fits["regular"] == pytest.approx([*solution, r_squared])
    assert fits["constant target"] == pytest.approx([0.3, 0, 0, None], abs=1e-9)
    assert fits["collinear"] == fits["constant input"] == fits["too few"] == [None] * 4


@pytest.mark.parametrize("mark", [lookups.broadcast_if_small, lookups.computed_lookup])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, as_on_a_cluster, mark
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    small, many_rows, long_text = (
        spark.range(size).withColumn("text", lit("x" * length))
        for size, length in [(5, 1), (50, 1), (5, 500)]
    )
    joins = [
        spark.range(9).join(mark(lookup), "id")
        for lookup in (small, many_rows, long_text)
    ]
    assert ["BroadcastHashJoin" in get_physical_plan(join) for join in joins] == [
        True,
        False,
        False,
    ]


def test_skewed_join_distributes_hot_and_null_keys_for_large_lookup(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    join_key = when(col("id") < 3000, 7).when(col("id") < 6000, col("id"))
    calls = spark.range(9000).select(col("id").alias("log_id"), join_key.alias("key"))
    lookup = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined = lookups.left_join_skewed(calls, lookup, ["key"])
    assert_same_rows(joined, calls.join(lookup, "key", "left"))
    partition_sizes = [
        size for _, size in rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 2500


def test_exclude_ids_keeps_bitmap_false_positives(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(deduplication, "_PAGE_BITS", 1)
    stored = spark.range(4000).select(col("id").cast("int"))
    ids = spark.range(0, 4000, 2)
    assert deduplication.prefilter_by_ids(stored, ids).count() > 2000
    assert rows(deduplication.exclude_ids(stored, ids)) == [
        (n,) for n in range(1, 4000, 2)
    ]


def test_deduplication_repartitions_only_logs_too_large_for_default_shuffle(
    make, settings
):
    logs = make.logs(*({"log_id": f"L{n % 4000}", "model": None} for n in range(6000)))
    expected = logs.select("log_id", "model").distinct()
    assert (
        deduplication.deduplicate_calls(logs, "model").collect() == expected.collect()
    )

    settings(deduplication.ROWS_PER_TASK, "200")
    repartitioned = deduplication.deduplicate_calls(logs, "model")
    assert rows(repartitioned) == rows(expected)
    assert max(rows(repartitioned.groupBy(spark_partition_id()).count(), "count")) < (
        250,
    )
