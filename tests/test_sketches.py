"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from callmetry.sketches import heavy_hitters, queries, rollups, sampling
from callmetry.sources.inputs import read_logs
from tests.builders import rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_logs_as_pandas(data_dir, *required_columns):
    logs = pd.read_parquet(
        f"{data_dir}/inference_logs.parquet", dtype_backend="pyarrow"
    )
    logs = logs.dropna(subset=list(required_columns))
    return logs.assign(month=logs.timestamp.dt.strftime("%Y-%m"))


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    logs = load_logs_as_pandas(data_dir, "timestamp", "model", "latency_ms")
    groups = (
        pd.concat([logs, logs.assign(month="all")])
        .groupby(["model", "month"])
        .latency_ms
    )
    result = queries.approx_latency_percentiles(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = np.sort(groups.get_group((row.model, row.period)).to_numpy())
        assert row.calls == len(values)
        for name, fraction in rollups.PERCENTILES.items():
            min_rank = max(math.floor((fraction - 0.005) * row.calls), 1)
            max_rank = min(math.ceil((fraction + 0.005) * row.calls + 1), row.calls)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_distinct_customer_counts_are_within_five_percent_at_every_rollup_level(
    spark, data_dir
):
    logs = load_logs_as_pandas(data_dir, "timestamp", "model", "customer_id")
    levels = [
        logs.assign(level="model_month"),
        logs.assign(level="model", month="all"),
        logs.assign(level="month", model="all"),
        logs.assign(level="total", model="all", month="all"),
    ]
    groups = pd.concat(levels).groupby(["level", "model", "month"]).customer_id
    assert rows(queries.approx_active_customers(spark, data_dir)) == [
        (*key, len(ids), pytest.approx(ids.nunique(), rel=0.05, abs=2))
        for key, ids in groups
    ]


def test_heavy_hitters_are_found_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    customer = (
        when(row_id < 100_000, -1)
        .when(row_id % 100 == 0, -2)
        .when(row_id.between(100_000, 101_010), -2)
        .when(row_id % 140 == 1, -3)
        .otherwise(row_id)
    )
    logs = spark.range(300_000).select(
        lit("a").alias("model"), customer.alias("customer_id")
    )
    assert rows(heavy_hitters.find_heavy_hitters(logs)) == [
        ("a", -2, pytest.approx(3000, abs=300), 300_000),
        ("a", -1, pytest.approx(100_000, abs=300), 300_000),
    ]


def test_heavy_hitters_are_exact_for_low_volume_models(spark, awkward_dir):
    logs = load_logs_as_pandas(awkward_dir, "model", "customer_id")
    totals = logs.model.value_counts()
    assert rows(queries.heavy_hitter_customers(spark, awkward_dir)) == [
        (model, customer, calls, totals[model])
        for (model, customer), calls in logs.groupby(["model", "customer_id"])
        .size()
        .items()
        if calls >= 0.0075 * totals[model]
    ]


def test_sample_is_balanced_unbiased_and_weighted(spark, data_dir):
    calls = load_logs_as_pandas(data_dir, "model", "use_case").drop_duplicates("log_id")
    strata = calls.sort_values("log_id").groupby(["model", "use_case"]).log_id
    calls = calls.assign(size=strata.transform("size"), rank=strata.cumcount() + 0.5)
    sample = (
        queries.stratified_call_sample(spark, data_dir)
        .toPandas()
        .merge(calls, validate="1:1")
    )

    by_stratum = sample.groupby(["model", "use_case"])
    assert by_stratum.size().to_dict() == strata.size().clip(upper=100).to_dict()
    assert by_stratum.weight.sum().to_dict() == pytest.approx(strata.size().to_dict())
    assert abs((sample["rank"] / sample["size"]).mean() - 0.5) < 1.2 / math.sqrt(
        len(sample)
    )


def test_sample_ignores_row_order_and_duplicates_but_depends_on_seed(
    spark, awkward_dir
):
    logs = read_logs(spark, awkward_dir)
    sample = rows(sampling.stratified_sample(logs, size=5))
    assert (
        rows(sampling.stratified_sample(logs.union(logs).repartition(5), size=5))
        == sample
    )
    assert rows(sampling.stratified_sample(logs, size=5, seed=1)) != sample
