"""Tests that ingestion, validation and archiving lose no rows and avoid unnecessary I/O."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from callmetry.ingest import validation
from callmetry.ingest.archive import LogArchive, filter_by_days
from callmetry.ingest.lateness import late_call_profile
from callmetry.operators.key_ranges import KEYS_PER_RANGE
from callmetry.sources.inputs import read_catalog, read_logs
from tests.builders import offset_from_noon, rows
from tests.comparison import assert_same_rows, get_physical_plan


def test_lateness_is_robust_to_misdated_call_and_key_range_size(
    spark, make, sample_dir, settings
):
    def compute_late_pct(logs):
        late_calls = F.sum(when(col("days_late") > 0, col("calls")))
        return late_call_profile(logs).agg(100 * late_calls / F.sum("calls")).first()[0]

    logs = read_logs(spark, sample_dir)
    baseline = compute_late_pct(logs)
    settings(KEYS_PER_RANGE, "3000")
    misdated = make.logs(
        {"log_id": "LOG-0000000100x", "timestamp": datetime(2025, 2, 28)}
    )
    assert 0.5 < baseline < 3 and compute_late_pct(
        logs.union(misdated)
    ) == pytest.approx(baseline, abs=0.1)


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir):
    logs = read_logs(spark, awkward_dir)
    valid_df, quarantined_df = validation.split_by_rules(
        logs, read_catalog(spark, awkward_dir)
    )
    assert_same_rows(valid_df.unionByName(quarantined_df.drop("broken_rules")), logs)


def test_quarantined_rows_list_all_violated_rules(make):
    logs = make.logs(
        {"csat_score": None, "input_tokens": None},
        {"model": "A", "csat_score": 0, "error_type": "timeout"},
        {"input_tokens": 2**63 - 1},
        {"model": None, "cost_usd": -0.1},
    )
    valid_df, quarantined_df = validation.split_by_rules(logs, make.catalog("a"))
    assert rows(valid_df, "log_id") == [("L00000",)]
    assert [
        violations for _, violations in rows(quarantined_df, "log_id", "broken_rules")
    ] == [
        ["unknown_model", "csat_range", "flag_mismatch"],
        ["token_mismatch"],
        ["missing_key", "negative_measure"],
    ]


def test_reloading_a_day_overwrites_only_that_partition(make, warehouse):
    def list_files(day):
        return sorted(Path(warehouse.root).glob(f"*/log_day={day}/*.parquet"))

    duplicate = {"log_id": "twice"}
    next_day = {"timestamp": offset_from_noon(days=1)}
    logs = make.logs(duplicate, duplicate, next_day, next_day, {"timestamp": None})
    archive = LogArchive(warehouse)
    archive.rebuild(logs)
    files_before = list_files("2024-06-03") + list_files("undated")
    archive.reload_days(make.logs({**next_day, "total_tokens": None}))

    assert len(files_before) == 2 and files_before == list_files(
        "2024-06-03"
    ) + list_files("undated")
    assert rows(archive.compare_with(logs)) == [
        ("2024-06-03", 2, 1, 40),
        ("2024-06-04", 2, 1, 0),
        ("undated", 1, 1, 40),
    ]


def test_filter_by_days_prunes_archive_partitions(make, warehouse):
    archive = LogArchive(warehouse)
    archive.rebuild(
        make.logs({}, {"timestamp": offset_from_noon(days=1)}, {"timestamp": None})
    )
    filtered_df = filter_by_days(archive.read(), [offset_from_noon(days=1).date()])
    assert rows(filtered_df, "log_id") == [("L00001",)]
    assert re.search(r"PartitionFilters: .*2024-06-04", get_physical_plan(filtered_df))
