"""Tests for the load, analysis, reconciliation and dashboard jobs, with failures and reruns."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from callmetry.curated import CALL_TABLES, CURATED_TABLES, queries
from callmetry.curated.tables import CuratedTables, UnfinishedLoadError
from callmetry.plans import analysis, dashboard, load, reconciliation
from tests.awkward_data import write_tables
from tests.builders import call_rows, rows, write_extracts


@pytest.fixture
def inputs(make):
    def build_inputs(num_calls):
        return load.LoadInputs(
            make.logs(*[{}] * num_calls), make.profiles({}), make.experiments({})
        )

    return build_inputs


def list_parquet_files(warehouse, name):
    return sorted(Path(warehouse.path(name)).glob("*.parquet"))


def test_load_reports_row_counts_and_is_idempotent(spark, warehouse, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw")
    reports = [load.run_load(spark, raw_dir, warehouse.root) for _ in range(2)]
    load.publish_experiments(spark, raw_dir, warehouse.root)

    assert reports[0] == reports[1]
    assert reports[0].rows_read == {"logs": 3, "profiles": 2, "experiments": 1}
    assert reports[0].rows_written == dict(
        zip(CURATED_TABLES, [2, 2, 1, 1], strict=True)
    )
    assert rows(load.compute_control_totals(warehouse)) == [
        ("dim_customer_usage", 2, 2, 70),
        ("dim_model_experiments", 1, None, None),
        ("fact_daily_model_metrics", 2, 3, 110),
        ("fact_usecase_performance", 1, 3, None),
    ]
    customers = CuratedTables(warehouse).read("dim_customer_usage")
    assert rows(customers, "company", "region") == [(None, "EU"), ('A "B", C', "NA")]


def test_interrupted_load_is_rejected_by_readers_and_resumes_pending_tables(
    inputs, warehouse, tmp_path
):
    load.load_tables(inputs(1), warehouse, "old")
    steps = load.start_load(inputs(5), warehouse, "new")
    completed_tables = CURATED_TABLES[:2]
    assert [steps[name]() for name in completed_tables] == [1, 1]
    files = [list_parquet_files(warehouse, name) for name in completed_tables]
    with pytest.raises(UnfinishedLoadError, match="fact_usecase_performance"):
        analysis.run_analysis(
            warehouse.spark, warehouse.root, str(tmp_path / "reports")
        )

    assert list(load.load_tables(inputs(5), warehouse, "new")) == list(
        CURATED_TABLES[2:]
    )
    assert [list_parquet_files(warehouse, name) for name in completed_tables] == files
    assert rows(load.compute_control_totals(warehouse), "calls") == [
        (None,),
        (5,),
        (5,),
        (5,),
    ]

    with pytest.raises(reconciliation.ReconciliationError):
        reconciliation.reconcile(inputs(6).logs, inputs(6).profiles, warehouse)


def test_resumed_load_restarts_when_extracts_change(spark, warehouse, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw")

    def get_pending_steps():
        return load.start_load(load.read_extracts(spark, raw_dir), warehouse, "nightly")

    get_pending_steps()["dim_model_experiments"]()
    assert tuple(get_pending_steps()) == CALL_TABLES
    with Path(raw_dir, "customer_profiles.csv").open("a") as extract:
        extract.write("3,,,,,EU,,0\n")
    assert tuple(get_pending_steps()) == CURATED_TABLES


def test_task_retries_do_not_lose_or_duplicate_rows(inputs, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    original = inputs(500)
    flaky = replace(
        original,
        logs=original.logs.coalesce(2).mapInArrow(
            fail_first_attempt, original.logs.schema
        ),
    )
    assert set(load.load_tables(flaky, warehouse).values()) == {1}
    assert (
        rows(load.compute_control_totals(warehouse, CALL_TABLES), "calls")
        == [(500,)] * 3
    )


def test_failed_write_leaves_table_marked_incomplete(spark, warehouse, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw")
    load.publish_experiments(spark, raw_dir, warehouse.root)
    with Path(raw_dir, "model_experiments.csv").open("a") as extract:
        extract.write("made-up damaged line\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load.publish_experiments(spark, raw_dir, warehouse.root)
    with pytest.raises(UnfinishedLoadError):
        CuratedTables(warehouse).read("dim_model_experiments")


def test_dashboard_refresh_reports_failed_stage_and_stops(inputs, warehouse):
    with pytest.raises(dashboard.StageError) as exc_info:
        dashboard.refresh_dashboard(inputs(1), warehouse, "no-such-scheme://reports")
    assert exc_info.value.stage == "analysis"
    assert not warehouse.location(dashboard.CHART_TABLE).exists()


def test_load_fails_on_line_with_extra_field(spark, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw")
    with Path(raw_dir, "inference_logs.csv").open("a") as extract:
        extract.write(
            "L4,2024-07-01 00:00:00,9,a,qa,30,10,40,100.0,0.5,,4,1,made-up extra\n"
        )
    with pytest.raises(Exception, match="MALFORMED"):
        load.read_extracts(spark, raw_dir)


def test_analysis_reads_individually_written_tables(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path, {"inference_logs": call_rows({})})
    for query in (
        queries.daily_model_metrics,
        queries.customer_usage,
        queries.usecase_performance,
    ):
        query(spark, data_dir, warehouse.root)
    result = analysis.run_analysis(spark, warehouse.root, str(tmp_path / "reports"))
    assert rows(result.model_leaderboard, "model", "total_calls") == [("a", 1)]
