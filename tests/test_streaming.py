"""Test that streams handle late, duplicate and out-of-order rows and recover from batch failures."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from callmetry import schemas
from callmetry.curated import DAILY_METRICS_TABLE
from callmetry.curated.model_metrics import daily_model_metrics
from callmetry.curated.tables import CuratedTables
from callmetry.plans.requests import run_report
from callmetry.session import SHUFFLE_PARTITIONS
from callmetry.sources.batch_tables import COMPACT_AFTER, UpsertTable
from callmetry.sources.inputs import read_logs
from callmetry.sources.warehouse import Warehouse
from callmetry.streaming.customers import OutreachStream, UnrecoveredFailureStream
from callmetry.streaming.ingest import LogIngestStream
from callmetry.streaming.models import DailyMetricsStream, ErrorAlertStream
from callmetry.streaming.spend import BudgetAlertStream, RevisedSpendStream
from tests.builders import offset_from_noon, rows
from tests.comparison import assert_same_rows

OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()


class StreamingJobHarness:
    """Write input files to a landing directory and run streaming jobs against it."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder

    def land(self, df):
        df.coalesce(1).write.mode("append").parquet(str(self.folder))

    def run(self, job, **options):
        job.catch_up(str(self.folder), **options)
        return job.read()

    def crash(self, job, target_cls, method_name, *, after_step):
        """Run the job with a failure injected before or after ``method_name`` of ``target_cls``."""
        original_method = getattr(target_cls, method_name)

        def inject_failure(*args, **kwargs):
            if after_step:
                original_method(*args, **kwargs)
            raise RuntimeError("made-up crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target_cls, method_name, inject_failure)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.run(job)


@pytest.fixture
def landing(tmp_path):
    return StreamingJobHarness(tmp_path / "landing")


def test_ingest_deduplicates_records_and_quarantines_malformed_lines_once(
    warehouse, landing
):
    header = ",".join(schemas.INFERENCE_LOGS.names)
    # Synthetic lines: one record in two formats, a variant with the same ID, and a truncated line.
    dated = "A,2025-03-01 10:00:00,1,,,,,,1.0,,,,"
    reformatted = '"A",2025-03-01 10:00:00,01,,,,,,1,,,,'
    variant = "A,2025-03-01 10:00:00,2,,,,,,1.0,,,,"
    undated = "B,,,,,,,,,,,,"
    truncated = "C,2025"

    (landing.folder / "1.csv").write_text("\n".join([header, dated, dated, undated]))
    landing.crash(LogIngestStream(warehouse), Warehouse, "append", after_step=True)
    (landing.folder / "2.csv").write_text(
        "\n".join([header, truncated, reformatted, variant, undated])
    )
    os.utime(landing.folder / "2.csv", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    job = LogIngestStream(warehouse)
    assert rows(landing.run(job), "log_id", "customer_id") == [
        ("A", 1),
        ("A", 2),
        ("B", None),
    ]
    assert rows(job.rejected_lines(), "line_no", "line_text", "reason") == [
        (2, truncated, "bad_shape")
    ]


def test_daily_metrics_match_batch_rebuild(
    spark, make, awkward_rows, awkward_dir, warehouse, landing
):
    for batch_index in range(2):
        landing.land(
            make.table(
                schemas.INFERENCE_LOGS, awkward_rows["inference_logs"][batch_index::2]
            )
        )
        if batch_index == 0:
            landing.crash(
                DailyMetricsStream(warehouse), UpsertTable, "upsert", after_step=False
            )
    metrics_df = landing.run(DailyMetricsStream(warehouse))
    assert_same_rows(metrics_df, daily_model_metrics(read_logs(spark, awkward_dir)))


def test_reports_combine_streamed_and_batch_loaded_days(make, warehouse, landing):
    CuratedTables(warehouse).publish(
        DAILY_METRICS_TABLE, daily_model_metrics(make.logs({}, {}))
    )
    landing.land(make.logs({"timestamp": offset_from_noon(days=1)}))
    landing.run(DailyMetricsStream(warehouse))
    with pytest.raises(ValueError, match="a load has stored the facts of 2024-06-03"):
        DailyMetricsStream(warehouse).process("late", make.logs({}))
    leaderboard_df = run_report(
        warehouse, warehouse.path("reports"), "model_leaderboard"
    )
    assert rows(leaderboard_df, "total_calls") == [(3,)]


def test_late_calls_retract_error_alert(make, warehouse, landing):
    landing.land(make.logs({"is_success": 0}, *[{}] * 9))
    landing.crash(ErrorAlertStream(warehouse), UpsertTable, "upsert", after_step=True)
    assert ErrorAlertStream(warehouse).read().count() == 4

    landing.land(make.logs(*[{"timestamp": offset_from_noon(minutes=-15)}] * 10))
    alerts_df = landing.run(ErrorAlertStream(warehouse))
    assert rows(alerts_df) == [
        ("a", offset_from_noon(), offset_from_noon(hours=1), 10, 1, 10.0)
    ]


def test_error_alert_stream_limits_state_partitions(
    spark, make, warehouse, landing, settings
):
    settings(SHUFFLE_PARTITIONS, "5000")
    landing.land(make.logs({}))
    landing.run(ErrorAlertStream(warehouse))
    assert len(list(Path(warehouse.root).glob("*/checkpoint/state/0/[0-9]*"))) == 8
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "5000"


@pytest.mark.parametrize("after_step", [False, True])
def test_duplicates_are_not_charged_and_credit_clears_budget_overrun(
    make, warehouse, landing, after_step
):
    budgeted_profiles = [
        {"customer_id": customer_id, "monthly_budget_usd": 0.3}
        for customer_id in (1, 2)
    ]
    profiles_df = make.profiles(
        *budgeted_profiles, {"customer_id": 3, "monthly_budget_usd": None}
    )
    first_batch = [
        {"customer_id": customer_id, "cost_usd": 0.4} for customer_id in (1, 2, 3, 9)
    ]
    landing.land(make.logs(*first_batch))
    job = BudgetAlertStream(warehouse, profiles_df)
    landing.crash(job, BudgetAlertStream, "_note_charged", after_step=after_step)

    landing.land(make.logs(*first_batch, {"customer_id": 2, "cost_usd": -0.1}))
    overruns_df = landing.run(BudgetAlertStream(warehouse, profiles_df))
    assert rows(overruns_df) == [(1, date(2024, 6, 1), 1, 0.4, 0.3)]


def test_outreach_stream_adds_and_removes_customers(make, warehouse, landing):
    def make_csat_logs(*specs):
        return make.logs(
            *(
                {
                    "customer_id": c,
                    "timestamp": offset_from_noon(days=d),
                    "csat_score": s,
                }
                for c, d, s in specs
            )
        )

    landing.land(make_csat_logs((1, 0, 1), (2, 0, 1), (3, 0, 4), (4, 0, 1)))
    landing.crash(OutreachStream(warehouse), UpsertTable, "upsert", after_step=False)
    landing.land(make_csat_logs((1, -7, 5), (2, 7, None), (3, -6, 1), (4, 6, 5)))
    assert rows(landing.run(OutreachStream(warehouse))) == [
        (1, date(2024, 6, 3), 1, 1.0),
        (3, date(2024, 6, 3), 2, 2.5),
    ]


def test_success_recovers_failures_regardless_of_arrival_order(
    make, warehouse, landing
):
    def make_call_logs(*specs):
        return make.logs(
            *(
                {
                    "log_id": f"{customer_id}@{offset_seconds}",
                    "customer_id": customer_id,
                    "timestamp": offset_from_noon(hours=12, seconds=offset_seconds),
                    "is_success": is_success,
                }
                for customer_id, offset_seconds, is_success in specs
            )
        )

    # Offset 0 is midnight, so each success falls on the day after the failures it recovers.
    landing.land(
        make_call_logs((1, -30, 0), (1, -31, 0), (1, -1, 0), (2, 59, 1), (3, -5, 0))
    )
    landing.crash(
        UnrecoveredFailureStream(warehouse), UpsertTable, "upsert", after_step=True
    )
    landing.land(make_call_logs((1, 30, 1), (2, 60, 0)))
    landing.land(make_call_logs((2, -1, 0), (2, -2, 0), (1, -30, 0), (3, -5, 0)))
    failures_df = landing.run(UnrecoveredFailureStream(warehouse), max_files=1)
    assert rows(failures_df, "log_id") == [("1@-31",), ("2@-2",), ("2@60",), ("3@-5",)]


def test_revisions_reassign_refund_and_delete_calls(make, warehouse, landing):
    def create_job():
        job = RevisedSpendStream(warehouse)
        job.initialise(
            make.logs(
                high_cost_call, high_cost_call, {"cost_usd": 0.000001}, reassigned_call
            )
        )
        return job

    high_cost_call = {"log_id": "huge", "cost_usd": 1e15}
    reassigned_call = {"log_id": "moves", "customer_id": 2}
    refund = {"revision_id": 5, "log_id": "huge", "cost_usd": None, "csat_score": 1}
    landing.land(
        make.revisions(refund, {"revision_id": 6, **reassigned_call, "customer_id": 3})
    )
    landing.crash(create_job(), UpsertTable, "upsert", after_step=True)
    landing.land(
        make.revisions(
            refund,
            {"revision_id": 4, "log_id": "huge", "is_deleted": 1},
            {"revision_id": 7, "log_id": "moves", "is_deleted": 1},
            {
                "revision_id": 8,
                "log_id": "missed",
                "customer_id": 4,
                "csat_score": None,
            },
        )
    )
    assert rows(landing.run(create_job())) == [(1, 2, 0.000001, 2.5), (4, 1, 1.0, None)]


@pytest.mark.parametrize("kind", [OutreachStream, UnrecoveredFailureStream])
def test_compaction_preserves_results(make, awkward_rows, warehouse, settings, kind):
    def process_batches(name, *batches):
        job = kind(warehouse.below(name))
        for batch_id, batch_rows in enumerate(batches):
            job.process(str(batch_id), make.table(schemas.INFERENCE_LOGS, batch_rows))
        return job.read()

    logs = awkward_rows["inference_logs"]
    single_batch_df = process_batches("at once", logs)
    settings(COMPACT_AFTER, "2")
    assert_same_rows(
        process_batches("compacted", logs[:700], [], logs[700:]), single_batch_df
    )
