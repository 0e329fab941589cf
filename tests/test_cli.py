"""End-to-end tests for the CLI commands, from raw files to stored results."""

import pytest

from callmetry.cli import main
from tests.awkward_data import write_tables
from tests.builders import NOON, call_rows, rows, write_extracts


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_describes_the_queries(run):
    assert "The twenty customers who spent most." in run("list")


def test_analyse_writes_all_outputs_and_overwrites_on_rerun(run, tmp_path):
    warehouse = tmp_path / "warehouse"
    reports = tmp_path / "reports"
    assert "dim_customer_usage" in run(
        "load", write_extracts(tmp_path / "raw"), warehouse
    )
    stdout = run("analyse", warehouse, reports)
    assert "top_customers_by_spend" in stdout and "overall_lift" in stdout
    assert run("analyse", warehouse, reports) == stdout
    assert (warehouse / "csat_intervention_simulation").is_dir()
    assert sorted(report.name for report in reports.iterdir()) == [
        "csat_by_usecase",
        "csat_trend",
        "error_rate_heatmap",
        "model_leaderboard",
    ]


def test_report_needs_only_the_warehouse_and_rejects_invalid_requests(run, tmp_path):
    dirs = warehouse, reports = tmp_path / "warehouse", tmp_path / "reports"
    with pytest.raises(SystemExit, match="has not finished dim_customer_usage"):
        run("report", "top_customers_by_spend", *dirs)
    run("load", write_extracts(tmp_path / "raw"), warehouse)
    for param, expected_error in (("m=1", "no parameter m"), ("n=-1", "bad value")):
        with pytest.raises(SystemExit, match=expected_error):
            run("report", "top_customers_by_spend", *dirs, param)

    run("report", "top_customers_by_spend", *dirs, "n=1")
    (csv_file,) = reports.rglob("*.csv")
    assert [line.split(",")[0] for line in csv_file.read_text().splitlines()] == [
        "customer_id",
        "1",
    ]


def test_downstream_commands_read_ingested_logs(spark, run, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    run(
        "ingest",
        "logs",
        f"{write_extracts(tmp_path / 'raw')}/inference_logs.csv",
        data_dir,
    )
    logs_path = data_dir / "inference_logs.parquet"

    run("query", "csat_trend", data_dir, output_dir)
    trend = spark.read.parquet(str(output_dir / "results" / "csat_trend"))
    assert rows(trend) == [("2024-06", 3.0), ("2024-07", 4.0)]
    assert "2024-07-01" in run("archive", logs_path, output_dir)
    assert "favourite_model" in run("add-usage", "monday", logs_path, output_dir)
    assert "L2" in run("stream", "unrecovered_failures", logs_path, output_dir)


def test_erase_and_expire_commands_update_the_archive(run, tmp_path):
    deletion = {"update_id": 1, "changed_at": NOON, "is_deleted": 1, "customer_id": 1}
    data_dir = write_tables(
        tmp_path, {"inference_logs": call_rows({}), "profile_updates": [deletion]}
    )
    warehouse = tmp_path / "warehouse"
    run("archive", f"{data_dir}/inference_logs.parquet", warehouse)
    assert "|2024-06-03|1|1|1|0|" in run("erase", data_dir, warehouse).replace(" ", "")
    assert "|2024-06|a|1|0|0|40|" in run("expire", warehouse, "2024-07-01").replace(
        " ", ""
    )
    assert run("leftovers", warehouse, "inference_logs_by_day") == ""


def test_charts_command_reads_from_live_warehouse(run, tmp_path):
    data_dir = write_tables(tmp_path, {"inference_logs": call_rows({})})
    warehouse = tmp_path / "live"
    assert "fact_daily_model_metrics" in run("update", data_dir, warehouse)
    assert "|leaderboard|avg_csat|a|4.0|" in run(
        "charts", warehouse, warehouse / "reports"
    ).replace(" ", "")


def test_stream_exits_when_required_data_dir_is_missing(run, tmp_path):
    with pytest.raises(SystemExit, match="--data-dir"):
        run("stream", "budget_alerts", tmp_path, tmp_path)
