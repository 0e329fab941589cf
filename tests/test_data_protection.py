"""Tests that retention and customer erasure remove data while keeping totals correct."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from callmetry.curated import CUSTOMER_USAGE_TABLE
from callmetry.curated.customers import build_customer_usage
from callmetry.curated.tables import CuratedTables
from callmetry.ingest.archive import ARCHIVE_TABLE, LogArchive
from callmetry.maintenance.erasure import CustomerErasure, find_deleted_customers
from callmetry.maintenance.retention import RetentionManager
from callmetry.sources import filesystem
from callmetry.sources.warehouse import Warehouse
from tests.builders import offset_from_noon, made_up_stop, rows

CUTOFF_DATE = date(2024, 6, 4)


def list_files_by_day(warehouse):
    partition_dirs = Path(warehouse.path(ARCHIVE_TABLE)).glob("log_day=*")
    return {
        path.name.partition("=")[2]: sorted(path.glob("*.parquet"))
        for path in partition_dirs
    }


def test_expiry_preserves_totals_after_interruption_rerun_and_late_data(
    make, warehouse
):
    archive = LogArchive(warehouse)
    retained_call = {"timestamp": offset_from_noon(hours=12)}
    archive.add_new(
        make.logs({"csat_score": 1}, retained_call, {"timestamp": None, "model": None})
    )
    archive.add_new(
        make.logs(
            {**retained_call, "log_id": "second", "customer_id": 2, "cost_usd": None}
        )
    )
    expected_usage = [
        ("2024-06", "a", 1, 2, 2, 120, 2.0, 3.0),
        ("undated", "unknown", 0, 1, 1, 40, 1.0, 4.0),
    ]

    RetentionManager(warehouse).summarise(CUTOFF_DATE)
    assert rows(RetentionManager(warehouse).all_time_usage()) == expected_usage
    archive.add_new(make.logs({"log_id": "late", "csat_score": 3}))
    for _ in range(2):
        RetentionManager(warehouse).expire(CUTOFF_DATE)
    assert rows(RetentionManager(warehouse).all_time_usage()) == [
        ("2024-06", "a", 2, 2, 2, 160, 3.0, 3.0),
        expected_usage[1],
    ]
    assert {day: len(files) for day, files in list_files_by_day(warehouse).items()} == {
        "2024-06-04": 1,
        "undated": 1,
    }


def test_expired_files_from_earlier_run_are_hidden_and_listed_as_retired(
    make, warehouse, monkeypatch
):
    archive = LogArchive(warehouse)
    archive.rebuild(make.logs({}))
    monkeypatch.setattr(filesystem, "_own_folders", set())
    for _ in range(2):
        RetentionManager(warehouse).expire(CUTOFF_DATE)
    (file,) = list_files_by_day(warehouse)["2024-06-03"]
    assert archive.retired_files() == [f"log_day=2024-06-03/{file.name}"]
    assert rows(
        RetentionManager(warehouse).all_time_usage(), "expired_calls", "kept_calls"
    ) == [(1, 0)]
    assert archive.read().count() == 0


def test_customer_is_deleted_only_if_latest_update_is_a_delete(make):
    updates = make.updates(
        {"customer_id": 1, "is_deleted": 1},
        {"customer_id": 1},
        {"customer_id": 2, "is_deleted": 1},
        {"customer_id": 2, "changed_at": offset_from_noon(days=-1)},
    )
    assert rows(find_deleted_customers(updates)) == [(2,)]


def test_interrupted_erasure_completes_on_retry_and_applies_to_later_loads(
    make, warehouse
):
    logs = make.logs({}, {"customer_id": 2}, {"timestamp": offset_from_noon(days=1)})
    usage = build_customer_usage(logs, make.profiles({}, {"customer_id": 2}))
    archive = LogArchive(warehouse)
    curated = CuratedTables(warehouse)
    archive.rebuild(logs)
    curated.publish(CUSTOMER_USAGE_TABLE, usage)
    unaffected_files = list_files_by_day(warehouse)["2024-06-04"]
    to_erase = make.profiles({"customer_id": 2})

    with made_up_stop(Warehouse, "replace_partitions"):
        CustomerErasure(warehouse).erase(to_erase)
    CustomerErasure(warehouse).erase(to_erase)
    assert rows(curated.read(CUSTOMER_USAGE_TABLE), "customer_id") == [(1,)]
    archive.reload_days(logs.filter("timestamp < '2024-06-04'"))
    curated.publish(CUSTOMER_USAGE_TABLE, usage)

    assert rows(CustomerErasure(warehouse).audit()) == [
        (CUSTOMER_USAGE_TABLE, "all", 1, 1, 0, 1),
        (ARCHIVE_TABLE, "2024-06-03", 1, 2, 1, 1),
        (ARCHIVE_TABLE, "2024-06-04", 0, 1, 0, 1),
    ]
    assert list_files_by_day(warehouse)["2024-06-04"] == unaffected_files
    tables_with_customer = {
        file.relative_to(warehouse.root).parts[0]
        for file in Path(warehouse.root).rglob("*.parquet")
        if 2 in pq.ParquetFile(file).read().to_pydict().get("customer_id", ())
    }
    assert tables_with_customer == {"erased_customers"}
