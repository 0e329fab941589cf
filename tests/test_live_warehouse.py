"""Tests that curated tables match a full rebuild after new calls, revisions and profile changes."""

import pytest

from callmetry import schemas
from callmetry.curated import CALL_TABLES, DAILY_METRICS_TABLE, customers, model_metrics
from callmetry.curated.tables import CuratedTables, UnfinishedLoadError
from callmetry.maintenance.change_feeds import VersionedTable
from callmetry.maintenance.live_warehouse import LiveWarehouse
from callmetry.operators import lookups
from callmetry.operators.deduplication import (
    ROWS_PER_TASK,
    deduplicate_in_time_partitions,
)
from callmetry.plans.update import run_update
from tests.builders import offset_from_noon, made_up_stop, rows
from tests.comparison import shuffled_rows


def test_out_of_order_and_interrupted_updates_match_full_rebuild(
    make, warehouse, tmp_path
):
    unchanged_call = {
        "log_id": "stays",
        "timestamp": offset_from_noon(days=-40),
        "model": "b",
        "customer_id": 2,
    }
    deleted_call = {"log_id": "gone", "use_case": "chat", "timestamp": None}
    revised_call = {
        "log_id": "moves",
        "timestamp": offset_from_noon(days=30),
        "customer_id": 2,
        "cost_usd": 5.0,
    }
    early_revision = {"log_id": "early", "customer_id": 3, "csat_score": 1}
    live = LiveWarehouse(warehouse)
    curated = CuratedTables(warehouse)
    initial_calls = make.logs(
        unchanged_call, unchanged_call, deleted_call, {"log_id": "moves"}
    )
    live.initialise(
        initial_calls, make.profiles({}, {"customer_id": 2}, {"customer_id": 4})
    )

    revisions = make.revisions(
        {"revision_id": 7, "log_id": "gone", "is_deleted": 1},
        {"revision_id": 8, **revised_call},
        {"revision_id": 9, **early_revision},
    )
    for target_class, method_name in (
        (VersionedTable, "apply"),
        (LiveWarehouse, "_refresh_usecases"),
    ):
        with made_up_stop(target_class, method_name):
            live.revise_calls("monday", revisions)
    with pytest.raises(UnfinishedLoadError):
        curated.read(DAILY_METRICS_TABLE)
    upserted_df = curated.maintained(DAILY_METRICS_TABLE).upserted_by(
        "revisions monday"
    )
    assert rows(upserted_df, "date") == [
        (offset_from_noon().date(),),
        (offset_from_noon(days=30).date(),),
    ]

    # Synthetic CSV rows: a call that arrives after its revision, a duplicated new call and a truncated row.
    fields = ",2024-06-03 12:00:00,1,a,qa,30,10,40,100.0,1.0,,4,1"
    lines = [
        ",".join(schemas.INFERENCE_LOGS.names),
        *(log_id + fields for log_id in ("early", "new", "new")),
        "cut,",
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "calls.csv").write_text("\n".join(lines))
    profile_updates = make.updates(
        {"customer_id": 3}, {"customer_id": 4, "is_deleted": 1}
    )
    run_update(warehouse, str(tmp_path / "landing"), profile_updates=profile_updates)
    live.revise_calls("monday", revisions)

    expected_calls = make.logs(
        unchanged_call, revised_call, early_revision, {"log_id": "new"}
    )
    profiles = make.profiles(*({"customer_id": customer} for customer in (1, 2, 3)))
    assert [rows(curated.read(name)) for name in CALL_TABLES] == [
        rows(model_metrics.daily_model_metrics(expected_calls)),
        rows(customers.build_customer_usage(expected_calls, profiles)),
        rows(model_metrics.usecase_performance(expected_calls)),
    ]


def test_update_requires_initial_load(make, warehouse):
    with pytest.raises(RuntimeError, match="initialise"):
        LiveWarehouse(warehouse).add_calls("monday", make.logs({}))


def test_calls_are_shuffled_once_on_load_and_not_again_on_revision(
    spark, make, warehouse, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    initial_calls = [
        {"log_id": f"L{n}", "customer_id": n % 2, "latency_ms": None}
        for n in range(5000)
    ]
    live = LiveWarehouse(warehouse)
    profiles = make.profiles({"customer_id": 0}, {})
    with shuffled_rows(spark) as load_rows_per_task:
        live.initialise(make.logs(*initial_calls), profiles)

    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    revised_call = {**initial_calls[0], "customer_id": 1, "cost_usd": 7.0}
    with shuffled_rows(spark) as revision_rows_per_task:
        live.revise_calls("monday", make.revisions({"revision_id": 1, **revised_call}))

    expected_calls = make.logs(revised_call, *initial_calls[1:])
    assert [rows(CuratedTables(warehouse).read(name)) for name in CALL_TABLES] == [
        rows(model_metrics.daily_model_metrics(expected_calls)),
        rows(customers.build_customer_usage(expected_calls, profiles)),
        rows(model_metrics.usecase_performance(expected_calls)),
    ]
    assert sum(load_rows_per_task) < 6000 and sum(revision_rows_per_task) < 1000


def test_heavily_duplicated_rows_are_deduplicated_before_initial_load_shuffle(
    spark, make, settings
):
    settings(ROWS_PER_TASK, "200")
    logs = make.logs(
        *[{"log_id": "flood"}] * 3000, {"log_id": "flood", "model": "b"}, {}
    )
    with shuffled_rows(spark) as rows_per_task:
        result = rows(deduplicate_in_time_partitions(logs))
    assert result == rows(logs.distinct()) and max(rows_per_task) < 200
