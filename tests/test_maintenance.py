"""Tests that incrementally maintained tables match a full rebuild, regardless of batching."""

from datetime import date
from pathlib import Path

from callmetry import schemas
from callmetry.curated.customers import build_customer_usage
from callmetry.maintenance import change_feeds, queries
from callmetry.maintenance.change_feeds import VersionedTable
from callmetry.maintenance.incremental_usage import IncrementalUsage
from callmetry.maintenance.restatement import RestatableFacts
from callmetry.operators.key_ranges import KEYS_PER_RANGE
from callmetry.plans.requests import run_report
from callmetry.sources.inputs import read_logs, read_profiles
from tests.awkward_data import write_tables
from tests.builders import offset_from_noon, call_rows, revision_rows, rows


def test_stale_and_duplicate_revisions_are_ignored(make, warehouse):
    calls = VersionedTable(warehouse, "calls", change_feeds.CALL_REVISIONS)
    calls.initialise(
        make.logs({"log_id": "kept"}, {"log_id": "gone"}, {"log_id": "refund"})
    )
    newer = make.revisions(
        {"revision_id": 5, "log_id": "gone", "is_deleted": 1},
        {"revision_id": 6, "log_id": "refund", "cost_usd": None},
        {"revision_id": 7, "log_id": "unknown", "is_deleted": 1},
    )
    older = make.revisions(
        *(
            {"revision_id": n, "log_id": id_}
            for n, id_ in enumerate(["gone", "refund", "unknown"])
        )
    )
    assert calls.apply("newer", newer).count() == 3
    assert calls.apply("older and again", older.unionByName(newer)).count() == 0
    assert rows(calls.read(), "log_id", "cost_usd") == [("kept", 1.0), ("refund", None)]


def test_equal_sized_backlogs_are_each_applied_exactly_once(spark, warehouse, tmp_path):
    def apply_revision(folder, *revision):
        (tmp_path / folder).mkdir()
        change = dict(zip(("revision_id", "log_id", "cost_usd"), revision, strict=True))
        tables = {
            "inference_logs": call_rows({}, {}),
            "log_revisions": revision_rows(change),
        }
        data_dir = write_tables(tmp_path / folder, tables)
        calls = queries.merge_log_revisions(spark, data_dir, warehouse.root)
        facts = queries.restate_daily_metrics(spark, data_dir, warehouse.root)
        return rows(calls, "cost_usd") + rows(facts, "total_cost_usd")

    assert apply_revision("first", 1, "L00000", 5.0) == [(1.0,), (5.0,), (6.0,)]
    assert apply_revision("second", 2, "L00001", 9.0) == [(5.0,), (9.0,), (14.0,)]
    files = sorted(Path(warehouse.root).rglob("*.parquet"))
    assert apply_revision("first again", 1, "L00000", 5.0) == [(5.0,), (9.0,), (14.0,)]
    assert sorted(Path(warehouse.root).rglob("*.parquet")) == files
    leaderboard = run_report(warehouse, str(tmp_path / "reports"), "model_leaderboard")
    assert rows(leaderboard, "total_cost_usd") == [(14.0,)]


def test_same_id_range_with_different_content_gets_new_batch_name(make):
    def get_batch_names(*ids):
        updates = make.updates(*({"update_id": update_id} for update_id in ids))
        return [
            name for name, _ in change_feeds.batch_by_id_range(updates, "update_id", 1)
        ]

    assert (
        get_batch_names(1, 2, 9) == get_batch_names(9, 1, 2) != get_batch_names(1, 3, 9)
    )


def test_batch_reads_and_writes_only_affected_key_ranges(make, warehouse, settings):
    settings(KEYS_PER_RANGE, "40")
    calls = VersionedTable(warehouse, "calls", change_feeds.CALL_REVISIONS)
    calls.initialise(make.logs(*[{}] * 200))
    reopened = VersionedTable(warehouse, "calls", change_feeds.CALL_REVISIONS)
    reopened.apply(
        "refund",
        make.revisions({"revision_id": 1, "log_id": "L00150", "cost_usd": 0.0}),
    )

    def get_partition_dirs(df):
        return {Path(file).parent.name for file in df.inputFiles()}

    replaced = reopened.replaced_by("refund")
    assert rows(replaced, "log_id", "cost_usd") == [("L00150", 1.0)]
    assert (
        len(get_partition_dirs(replaced)) == 1 < len(get_partition_dirs(calls.read()))
    )
    assert rows(calls.read(), "cost_usd") == [(0.0,), *[(1.0,)] * 199]


def test_restatement_moves_call_to_new_date_and_deletes_empty_fact(make, warehouse):
    logs = make.logs(
        {"log_id": "moves"}, {"log_id": "stays", "timestamp": offset_from_noon(days=1)}
    )
    revisions = make.revisions(
        {"revision_id": 1, "log_id": "moves", "timestamp": offset_from_noon(days=2)}
    )
    facts = RestatableFacts(warehouse)
    for batch, expected_dates in (
        ("first run", [date(2024, 6, 3), date(2024, 6, 5)]),
        ("second run", []),
    ):
        facts.initialise(logs)
        assert facts.restate(batch, logs, revisions) == expected_dates
        assert rows(facts.read(), "date", "total_calls", "restated") == [
            (date(2024, 6, 4), 1, False),
            (date(2024, 6, 5), 1, True),
        ]


def test_call_restated_twice_leaves_no_fact_on_intermediate_date(make, warehouse):
    logs = make.logs({"log_id": "moves"})
    revisions = [
        {"revision_id": n, "log_id": "moves", "timestamp": offset_from_noon(days=n)}
        for n in (1, 2)
    ]
    facts = RestatableFacts(warehouse)
    facts.initialise(logs)
    facts.restate("first move", logs, make.revisions(revisions[0]))
    facts.restate("both moves", logs, make.revisions(*revisions))
    assert rows(facts.read(), "date") == [(date(2024, 6, 5),)]


def test_incremental_usage_matches_full_rebuild(
    spark, make, awkward_rows, awkward_dir, warehouse
):
    def add_batch(index):
        logs = make.table(
            schemas.INFERENCE_LOGS, awkward_rows["inference_logs"][index::3]
        )
        return IncrementalUsage(warehouse).add(f"part {index}", logs)

    assert [add_batch(index) for index in (0, 1, 0, 2)] == [True, True, False, True]
    profiles = read_profiles(spark, awkward_dir)
    rebuilt = build_customer_usage(read_logs(spark, awkward_dir), profiles)
    assert rows(IncrementalUsage(warehouse).read(profiles)) == rows(rebuilt)
