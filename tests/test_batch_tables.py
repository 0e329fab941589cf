"""Tests for idempotent writes, atomic commits and compaction in batch tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, xxhash64

from callmetry.functions.aggregates import sum_by_keys
from callmetry.sources import filesystem
from callmetry.sources.batch_tables import (
    COMPACT_AFTER,
    AppendTable,
    UpsertTable,
    list_superseded_paths,
)
from tests.builders import rows

SCHEMA = "key long, n long"


def layers(warehouse):
    table_path = Path(warehouse.path("t"))
    return sorted(
        {
            str(file.parent.relative_to(table_path))
            for file in table_path.rglob("*.parquet")
        }
    )


def test_upserts_persist_after_compaction_and_reopening(make, warehouse, settings):
    def open_table():
        return UpsertTable(warehouse, "t", initial_df.schema, ["key"])

    settings(COMPACT_AFTER, "2")
    initial_df = make.frame(SCHEMA, [(1, 1), (2, 2), (3, 3)])
    reader, writer = open_table(), open_table()
    assert rows(reader.read()) == []
    writer.initialise(initial_df)
    writer.upsert("a/1", make.frame(SCHEMA, [(1, 0), (2, 20)]), delete_if=col("n") == 0)
    writer.upsert("b-2", make.frame(SCHEMA, [(2, 21), (4, 4)]))
    assert rows(reader.read(before="b-2")) == [(2, 20), (3, 3)]
    open_table().upsert(
        "c 3", make.frame(SCHEMA, [(1, 10), (3, 0)]), delete_if=col("n") == 0
    )
    open_table().upsert("a/1", make.frame(SCHEMA, [(9, 9)]))
    open_table().initialise(initial_df)
    assert rows(reader.read()) == [(1, 10), (2, 21), (4, 4)]


def test_uncommitted_batch_is_invisible_and_applied_once_on_retry(make, warehouse):
    counts = make.frame(SCHEMA, [(1, 5), (2, 1)])
    table = AppendTable(
        warehouse, "t", counts.schema, sum_by_keys(["key"]), partition_by="key"
    )
    table.add("first", counts)
    warehouse.overwrite("t/000000001", counts)
    # Simulate a torn write of the manifest.
    warehouse.location("t/_manifest-1").write_text('{"commit": 1, "batch": "sec')
    assert not table.has("second") and table.read().count() == 2

    for _ in range(2):
        table.add("second", counts)
    table.compact()
    assert rows(table.read()) == [(1, 10), (2, 2)] and table.has("second")
    assert layers(warehouse) == ["000000002/part=1", "000000002/part=2"]


def test_compaction_skips_unchanged_partitions_and_large_base_layer(
    spark, warehouse, settings
):
    settings(COMPACT_AFTER, "3")
    initial_df = spark.range(20_000).select(
        col("id").alias("key"), xxhash64("id").alias("n")
    )
    table = UpsertTable(
        warehouse, "t", initial_df.schema, ["key"], partition_by=col("key") % 2
    )
    table.initialise(initial_df)
    for key in (1, 3, 5, 7):
        table.upsert(
            str(key), initial_df.filter(col("key") == key), delete_if=lit(True)
        )

    assert layers(warehouse) == [
        "000000000/part=0",
        *(f"00000000{n}/part=1" for n in (0, 3, 4, 5, 6)),
    ]
    assert rows(table.read().filter("key < 10"), "key") == [
        (0,),
        (2,),
        (4,),
        (6,),
        (8,),
        (9,),
    ]
    assert all("/part=0/" in file for file in table.read(["0"]).inputFiles())


def test_superseded_files_from_earlier_run_are_listed_not_deleted(
    make, warehouse, monkeypatch
):
    counts = make.frame(SCHEMA, [(1, 5)])
    table = AppendTable(warehouse, "t", counts.schema)
    table.add("earlier run", counts)
    monkeypatch.setattr(filesystem, "_own_folders", set())
    table.add("this run", counts)
    table.compact()
    assert layers(warehouse) == ["000000000", "000000002"]
    assert list_superseded_paths(warehouse.below("t")) == [
        warehouse.path("t/000000000")
    ]


def test_missing_layer_raises_instead_of_returning_empty_table(make, warehouse):
    warehouse.location("t/_manifest-0").write_text(
        '{"commit": 0, "parts": {"a": {"0": 1}}}'
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        UpsertTable(warehouse, "t", make.frame(SCHEMA, []).schema, ["key"]).read()
