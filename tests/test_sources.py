"""Tests for CSV I/O, strict line parsing, scratch directories and warehouse appends."""

import itertools
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from callmetry.sources import csv_files, csv_lines, scratch
from callmetry.sources.inputs import read_logs
from tests.builders import rows
from tests.comparison import assert_same_rows


def test_csv_round_trip_preserves_quotes_commas_backslashes_and_spaces(make, tmp_path):
    combinations = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product('",\\ #é', repeat=n)
    ]
    texts = [*combinations, "NA", "null", None]
    df = make.frame(
        "first string, n long, last string", [(text, 1, text) for text in texts]
    )
    assert_same_rows(csv_files.write_csv(df, str(tmp_path / "out")), df)


def test_csv_round_trip_preserves_logs_but_reads_empty_strings_as_null(
    spark, awkward_dir, tmp_path
):
    logs = read_logs(spark, awkward_dir)
    path = str(tmp_path / "out")
    csv_files.write_csv(logs, path)
    assert rows(csv_files.read_csv(spark, path, logs.schema)) == rows(
        logs.replace("", None)
    )


@pytest.mark.parametrize("text", ["a,b\n1,oops\n", "b,a\n1,2\n"])
def test_read_csv_fails_on_invalid_value_or_header(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(Py4JJavaError):
        csv_files.read_csv(
            spark, str(tmp_path), StructType.fromDDL("a long, b long")
        ).collect()


def test_parse_lines_assigns_first_matching_outcome(make):
    schema = StructType.fromDDL(
        "id string, n long, x double, day date, time timestamp_ntz"
    )
    # The malformed lines are synthetic test data.
    outcomes = {
        "": "skipped",
        "id,n,x,day,time": "skipped",
        "a,1,1,": "bad_shape",
        "a,1,1,,,": "bad_shape",
        '"a,1,1,,': "bad_shape",
        'a"b,1,1,,': "bad_shape",
        '"a"b,1,1,,': "bad_shape",
        'a,1,1,,,"': "bad_shape",
        ",oops,,,": "missing_id",
        '"",1,,,': "missing_id",
        "a, 1,,,": "bad_value",
        "a,1.0,,,": "bad_value",
        "a,9223372036854775808,,,": "bad_value",
        "a,,1e999,,": "bad_value",
        "a,,NaN,,": "bad_value",
        "a,,,2025-02-29,": "bad_value",
        "a,,,0000-01-01,": "bad_value",
        "a,,,,2025-03-01": "bad_value",
        '" ""a"",\\","-7",2e-3,2024-02-29,2024-03-10 02:30:00': "accepted",
        '"' + 'x""' * 20_000 + '",,,,': "accepted",
    }
    lines = make.frame("number int, line_text string", list(enumerate(outcomes)))
    parsed = rows(
        csv_lines.parse_lines(lines, schema), "number", "outcome", *schema.names
    )
    assert [row[1] for row in parsed] == list(outcomes.values())
    assert parsed[-2][2:] == (
        ' "a",\\',
        -7,
        0.002,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    )
    assert parsed[-1][2:] == ('x"' * 20_000, None, None, None, None)


def test_shape_check_accepts_exactly_the_well_formed_csv_lines(make):
    def generate_strings(max_length):
        return [
            "".join(t)
            for n in range(max_length + 1)
            for t in itertools.product('x",', repeat=n)
        ]

    unquoted = {text: text for text in generate_strings(6) if not set(text) & set('",')}
    fields = unquoted | {
        '"' + text.replace('"', '""') + '"': text for text in generate_strings(4)
    }
    expected = {
        f"{first},{second}": (fields[first] or None, fields[second] or None)
        for first, second in itertools.product(fields, repeat=2)
        if len(first + second) < 7
    }
    lines = make.frame(
        "line string, line_text string", [(text, text) for text in generate_strings(7)]
    )
    parsed = csv_lines.parse_lines(
        lines, StructType.fromDDL("a string, b string")
    ).collect()
    well_formed = [row for row in parsed if row.outcome in ("accepted", "missing_id")]
    assert {row.line: (row.a, row.b) for row in well_formed} == expected


def test_line_numbers_are_continuous_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "700")
    settings("spark.sql.files.openCostInBytes", "1")
    for name, size in (("long.csv", 400), ("short.csv", 40)):
        lines = [f"{n},bad" if n % 37 == 0 else f"{n},1" for n in range(1, size)]
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    raw_lines = csv_lines.add_file_metadata(spark.read.text(str(tmp_path)))
    result = csv_lines.validate_file_lines(
        raw_lines, StructType.fromDDL("id long, n long")
    )
    expected = [(n, f"{n},bad", "bad_value") for n in [37, *range(37, 400, 37)]]
    assert rows(result.rejected, "line_no", "line_text", "reason") == expected


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_dirs(spark):
    unscoped_dir = Path(urlparse(scratch.create_scratch_dir(spark)).path)
    with scratch.scratch_scope():
        scoped_dir = Path(urlparse(scratch.create_scratch_dir(spark)).path)
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(urlparse(scratch.get_checkpoint_dir(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_append_ignores_uncommitted_output_of_crashed_write(spark, warehouse):
    # Simulate the output left when an application crashes between task commit and job commit.
    warehouse.overwrite(
        "t/_temporary/0/task_202501010000_0000_m_000000", spark.range(3)
    )
    warehouse.append("t", spark.range(3))
    assert rows(warehouse.read("t")) == [(0,), (1,), (2,)]
