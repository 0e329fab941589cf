"""Strict line-by-line parsing of CSV files that may contain malformed records.

Spark's CSV reader pads short lines, tolerates stray quotes and does not report line numbers.
This module validates each line independently with built-in string functions and assigns one of the
outcomes below. Multiline fields are not allowed, so files of any size can be split across tasks.
"""

import math
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, StructType

from callmetry import schemas
from callmetry.sources.scratch import materialize

SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
MISSING_ID = "missing_id"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"
REJECTIONS = (BAD_SHAPE, MISSING_ID, BAD_VALUE)
OUTCOMES = (SKIPPED, *REJECTIONS, ACCEPTED)

REJECTED_LINES = StructType(
    [*schemas.CSV_LINES, *schemas.build_schema(reason=schemas.STRING)]
)

# Matches a quoted or unquoted field and its comma, anchored to the previous match. Possessive
# quantifiers prevent a stack overflow in the regex engine on very long fields.
_NEXT_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^",]*+)),'

# Required format for each type. A cast alone would also accept " 7", "1d", "NaN" or "2025-3".
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    schemas.STRING: r"[^\n]++",
    schemas.LONG: r"-?\d++",
    schemas.DOUBLE: r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIMESTAMP: _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}",
}


class ParseResult(NamedTuple):
    """Typed records from valid lines, and invalid lines in the :data:`REJECTED_LINES` schema."""

    accepted: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into the columns of ``schema`` and add a validation ``outcome``.

    The outcome is the first of these that applies:

    * ``skipped``: the line is empty or is the header;
    * ``bad_shape``: a quote is misplaced, or the number of fields is wrong;
    * ``missing_id``: the first field is empty;
    * ``bad_value``: a field is invalid for its type;
    * ``accepted``.

    Empty fields, quoted or not, become null; other strings are preserved exactly. ``line_text`` is
    retained only for rejected lines.
    """
    text = col("line_text")
    row_pattern = "".join(
        f"(?:{_TYPE_PATTERNS[field.dataType]})?+\n" for field in schema
    )
    # Failed casts are expensive, so only split and cast lines that match the expected format.
    fields = when(
        col("_unquoted").rlike(rf"\A{row_pattern}\z"), split("_unquoted", "\n")
    )
    typed_columns, cast_failures = {}, []
    for i, column in enumerate(schema):
        field = get("_fields", i)
        typed_columns[column.name] = _cast_field(field, column.dataType)
        if column.dataType != schemas.STRING:
            cast_failures.append(isnull(column.name) & (field != ""))

    has_all_fields = col("_unquoted").rlike(rf"\A(?:[^\n]*+\n){{{len(schema)}}}\z")
    outcome = (
        when(text.isin("", ",".join(schema.names)), SKIPPED)
        .when(
            isnotnull(schema.names[0]) & ~reduce(or_, cast_failures, lit(False)),
            ACCEPTED,
        )
        .when(~has_all_fields, BAD_SHAPE)
        .when(col("_unquoted").startswith("\n"), MISSING_ID)
        .otherwise(BAD_VALUE)
    )
    return (
        lines.withColumn("_unquoted", _unquote(text))
        .withColumn("_fields", fields)
        .withColumns(typed_columns)
        .select(*lines.columns, outcome.alias("outcome"), *schema.names)
        .withColumn("line_text", when(col("outcome").isin(*REJECTIONS), text))
    )


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to each line of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split"),
        col("value").alias("line_text"),
    )


def validate_file_lines(lines: DataFrame, schema: StructType) -> ParseResult:
    """Parse the output of :func:`add_file_metadata` once and separate valid and invalid lines.

    Lines get consecutive IDs within each input split. The line counts of a file's earlier splits
    convert these to line numbers, so no file has to be sorted or processed by a single task.
    """
    with_ids = lines.withColumn("_id", monotonically_increasing_id())
    parsed = materialize(parse_lines(with_ids, schema))
    split_keys = ["file_name", "_split"]
    last_line_no = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_split")
    )
    offsets = (
        parsed.groupBy(*split_keys)
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .select(*split_keys, (last_line_no - col("_last_id")).alias("_offset"))
    )
    numbered = parsed.join(offsets, split_keys).withColumn(
        "line_no", col("_id") + col("_offset")
    )
    return ParseResult(
        _get_accepted_records(parsed, schema), _get_rejected_lines(numbered)
    )


def _get_accepted_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    return parsed.filter(col("outcome") == ACCEPTED).select(*schema.names)


def _get_rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(col("outcome").isin(*REJECTIONS))
    return rejected.withColumnRenamed("outcome", "reason").select(*REJECTED_LINES.names)


def _unquote(line: Column) -> Column:
    """Unquote a line's fields and terminate each with a newline.

    Any unparseable remainder is left after the last newline.
    """
    terminated = concat(line, lit(","))
    unquoted = replace(
        regexp_replace(terminated, _NEXT_FIELD_PATTERN, "$1$2\n"), lit('""'), lit('"')
    )
    return when(line.contains('"'), unquoted).otherwise(
        replace(terminated, lit(","), lit("\n"))
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty, invalid or non-finite."""
    value = when(field != "", field).try_cast(data_type)
    return (
        when(F.abs(value) < math.inf, value) if data_type == schemas.DOUBLE else value
    )
