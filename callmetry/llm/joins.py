"""Joins for skewed corpora, where one text, passage or address may be a third of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from callmetry.functions.nulls import zero_if_null
from callmetry.operators.lookups import computed_lookup, get_shuffle_partitions

ROW_COUNT_COLUMN = "n_rows"

# A hot key must hold more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 2**16
_MIN_ROWS_PER_SALT = 32


def salted_join(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its materialized per-key aggregates, which include :data:`ROW_COUNT_COLUMN`.

    Hot keys are salted with a hash of the row to spread them across tasks, and their aggregates
    are replicated for each salt value. Only the bounded list of hot keys is broadcast.
    """
    row_count = col(ROW_COUNT_COLUMN)
    keys = list(keys)
    total_rows = aggregates.agg(zero_if_null(F.sum(row_count))).first()[0]
    rows_per_salt = max(_MIN_ROWS_PER_SALT, math.ceil(total_rows / _MAX_HOT_KEYS))
    n_salts = least(
        ceil(row_count / rows_per_salt), lit(4 * get_shuffle_partitions(df))
    ).alias("_salts")
    hot_keys = broadcast(
        aggregates.filter(row_count > rows_per_salt).select(*keys, n_salts)
    )
    salts_per_key = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), salts_per_key)
    )
    exploded = aggregates.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        salted.drop("_salts")
        .join(exploded.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving all document columns.

    The rejected ids are broadcast if small enough, which avoids shuffling the texts.
    """
    rejected_ids = computed_lookup(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
