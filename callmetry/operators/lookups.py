"""Join calls with lookup tables, which are broadcast only after their size has been measured.

Calls join on a few hot keys, such as the model or the largest customer, so a plain shuffle join
is both large and skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from callmetry.functions.nulls import zero_if_null
from callmetry.session import SHUFFLE_PARTITIONS
from callmetry.sources.scratch import materialize_with_metric

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table, excluding the fields.
_ROW_OVERHEAD_BYTES = 64

# Maximum size of an array element, assuming it is a number or a pair of numbers.
_ELEMENT_BYTES = 32

# Keys with at least this fraction of the calls are salted across all shuffle partitions.
_HOT_KEY_FRACTION = 0.002


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the memory needed to broadcast ``df``."""
    string_sizes = [
        zero_if_null(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    array_sizes = [
        zero_if_null(array_size(name)).cast("long") * _ELEMENT_BYTES
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_size = sum(
        string_sizes + array_sizes, lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    )
    return zero_if_null(F.sum(row_size)).alias("size")


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a stored table and return whether it is small enough to broadcast."""
    return df.agg(estimate_size_in_bytes(df)).first().size <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small; pass ``size`` to skip measuring it.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    is_small = is_broadcastable(lookup) if size is None else size <= MAX_BROADCAST_BYTES
    return broadcast(lookup) if is_small else lookup


def computed_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup, measuring its size in the same pass, and broadcast it if small."""
    return broadcast_if_small(
        *materialize_with_metric(lookup, estimate_size_in_bytes(lookup))
    )


def left_join_skewed(
    calls: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Left-join calls with a stored lookup that grows with the data, such as a customer table.

    A small lookup is broadcast. Otherwise the hot keys are salted: their calls are distributed
    across all partitions by ``log_id``, and only their lookup rows are replicated for each salt.
    Pass ``traffic`` to detect hot keys from a cheaper table with the same keys as ``calls``.
    """
    if is_broadcastable(lookup):
        return calls.join(broadcast(lookup), list(keys), "left")

    key_hash = xxhash64(*(col(name).cast(calls.schema[name].dataType) for name in keys))
    hashes = (calls if traffic is None else traffic).select(key_hash.alias("key"))
    is_hot = key_hash.isin(hashes.stat.freqItems(["key"], _HOT_KEY_FRACTION).first()[0])
    num_salts = when(is_hot, get_shuffle_partitions(calls)).otherwise(1)
    salted_calls = calls.withColumn("_salt", pmod(F.hash("log_id"), num_salts))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_calls.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
