"""Deterministic range partitioning, with bounds chosen by key hash instead of random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, pmod, when, xxhash64

# Session config key for the mean number of keys per range.
KEYS_PER_RANGE = "spark.callmetry.keysPerRange"

# Keeps the list of bounds small; beyond this limit, the ranges get larger instead.
_MAX_BOUNDS = 2**15


def compute_range_bounds(df: DataFrame, key: str) -> list:
    """Return the sorted keys at which a new range starts, selected by hashing each key."""
    keys_per_range = int(df.sparkSession.conf.get(KEYS_PER_RANGE, "2000000"))
    boundary_keys = (
        df.filter(pmod(xxhash64(key), keys_per_range) == 0).select(key).distinct()
    )
    return sorted(
        row[key] for row in boundary_keys.orderBy(xxhash64(key)).take(_MAX_BOUNDS)
    )


def find_range_index(key: str, bounds: Sequence) -> Column:
    """Return the zero-based index of a key's range, using binary search."""
    if not bounds:
        return lit(0)
    lower_bounds = lit(list(bounds))
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step - 1) <= col(key), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
