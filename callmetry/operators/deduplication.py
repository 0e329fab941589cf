"""Deduplicate redelivered records and select the latest version of each record."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from callmetry.functions.nulls import is_true
from callmetry.operators.lookups import is_broadcastable, get_shuffle_partitions
from callmetry.sources.scratch import materialize
from callmetry.sources.warehouse import get_partition_values

# The Bloom filter bitmap has at most 2**16 pages of 64 words, or 55 MB. With 16 million ids, its
# false positive rate is below 1%.
_PAGE_BITS = 16

# Session config key for the number of rows that one task holds for comparison or sorting.
ROWS_PER_TASK = "spark.callmetry.rowsPerTask"

# The task count is estimated by sampling about this many ids per task, up to a maximum fraction.
_SAMPLES_PER_TASK = 200
_MAX_SAMPLE_FRACTION = 0.05

BUCKET_COLUMN = "_share"


def deduplicate_calls(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``log_id``, with that id and the given columns.

    Rows with the same id are exact duplicates, so ``distinct`` is enough. Unlike ``dropDuplicates``
    on the id, it needs no sort to retain string columns. The ids are scanned once eagerly, and logs
    too large for a default shuffle are spread over more partitions.
    """
    rows, required_partitions = _prepare_partitioning(logs.select("log_id", *columns))
    # Adaptive query execution may coalesce a default shuffle down to one partition per core.
    if required_partitions <= min(
        get_shuffle_partitions(rows), _get_default_parallelism(rows)
    ):
        return rows.distinct()
    return _deduplicate_in_buckets(
        rows, max(required_partitions, _get_default_parallelism(rows))
    ).drop(BUCKET_COLUMN)


def deduplicate_calls_with_buckets(
    logs: DataFrame, *columns: Column | str
) -> tuple[DataFrame, int]:
    """Like :func:`deduplicate_calls`, but add :data:`BUCKET_COLUMN` and return the bucket count.

    A task holds all its calls in memory, so the bucket count grows with the input while bucket size
    stays bounded. An aggregation whose keys include the bucket needs no further shuffle.
    """
    rows, required_partitions = _prepare_partitioning(logs.select("log_id", *columns))
    num_buckets = max(required_partitions, _get_default_parallelism(rows))
    return _deduplicate_in_buckets(rows, num_buckets), num_buckets


def compute_num_partitions(rows: DataFrame) -> int:
    """Count a stored table and return the partitions needed at :data:`ROWS_PER_TASK` rows each."""
    return max(
        math.ceil(rows.count() / _get_rows_per_task(rows)),
        _get_default_parallelism(rows),
    )


def deduplicate_in_time_partitions(logs: DataFrame) -> DataFrame:
    """Return the distinct rows, range-partitioned by time into partitions of bounded size."""
    rows, required_partitions = _prepare_partitioning(logs)
    return rows.repartitionByRange(
        max(required_partitions, _get_default_parallelism(rows)), "timestamp", "log_id"
    ).distinct()


def find_new_calls(
    incoming: DataFrame,
    existing: DataFrame,
    compared: Sequence[str] = (),
    part: str | None = None,
) -> DataFrame:
    """Return one incoming row per combination of id and ``compared`` columns not yet stored.

    The existing table is first prefiltered map-side to approximately the incoming ids, so the full
    table is scanned but not shuffled. If ``part`` names its partition column, columns other than
    the id are read only from partitions with a matching id.
    """
    existing = prefilter_by_ids(existing, incoming.select("log_id"))
    if part:
        existing = existing.filter(col(part).isin(get_partition_values(existing, part)))
    column_matches = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in compared
    ]
    join_conditions = [col("new.log_id") == col("old.log_id"), *column_matches]
    deduplicated = incoming.dropDuplicates(["log_id", *compared])
    return deduplicated.alias("new").join(
        existing.alias("old"), join_conditions, "left_anti"
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``.

    Uses an aggregation instead of a window, so partial aggregation reduces a key with many
    versions to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def prefilter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that match ``ids``, with a few false positives if the id set is large.

    The join key consists of all the columns of ``ids``. An id set too large to broadcast is
    replaced by a broadcast Bloom filter that sets three bits per id.
    """
    if is_broadcastable(ids):
        return df.join(broadcast(ids), ids.columns, "left_semi")
    return df.join(*_build_id_bitmap(ids), "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join exactly on ``ids``, shuffling at most the rows :func:`prefilter_by_ids` keeps."""
    if is_broadcastable(ids):
        return df.join(broadcast(ids), ids.columns, "left_anti")
    bitmap, might_contain = _build_id_bitmap(ids)
    false_positives = df.join(bitmap, might_contain, "left_semi").join(
        ids, ids.columns, "left_anti"
    )
    return df.join(bitmap, might_contain, "left_anti").unionByName(false_positives)


def _build_id_bitmap(ids: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the ids and the join condition that tests membership."""
    id_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in ids.schema))
    word, *bits = (
        shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    page = shiftrightunsigned(id_hash, 64 - _PAGE_BITS)
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, bit) for bit in bits)
    )
    bitmap = (
        ids.groupBy(page.alias("_page"), word.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy("_page")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("_words"))
    )
    might_contain = (page == col("_page")) & (
        col("_words")[word].bitwiseAND(mask) == mask
    )
    return broadcast(materialize(bitmap)), might_contain


def _deduplicate_in_buckets(rows: DataFrame, num_buckets: int) -> DataFrame:
    bucketed = rows.withColumn(
        BUCKET_COLUMN, pmod(xxhash64("log_id"), num_buckets).cast("int")
    )
    return bucketed.repartitionById(num_buckets, BUCKET_COLUMN).distinct()


def _prepare_partitioning(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows and an estimated partition count for :data:`ROWS_PER_TASK` rows each.

    Hot ids with enough duplicates to fill a task are deduplicated first, using map-side
    aggregation. The estimates affect only partitioning: every distinct row is returned.
    """
    fraction = min(_MAX_SAMPLE_FRACTION, _SAMPLES_PER_TASK / _get_rows_per_task(rows))
    samples_per_task = max(1.0, fraction * _get_rows_per_task(rows))
    id_counts = rows.select("log_id").sample(fraction, seed=0).groupBy("log_id").count()
    hot_id = when(col("count") > samples_per_task, col("log_id"))
    sample_size, hot_ids = id_counts.agg(F.sum("count"), collect_list(hot_id)).first()
    if hot_ids:
        is_hot = is_true(col("log_id").isin(hot_ids))
        rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    return rows, math.ceil((sample_size or 0) / samples_per_task)


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(ROWS_PER_TASK, "500000"))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
