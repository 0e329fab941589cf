"""Peak call concurrency per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    every,
    explode,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from callmetry.curated.model_metrics import DAILY_KEYS, prepare_daily_logs
from callmetry.functions.calendar import (
    MINUTE,
    SECOND,
    day_of,
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from callmetry.functions.numbers import floor_divide, shift_decimals
from callmetry.operators.deduplication import (
    BUCKET_COLUMN,
    deduplicate_calls_with_buckets,
)

# Duration of the per-model time block that one task processes. Must divide a day evenly.
_SWEEP_BLOCK = 15 * MINUTE

# Duration cap in microseconds: exceeds any timestamp but can be added to one without overflow.
_MAX_TIME_SENTINEL = 1e18


def compute_peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return the peak number of in-flight calls per model and day, measured at call start times.

    Uses a sweep line over start and end events. Each time block computes a local peak starting
    from zero, then adds the calls still in flight from earlier blocks. This spreads even the
    busiest model's day across many tasks.
    """
    # With a range frame, rows sharing a timestamp all get the concurrency after all of its deltas.
    block_window = Window.partitionBy("block", "model").orderBy("moment")
    block_summaries = (
        _compute_concurrency_deltas(logs)
        .withColumn("level", F.sum("change").over(block_window))
        .groupBy("block", "model")
        .agg(
            F.sum("change").alias("change"),
            F.sum("calls").alias("calls"),
            *_earliest_peak(when(col("calls") > 0, col("level"))),
        )
    )
    summary_window = Window.partitionBy("model").orderBy("block")
    initial_concurrency = F.sum("change").over(summary_window) - col("change")
    return (
        block_summaries.withColumn("level", col("level") + initial_concurrency)
        .filter(col("calls") > 0)
        .groupBy(day_of(from_epoch_micros("moment")).alias("date"), "model")
        .agg(F.sum("calls").alias("calls"), *_earliest_peak(col("level")))
        .select(
            *DAILY_KEYS,
            "calls",
            col("level").alias("peak_in_flight"),
            from_epoch_micros("moment").alias("peak_at"),
        )
    )


def _compute_concurrency_deltas(logs: DataFrame) -> DataFrame:
    """Return the ``calls`` started and the net concurrency ``change`` per model and ``moment``.

    Concurrency is measured only at call starts, so end times can be rounded up to the resolution
    of the start timestamps. For whole-second logs, this leaves one ``moment`` per second regardless
    of volume. Each model and ``moment`` has at most one row per deduplication bucket, and blocks
    are never split across partitions.
    """
    valid_logs = prepare_daily_logs(logs).filter(col("latency_ms") > 0)
    start = epoch_micros("timestamp")
    resolution = (
        duration_to_micros(SECOND)
        if valid_logs.agg(every(start % duration_to_micros(SECOND) == 0)).first()[0]
        else 1
    )
    duration = ceil(least(shift_decimals("latency_ms", 3), lit(_MAX_TIME_SENTINEL)))
    end = start + duration + pmod(-duration, resolution)
    is_start = col("change") == 1
    event_time = when(is_start, col("start")).otherwise(col("end"))
    calls, num_buckets = deduplicate_calls_with_buckets(
        valid_logs, "model", start.alias("start"), end.alias("end")
    )
    return (
        calls.withColumn("change", explode(lit([1, -1])))
        .groupBy(BUCKET_COLUMN, "model", event_time.alias("moment"))
        .agg(count_if(is_start).alias("calls"), F.sum("change").alias("change"))
        .drop(BUCKET_COLUMN)
        .withColumn(
            "block", floor_divide(col("moment"), duration_to_micros(_SWEEP_BLOCK))
        )
        .repartition(num_buckets, "block", "model")
    )


def _earliest_peak(concurrency: Column) -> list[Column]:
    """Return aggregates for the maximum non-null ``concurrency`` and its earliest ``moment``."""
    peak_time = max_by("moment", struct(concurrency, -col("moment")))
    return [F.max(concurrency).alias("level"), peak_time.alias("moment")]
