"""Stratified sampling of calls for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from callmetry.functions.nulls import all_not_null
from callmetry.operators.deduplication import deduplicate_calls


def stratified_sample(logs: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``size`` distinct calls per model and use case, or all if there are fewer.

    The calls with the smallest ID hashes are selected, so the same calls and ``seed`` give the
    same sample in any row order. Spark applies the limit in each task before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), which avoids shuffling whole strata.
    ``weight`` is the number of calls that each sampled call represents.
    """
    strata_cols = ["model", "use_case"]
    calls = deduplicate_calls(logs.filter(all_not_null(*strata_cols)), *strata_cols)
    stratum_sizes = calls.groupBy(*strata_cols).agg(count("*").alias("stratum_calls"))
    window = Window.partitionBy(*strata_cols).orderBy(
        xxhash64(lit(seed), "log_id"), "log_id"
    )
    sampled = calls.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    weight = col("stratum_calls") / least("stratum_calls", lit(size))
    return sampled.join(stratum_sizes, strata_cols).select(
        "log_id", *strata_cols, "stratum_calls", weight.alias("weight")
    )
