"""Start a Spark session for the command line, tests and notebooks."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    # Let AQE choose join strategies and split skewed partitions using runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-batch jobs reuse more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("callmetry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, changes: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, without affecting jobs that share the original."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **changes}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
