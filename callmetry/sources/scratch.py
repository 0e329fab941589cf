"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from callmetry.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callmetry-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory, deleted when the :func:`scratch_scope` or application exits."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _cleanup.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits.

    Use this for work that persists its results elsewhere first, such as a load or a micro-batch.
    """
    with ExitStack() as scope:
        scope.callback(_cleanup.reset, _cleanup.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage like a reliable checkpoint, but also allows downstream column
    pruning and gives the optimizer accurate size statistics.
    """
    path = create_scratch_dir(df.sparkSession)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]
