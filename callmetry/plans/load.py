"""Load job that builds the curated warehouse tables from raw logs, profiles and experiments.

The set of tables cannot be replaced atomically, so each load has an ID. The warehouse records the
ID when the load starts, and each table is marked with it once fully written. Readers accept only
tables marked complete, and rerunning a load with the same ID writes only the incomplete tables.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from callmetry.concurrency import run_concurrently
from callmetry.curated import (
    CURATED_TABLES,
    CUSTOMER_USAGE_TABLE,
    DAILY_METRICS_TABLE,
    EXPERIMENTS_TABLE,
    USECASE_PERFORMANCE_TABLE,
)
from callmetry.curated.calls import enrich_logs
from callmetry.curated.customers import build_customer_usage
from callmetry.curated.model_metrics import daily_model_metrics, usecase_performance
from callmetry.curated.tables import CuratedTables
from callmetry.functions.nulls import zero_if_null
from callmetry.sources.csv_files import read_csv
from callmetry.sources.filesystem import HadoopPath
from callmetry.sources.inputs import INPUT_SCHEMAS
from callmetry.sources.scratch import materialize, scratch_scope
from callmetry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

EXTRACTS = ("inference_logs", "customer_profiles", "model_experiments")


@dataclass(frozen=True)
class LoadInputs:
    """Raw input tables for a load. Without experiments, only the call tables are loaded.

    Attributes:
        version: Identifies the input data. Resuming with a different version restarts the load,
            so all tables are built from the same inputs.
        rows_read: Row count per input, if collected while reading.
    """

    logs: DataFrame
    profiles: DataFrame
    experiments: DataFrame | None = None
    version: str = ""
    rows_read: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows read from each input and written to each table during a load."""

    rows_read: Mapping[str, int]
    rows_written: Mapping[str, int]


@scratch_scope()
def run_load(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, load_id: str | None = None
) -> LoadReport:
    """Load the three CSV extracts (with header rows) from ``raw_dir`` into the warehouse.

    To resume an interrupted load, rerun it with the same ``load_id``.
    """
    inputs = read_extracts(spark, raw_dir)
    logger.info("rows read: %s", inputs.rows_read)
    rows_written = load_tables(inputs, Warehouse(spark, warehouse_dir), load_id)
    return LoadReport(inputs.rows_read, rows_written)


def read_extracts(spark: SparkSession, raw_dir: str) -> LoadInputs:
    """Parse and count each extract in a single pass, keeping the columns used downstream."""

    def stage_extract(name: str) -> tuple[DataFrame, int]:
        df = read_extract(spark, raw_dir, name)
        observation = Observation()
        # Count every column to prevent column pruning, which would bypass per-row validation.
        column_counts = [count(column).alias(column) for column in df.columns]
        observed_df = df.observe(observation, count("*").alias("rows"), *column_counts)
        return materialize(observed_df.drop("error_type")), observation.get["rows"]

    version = " ".join(
        HadoopPath(spark, f"{raw_dir}/{name}.csv").fingerprint() for name in EXTRACTS
    )
    staged_extracts = run_concurrently(
        spark, *(partial(stage_extract, name) for name in EXTRACTS)
    )
    tables, row_counts = zip(*staged_extracts, strict=True)
    rows_read = dict(zip(("logs", "profiles", "experiments"), row_counts, strict=True))
    return LoadInputs(*tables, version, rows_read)


def read_extract(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.csv`` with the input's declared schema."""
    return read_csv(spark, f"{raw_dir}/{name}.csv", INPUT_SCHEMAS[name])


def publish_experiments(
    spark: SparkSession, raw_dir: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite only the experiments table with its extract, typed but otherwise unchanged.

    No other table depends on it, so it is published as part of the warehouse's current load.
    """
    experiments = read_extract(spark, raw_dir, "model_experiments")
    return CuratedTables(Warehouse(spark, warehouse_dir)).publish(
        EXPERIMENTS_TABLE, experiments
    )


def load_tables(
    inputs: LoadInputs, warehouse: Warehouse, load_id: str | None = None
) -> dict[str, int]:
    """Write the curated tables still pending for this load and return their row counts."""
    writers = start_load(inputs, warehouse, load_id)
    return dict(
        zip(writers, run_concurrently(warehouse.spark, *writers.values()), strict=True)
    )


def start_load(
    inputs: LoadInputs, warehouse: Warehouse, load_id: str | None = None
) -> dict[str, Callable[[], int]]:
    """Start or resume a load and return a write function for each pending table."""
    load_id = load_id or uuid.uuid4().hex
    curated = CuratedTables(warehouse)
    logger.info("load %s into %s", load_id, warehouse.root)
    curated.begin(f"{load_id} {inputs.version}".strip())
    calls = enrich_logs(inputs.logs)
    builders = {
        DAILY_METRICS_TABLE: lambda: daily_model_metrics(calls),
        CUSTOMER_USAGE_TABLE: lambda: build_customer_usage(calls, inputs.profiles),
        USECASE_PERFORMANCE_TABLE: lambda: usecase_performance(calls),
    }
    if inputs.experiments is not None:
        builders[EXPERIMENTS_TABLE] = lambda: inputs.experiments
    return {
        name: partial(curated.write, name, build)
        for name, build in builders.items()
        if not curated.is_finished(name)
    }


def compute_control_totals(
    warehouse: Warehouse, tables: Sequence[str] = CURATED_TABLES
) -> DataFrame:
    """Return row, call and token totals per stored table, with null for measures it lacks."""

    def compute_table_totals(name: str) -> DataFrame:
        df = CuratedTables(warehouse).read(name)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            _sum_if_present(df, "total_calls", "calls").alias("calls"),
            _sum_if_present(df, "total_tokens").alias("tokens"),
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, tables))


def _sum_if_present(df: DataFrame, *candidate_cols: str) -> Column:
    for name in candidate_cols:
        if name in df.columns:
            return zero_if_null(F.sum(name))
    return lit(None).cast("long")
