"""Entry points that each run one experiment analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from callmetry.experiments import periods, scorecard
from callmetry.sources.inputs import read_experiments, read_logs


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's lift, FDR-adjusted p-value and significance flag check."""
    return scorecard.build_scorecard(read_experiments(spark, data_dir))


def experiment_window_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's metric in the production logs before and during the experiment."""
    return periods.compute_window_impact(
        read_experiments(spark, data_dir), read_logs(spark, data_dir)
    )


def overlapping_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the experiments that overlap each one on the same model and may confound it."""
    return periods.count_overlapping_experiments(read_experiments(spark, data_dir))
