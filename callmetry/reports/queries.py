"""Entry points for running reports on a data directory without loading the warehouse first.

Reports are written under ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetry.curated.customers import build_customer_experience, build_customer_usage
from callmetry.curated.model_metrics import (
    compute_daily_model_averages,
    usecase_performance,
)
from callmetry.reports import attribution, publishing, rankings, trends, whatif
from callmetry.sources.erased_customers import exclude_erased_customers
from callmetry.sources.inputs import read_logs, read_profiles
from callmetry.sources.scratch import materialize, create_scratch_dir
from callmetry.sources.warehouse import Warehouse


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the models ranked by CSAT, with volume, latency, cost and error rate."""
    daily = _daily(spark, data_dir)
    return publishing.publish_model_leaderboard(
        daily, output_dir or create_scratch_dir(spark)
    )


def model_leaderboard_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard in chart order, ranked by unrounded CSAT."""
    return rankings.model_leaderboard(
        _daily(spark, data_dir), rank_before_rounding=True
    )


def csat_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly CSAT across all models."""
    daily = _daily(spark, data_dir)
    return publishing.publish_csat_trend(daily, output_dir or create_scratch_dir(spark))


def csat_trend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CSAT change between the first and last months in the logs."""
    return trends.csat_trend_lift(trends.csat_trend(_daily(spark, data_dir)))


def csat_trend_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly CSAT per model."""
    return trends.csat_trend_by_model(_daily(spark, data_dir)).orderBy("month", "model")


def csat_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month CSAT change into score and mix effects."""
    return attribution.csat_change_attribution(read_logs(spark, data_dir))


def latency_csat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily latency and CSAT for each model."""
    return rankings.latency_csat_correlation(_daily(spark, data_dir))


def csat_by_usecase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the use cases ranked by CSAT."""
    usecases = usecase_performance(read_logs(spark, data_dir))
    return publishing.publish_csat_by_usecase(
        usecases, output_dir or create_scratch_dir(spark)
    )


def csat_by_usecase_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded CSAT per use case in chart order (ascending)."""
    return rankings.sort_usecases_by_csat(
        usecase_performance(read_logs(spark, data_dir))
    )


def error_rate_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the error rates by model and month of the year; return all twelve months."""
    daily = materialize(
        _daily(spark, data_dir).select("date", "model", "error_rate_pct")
    )
    publishing.publish_error_rate_heatmap(
        daily, output_dir or create_scratch_dir(spark)
    )
    return trends.error_rate_heatmap(daily)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per day."""
    return trends.daily_volume(_daily(spark, data_dir)).orderBy("date")


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers who spent most."""
    return rankings.top_customers_by_spend(_customers(spark, data_dir))


def csat_whatif(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's baseline CSAT and projected CSAT with faster routing and fallback."""
    warehouse = Warehouse.at(spark, output_dir)
    customers = exclude_erased_customers(_customers(spark, data_dir), warehouse)
    return warehouse.publish(whatif.WHATIF_TABLE, whatif.score_customers(customers))


def csat_whatif_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CSAT before and after the interventions, and the resulting lift."""
    return whatif.summarise(_scores(spark, data_dir))


def csat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CSAT distribution before and after the interventions."""
    return whatif.score_histogram(_scores(spark, data_dir))


def csat_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the what-if lift per plan with a 95% confidence interval."""
    return whatif.lift_interval(_scores(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_model_averages(read_logs(spark, data_dir))


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_usage(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_logs(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return whatif.score_customers(build_customer_experience(logs, profiles))
