"""Write CSV reports with headers. Each function overwrites its report and reads it back."""

from pyspark.sql import DataFrame

from callmetry.reports import rankings, trends
from callmetry.sources.csv_files import write_csv


def publish_model_leaderboard(daily: DataFrame, report_dir: str) -> DataFrame:
    """Write ``model_leaderboard``, sorted by descending CSAT."""
    return write_csv(
        rankings.model_leaderboard(daily), f"{report_dir}/model_leaderboard"
    )


def publish_csat_trend(daily: DataFrame, report_dir: str) -> DataFrame:
    """Write ``csat_trend``, sorted by ascending month."""
    return write_csv(trends.csat_trend(daily), f"{report_dir}/csat_trend")


def publish_csat_by_usecase(usecases: DataFrame, report_dir: str) -> DataFrame:
    """Write ``csat_by_usecase``, sorted by descending CSAT."""
    return write_csv(
        rankings.csat_by_usecase(usecases), f"{report_dir}/csat_by_usecase"
    )


def publish_error_rate_heatmap(daily: DataFrame, report_dir: str) -> DataFrame:
    """Write ``error_rate_heatmap``: a row per model and a numbered column per month with data."""
    heatmap = trends.heatmap_of_months_with_facts(daily)
    return write_csv(heatmap, f"{report_dir}/error_rate_heatmap")
