"""Analysis job that builds four CSV reports and the what-if table from the curated tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, create_map, explode, lit

from callmetry.concurrency import run_concurrently
from callmetry.curated import CALL_TABLES
from callmetry.curated.tables import CuratedTables
from callmetry.reports import publishing, rankings, trends, whatif
from callmetry.sources.warehouse import Warehouse

# Maps each report to its key columns and headline metric column.
HEADLINE_METRICS = {
    "model_leaderboard": (["model"], "avg_csat"),
    "csat_trend": (["month"], "weighted_csat"),
    "csat_trend_lift": ([], "lift_pct"),
    "latency_csat_correlation": (["model"], "pearson_corr_latency_csat"),
    "top_customers_by_spend": (["customer_id"], "total_spend_usd"),
    "csat_by_usecase": (["use_case"], "weighted_csat"),
    "error_rate_heatmap": (["model", "month"], "rate"),
    "csat_whatif_summary": ([], "overall_lift"),
}


@dataclass(frozen=True)
class AnalysisResults:
    """Results of an analysis run. Published results are read back from their output files."""

    model_leaderboard: DataFrame
    csat_trend: DataFrame
    csat_trend_lift: DataFrame
    latency_csat_correlation: DataFrame
    top_customers_by_spend: DataFrame
    csat_by_usecase: DataFrame
    error_rate_heatmap: DataFrame
    csat_whatif_summary: DataFrame


def run_analysis(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> AnalysisResults:
    """Analyse a loaded warehouse, overwriting all previous outputs. No raw logs are read."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_metrics, customers, usecases = map(CuratedTables(warehouse).read, CALL_TABLES)

    leaderboard, trend, usecase_csat, heatmap, scores = run_concurrently(
        spark,
        lambda: publishing.publish_model_leaderboard(daily_metrics, report_dir),
        lambda: publishing.publish_csat_trend(daily_metrics, report_dir),
        lambda: publishing.publish_csat_by_usecase(usecases, report_dir),
        lambda: publishing.publish_error_rate_heatmap(daily_metrics, report_dir),
        lambda: warehouse.publish(
            whatif.WHATIF_TABLE, whatif.score_customers(customers)
        ),
    )
    return AnalysisResults(
        model_leaderboard=leaderboard,
        csat_trend=trend,
        csat_trend_lift=trends.csat_trend_lift(trend),
        latency_csat_correlation=rankings.latency_csat_correlation(daily_metrics),
        top_customers_by_spend=rankings.top_customers_by_spend(customers),
        csat_by_usecase=usecase_csat,
        error_rate_heatmap=heatmap,
        csat_whatif_summary=whatif.summarise(scores),
    )


def get_headline_metrics(analysis: AnalysisResults) -> DataFrame:
    """Return the headline metric of every report row as ``report``, ``row_key`` and ``value``."""
    return reduce(DataFrame.union, starmap(headlines_of, vars(analysis).items()))


def headlines_of(report: str, result: DataFrame) -> DataFrame:
    """Extract a report's :data:`HEADLINE_METRICS`, unpivoting the heatmap to one row per cell."""
    if report == "error_rate_heatmap":
        map_args = [
            expr for month in result.columns[1:] for expr in (lit(month), col(month))
        ]
        rates_by_month = create_map(*map_args).cast("map<string,double>")
        result = result.select("model", explode(rates_by_month).alias("month", "rate"))
    return to_metric_rows(report, result, *HEADLINE_METRICS[report])


def to_metric_rows(
    report: str, df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Select ``report``, ``row_key`` (keys joined by ``|``, or ``all`` if none) and ``value``."""
    row_key = (
        concat_ws("|", *(col(name).cast("string") for name in keys))
        if keys
        else lit("all")
    )
    return df.select(
        lit(report).alias("report"),
        row_key.alias("row_key"),
        col(value_col).cast("double").alias("value"),
    )
