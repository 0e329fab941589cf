"""Long-format data for the five dashboard charts, with one row per plotted point.

Every function returns ``chart``, ``series``, ``x`` (string) and ``value``, so that a BI tool can
draw all charts from one table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from callmetry.functions.calendar import month_label
from callmetry.functions.numbers import as_column
from callmetry.reports import rankings, trends, whatif


def leaderboard_points(daily: DataFrame) -> DataFrame:
    """Return bar chart points for each model's CSAT, latency and cost in thousands of dollars."""
    model_metrics = (
        rankings.model_leaderboard(daily)
        .withColumn("cost_k_usd", col("total_cost_usd") / 1000)
        .unpivot(
            "model", ["avg_csat", "avg_latency_ms", "cost_k_usd"], "series", "value"
        )
    )
    return _to_chart_points(model_metrics, "leaderboard", "series", "model", "value")


def trend_points(daily: DataFrame) -> DataFrame:
    """Return line chart points for each model's monthly CSAT."""
    monthly_csat = trends.csat_trend_by_model(daily)
    return _to_chart_points(
        monthly_csat, "csat_trend", "model", month_label("month"), "weighted_csat"
    )


def usecase_points(usecases: DataFrame) -> DataFrame:
    """Return bar chart points for CSAT by use case."""
    scores = rankings.compute_usecase_scores(usecases)
    return _to_chart_points(
        scores, "csat_by_usecase", lit("weighted_csat"), "use_case", "weighted_csat"
    )


def distribution_points(scores: DataFrame) -> DataFrame:
    """Return what-if histogram points, plus markers for both means and the lift between them."""
    histogram = _to_chart_points(
        whatif.score_histogram(scores), "csat_distribution", "series", "bin", "density"
    )
    summary_cols = [
        col(f"clipped_{name}").alias(name) for name in ("baseline", "improved", "lift")
    ]
    markers = whatif.summarise(scores).unpivot([], summary_cols, "series", "value")
    marker_type = when(col("series") == "lift", "pct").otherwise("mean")
    return histogram.unionByName(
        _to_chart_points(markers, "csat_distribution", "series", marker_type, "value")
    )


def volume_points(daily: DataFrame) -> DataFrame:
    """Return line chart points for daily call volume in thousands."""
    volume = trends.daily_volume(daily)
    return _to_chart_points(
        volume, "daily_volume", lit("calls_k"), "date", col("total_calls") / 1000
    )


def dashboard_points(
    daily: DataFrame, usecases: DataFrame, scores: DataFrame
) -> DataFrame:
    """Union the points of all five charts."""
    return (
        leaderboard_points(daily)
        .unionByName(trend_points(daily))
        .unionByName(usecase_points(usecases))
        .unionByName(distribution_points(scores))
        .unionByName(volume_points(daily))
    )


def _to_chart_points(
    df: DataFrame,
    chart: str,
    series: Column | str,
    x: Column | str,
    value: Column | str,
) -> DataFrame:
    return df.select(
        lit(chart).alias("chart"),
        as_column(series).alias("series"),
        as_column(x).cast("string").alias("x"),
        as_column(value).alias("value"),
    )
