"""Entry points for running account analyses on a data directory.

Tables are written under ``output_dir``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetry.accounts import billing, engagement, health, revenue, subscriptions
from callmetry.curated.customers import build_customer_experience
from callmetry.sources.inputs import read_catalog, read_input, read_logs, read_profiles
from callmetry.sources.warehouse import Warehouse


def monthly_billing_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write actual charges and list-price cost per customer and model, partitioned by month."""
    lines = billing.billing_lines(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )
    return Warehouse.at(spark, output_dir).publish(
        "billing_lines", lines, partition_by="month"
    )


def budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly budget utilisation and first over-budget date."""
    return billing.compute_budget_utilisation(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all callers by spend and compute their cumulative share of revenue."""
    return revenue.spend_concentration(read_logs(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by new, returned, expanded, contracted or lost accounts."""
    return revenue.compute_revenue_bridge(read_logs(spark, data_dir))


def customer_plan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's plan and budget."""
    updates = read_input(spark, data_dir, "profile_updates")
    history = subscriptions.build_plan_history(read_profiles(spark, data_dir), updates)
    return Warehouse.at(spark, output_dir).publish("dim_customer_plan_history", history)


def spend_by_plan_at_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly calls and revenue by the plan in effect at call time."""
    return subscriptions.compute_spend_by_plan(
        read_logs(spark, data_dir),
        read_profiles(spark, data_dir),
        read_input(spark, data_dir, "profile_updates"),
    )


def low_csat_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling seven-day CSAT and flag values below 3."""
    return health.low_csat_outreach(read_logs(spark, data_dir))


def weekly_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly metrics per customer and model with the previous week and all callers."""
    return health.weekly_account_report(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def latency_routing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest faster models for low-CSAT customers' latency-sensitive traffic on slow models."""
    return health.find_routing_candidates(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )


def churn_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by plan, CSAT band and error rate band."""
    customers = build_customer_experience(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )
    return health.churn_by_experience(customers)


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's calls and report calls, failures, spend and CSAT per session."""
    return engagement.sessionize_calls(read_logs(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, weekly and monthly active and new customers for each day."""
    return engagement.rolling_active_customers(read_logs(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each sign-up cohort."""
    return engagement.compute_cohort_retention(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def customer_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend in each customer's monthly call volume."""
    return engagement.compute_usage_trend(read_logs(spark, data_dir))


def favourite_model_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between customers' most-used models."""
    return engagement.favourite_model_migration(read_logs(spark, data_dir))


def segment_usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of customer counts, usage and CSAT by industry, plan and region."""
    return engagement.segment_usage_cube(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )
