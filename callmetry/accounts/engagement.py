"""Customer engagement metrics. Only sessionization deduplicates calls.

Calls are pre-aggregated by customer and period before any per-customer window runs. This limits
skew: the largest window partition is bounded by the number of periods, not the number of calls.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    isnull,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from callmetry.functions import measures
from callmetry.functions.aggregates import sum_partials, stable_sum
from callmetry.functions.calendar import day_of, month_index, month_of, time_bucket
from callmetry.functions.nulls import or_all, or_unknown, zero_if_null, all_not_null
from callmetry.functions.numbers import percent
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.ranking import most_frequent

SESSION_GAP = timedelta(minutes=30)


def sessionize_calls(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each customer's deduplicated calls, splitting on inactivity longer than ``gap``.

    Calls in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated by bucket and the buckets are then merged into sessions.
    """
    calls = deduplicate_calls(
        _filter_valid_calls(logs),
        "customer_id",
        "timestamp",
        "model",
        "is_success",
        "cost_usd",
        "csat_score",
    )
    buckets = calls.groupBy(
        "customer_id", time_bucket("timestamp", gap).alias("slot"), "model"
    ).agg(
        F.min("timestamp").alias("first_call"),
        F.max("timestamp").alias("last_call"),
        measures.calls(),
        measures.failures(),
        measures.spend(),
        *measures.csat_partial_aggregates(),
    )
    window = Window.partitionBy("customer_id").orderBy("first_call", "model")
    previous_end = F.max("last_call").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("after_pause", col("first_call") - previous_end > gap)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_call").alias("session_start"),
            F.max("last_call").alias("session_end"),
            *sum_partials(buckets, ["calls", "failures"]),
            count_distinct("model").alias("models"),
            stable_sum("spend_usd").alias("spend_usd"),
            measures.pooled_csat().alias("avg_csat"),
        )
        .drop("session")
    )


def rolling_active_customers(
    logs: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact daily counts of new customers and of active customers per trailing window.

    ``window_sizes`` are in days. Each customer is counted once per window, on their first active
    day in it. That depends only on the gap since the previous active day, so customers are
    pre-aggregated into counts by day and gap.
    """
    max_window_size = max(window_sizes)
    activity = _filter_valid_calls(logs).select(
        "customer_id", day_of("timestamp").alias("day")
    )
    previous_active_day = lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    gap_counts = (
        activity.distinct()
        .withColumn("pause", datediff("day", previous_active_day))
        .groupBy(
            "day",
            isnull("pause").alias("is_new"),
            least("pause", lit(max_window_size)).alias("pause"),
        )
        .agg(count("*").alias("customers"))
    )
    age = col("age")

    def count_customers_if(condition: Column) -> Column:
        return F.sum(when(condition, col("customers")))

    def count_active_customers(window_size: int) -> Column:
        is_first_in_window = (age < window_size) & (age + col("pause") >= window_size)
        return count_customers_if(is_first_in_window).alias(f"active_{window_size}d")

    new_customers = count_customers_if(col("is_new") & (age == 0)).alias(
        "new_customers"
    )
    counts = (
        gap_counts.withColumn(
            "age", explode(sequence(lit(0), lit(max_window_size - 1)))
        )
        .groupBy(date_add("day", age).alias("date"))
        .agg(*map(count_active_customers, window_sizes), new_customers)
    )
    date_spine = activity.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    return (
        date_spine.select(explode("days").alias("date"))
        .join(counts, "date", "left")
        .fillna(0)
    )


def compute_cohort_retention(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the percentage of each sign-up cohort active in each month from sign-up onwards."""
    cohort_members = profiles.filter(all_not_null("signup_date")).select(
        "customer_id", month_of("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since_signup = month_index("month") - month_index("cohort_month")
    return (
        _filter_valid_calls(logs)
        .select("customer_id", month_of("timestamp").alias("month"))
        .distinct()
        .join(cohort_members, "customer_id")
        .filter(months_since_signup >= 0)
        .groupBy("cohort_month", months_since_signup.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_customers")
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def compute_usage_trend(logs: DataFrame) -> DataFrame:
    """Compute each customer's least-squares slope of monthly calls and days since the last call.

    The series runs from the customer's first active month to the last month in the logs. Inactive
    months have zero calls and add nothing to the regression sums, so no gap filling is needed.
    """
    activity = _filter_valid_calls(logs).select(
        "customer_id", day_of("timestamp").alias("day")
    )
    monthly_usage = (
        activity.groupBy("customer_id", month_of("day").alias("month"))
        .agg(measures.calls(), F.max("day").alias("last_day"))
        .withColumn("end_day", activity.agg(F.max("day")).scalar())
        .withColumn("months_ago", month_index("end_day") - month_index("month"))
    )
    num_months = F.max("months_ago") + 1
    n = num_months.cast("double")
    sum_of_products = (n - 1) / 2 * F.sum("calls") - F.sum(
        col("months_ago") * col("calls")
    )
    sum_of_squares = n * (n * n - 1) / 12
    latest_month_calls = F.sum(when(col("months_ago") == 0, col("calls")))
    return monthly_usage.groupBy("customer_id").agg(
        num_months.alias("months"),
        zero_if_null(latest_month_calls).alias("latest_month_calls"),
        try_divide(sum_of_products, sum_of_squares).alias("calls_slope"),
        F.min(datediff("end_day", "last_day")).alias("idle_days"),
    )


def favourite_model_migration(logs: DataFrame) -> DataFrame:
    """Count transitions between customers' most-used models in consecutive months.

    Customers whose most-used model is unchanged count as a self-transition.
    """
    top_models = (
        _filter_valid_calls(logs.filter(all_not_null("model")))
        .groupBy("customer_id", month_of("timestamp").alias("month"), "model")
        .agg(measures.calls(), F.min("log_id").alias("first_log_id"))
        .repartition("customer_id")
        .groupBy("customer_id", "month")
        .agg(most_frequent("model", "calls", "first_log_id").alias("to_model"))
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    from_model_total = F.sum("customers").over(
        Window.partitionBy("month", "from_model")
    )
    return (
        top_models.withColumn(
            "from_model", when(is_consecutive, lag("to_model").over(window))
        )
        .filter(all_not_null("from_model"))
        .groupBy("month", "from_model", "to_model")
        .agg(count("*").alias("customers"))
        .withColumn("share_pct", percent("customers", from_model_total))
    )


def segment_usage_cube(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a cube of customer counts, usage and CSAT by industry, plan and region.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (industry = 4, plan = 2,
    region = 1), which are labelled ``all``.
    """
    dimensions = ("industry", "plan", "region")
    usage = logs.groupBy("customer_id").agg(
        measures.calls(), measures.spend(), *measures.csat_partial_aggregates()
    )
    cube = (
        profiles.select("customer_id", *map(or_unknown, dimensions))
        .join(usage, "customer_id", "left")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            count("*").alias("customers"),
            count("calls").alias("active_customers"),
            zero_if_null(F.sum("calls")).alias("calls"),
            zero_if_null(stable_sum("spend_usd")).alias("spend_usd"),
            measures.pooled_csat().alias("avg_csat"),
        )
    )
    metric_columns = cube.drop("grouping_level", *dimensions).columns
    return cube.select("grouping_level", *map(or_all, dimensions), *metric_columns)


def _filter_valid_calls(logs: DataFrame) -> DataFrame:
    return logs.filter(all_not_null("customer_id", "timestamp"))
