"""Revenue concentration and movements, using exact micro-dollar sums of deduplicated calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from callmetry.functions.calendar import month_of
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import MICROS_PER_DOLLAR, to_micro_dollars, percent
from callmetry.operators import scans
from callmetry.operators.deduplication import deduplicate_calls


def spend_concentration(logs: DataFrame) -> DataFrame:
    """Rank all callers by descending spend and compute their cumulative share of revenue."""
    calls = deduplicate_calls(
        logs.filter(all_not_null("customer_id")),
        "customer_id",
        to_micro_dollars("cost_usd").alias("micros"),
    )
    customer_spend = calls.groupBy("customer_id").agg(
        F.sum("micros").alias("micros"), (-F.sum("micros")).alias("largest_first")
    )
    sort_keys = ["largest_first", "customer_id"]
    ranked = scans.scan(
        scans.with_even_blocks(customer_spend, [], sort_keys),
        [],
        sort_keys,
        position=scans.running_sum(lit(1)),
        micros_so_far=scans.running_sum(col("micros")),
        all_micros=scans.group_sum(col("micros")),
    )
    return ranked.select(
        "customer_id",
        (col("micros") / MICROS_PER_DOLLAR).alias("spend_usd"),
        "position",
        percent(col("micros_so_far").cast("double"), "all_micros").alias(
            "cumulative_share_pct"
        ),
    )


def compute_revenue_bridge(logs: DataFrame) -> DataFrame:
    """Break down month-over-month revenue change by customer movement type.

    A customer is ``new`` in their first active month, ``lost`` in an inactive month following an
    active one, and ``returned`` when calls resume. Retained customers are ``expanded`` or
    ``contracted``. These five movements reconcile ``opening_usd`` to ``closing_usd`` exactly.
    """
    valid_logs = logs.filter(all_not_null("customer_id", "timestamp"))
    month = month_of("timestamp")
    micros = to_micro_dollars("cost_usd")
    monthly_spend = (
        deduplicate_calls(
            valid_logs, "customer_id", month.alias("month"), micros.alias("micros")
        )
        .groupBy("customer_id", "month")
        .agg(F.sum("micros").alias("micros"))
    )

    def sum_movements(movement_type: str) -> Column:
        change = when(col("kind") == movement_type, col("closing") - col("opening"))
        return (zero_if_null(F.sum(change)) / MICROS_PER_DOLLAR).alias(
            f"{movement_type}_usd"
        )

    return (
        _classify_revenue_movements(monthly_spend)
        .filter(col("month") <= valid_logs.agg(F.max(month)).scalar())
        .groupBy("month")
        .agg(
            (F.sum("opening") / MICROS_PER_DOLLAR).alias("opening_usd"),
            *map(sum_movements, ("new", "returned", "expanded", "contracted", "lost")),
            (F.sum("closing") / MICROS_PER_DOLLAR).alias("closing_usd"),
        )
    )


def _classify_revenue_movements(monthly_spend: DataFrame) -> DataFrame:
    """Emit a movement per active customer-month, and a ``lost`` row if the next is inactive."""
    window = Window.partitionBy("customer_id").orderBy("month")
    spend = col("micros")
    previous_spend = lag("micros").over(window)
    is_retained = lag("month").over(window) == add_months("month", -1)
    is_lost_next_month = ~lead("month").over(window).eqNullSafe(add_months("month", 1))
    movement_type = (
        when(previous_spend.isNull(), "new")
        .when(~is_retained, "returned")
        .when(spend >= previous_spend, "expanded")
        .otherwise("contracted")
    )
    movements = array(
        _build_movement_struct(
            col("month"), movement_type, when(is_retained, previous_spend), spend
        ),
        when(
            is_lost_next_month,
            _build_movement_struct(
                add_months("month", 1), lit("lost"), spend, lit(None)
            ),
        ),
    )
    return monthly_spend.select(movements.alias("movements")).select(
        inline("movements")
    )


def _build_movement_struct(
    month: Column, movement_type: Column, opening: Column, closing: Column
) -> Column:
    return struct(
        month.alias("month"),
        movement_type.alias("kind"),
        zero_if_null(opening).alias("opening"),
        zero_if_null(closing).alias("closing"),
    )
