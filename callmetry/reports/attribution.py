"""Attribute CSAT changes to shifts in traffic mix and to score changes within segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide

from callmetry.functions import measures
from callmetry.functions.calendar import month_of
from callmetry.functions.nulls import all_not_null
from callmetry.operators.adjacent_months import with_previous_month

_SEGMENT_KEYS = ("model", "use_case")


def csat_change_attribution(logs: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in mean CSAT by model and use case.

    ``score_effect`` is a segment's CSAT change weighted by its mean share of ratings over both
    months. ``mix_effect`` is its change in share times its difference from the overall CSAT. A
    month's effects sum to the total change. A segment rated in only one of the two months is
    assumed to have the same CSAT in the other. Input rows are not deduplicated.
    """
    monthly = (
        logs.filter(all_not_null("timestamp", "csat_score", *_SEGMENT_KEYS))
        .groupBy(month_of("timestamp").alias("month"), *_SEGMENT_KEYS)
        .agg(*measures.csat_partial_aggregates())
    )

    def build_segment_metrics(prefix: str) -> tuple[Column, Column, Column]:
        rating_count = col(f"{prefix}ratings")
        csat_sum = col(f"{prefix}csat_sum")
        total_rating_count, total_csat_sum = (
            F.sum(x).over(Window.partitionBy("month")) for x in (rating_count, csat_sum)
        )
        overall_csat = try_divide(total_csat_sum, total_rating_count)
        return (
            try_divide(rating_count, total_rating_count),
            try_divide(csat_sum, rating_count),
            overall_csat,
        )

    share, csat, overall_csat = build_segment_metrics("")
    prev_share, prev_csat, prev_overall_csat = build_segment_metrics("previous_")
    filled_csat = coalesce(csat, prev_csat)
    prev_filled_csat = coalesce(prev_csat, csat)
    csat_vs_overall = (filled_csat + prev_filled_csat) / 2 - (
        overall_csat + prev_overall_csat
    ) / 2
    return (
        with_previous_month(monthly, _SEGMENT_KEYS)
        .select(
            "month",
            *_SEGMENT_KEYS,
            share.alias("share"),
            prev_share.alias("previous_share"),
            csat.alias("csat"),
            prev_csat.alias("previous_csat"),
            ((filled_csat - prev_filled_csat) * (share + prev_share) / 2).alias(
                "score_effect"
            ),
            ((share - prev_share) * csat_vs_overall).alias("mix_effect"),
        )
        .filter(all_not_null("share", "previous_share"))
    )
