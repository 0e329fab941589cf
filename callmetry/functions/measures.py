"""Aggregate measures over calls, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from callmetry.functions.aggregates import stable_sum
from callmetry.functions.nulls import zero_if_null

# Valid range of customer satisfaction (CSAT) scores, inclusive.
MIN_CSAT_SCORE = 1
MAX_CSAT_SCORE = 5


def is_failure() -> Column:
    """Return whether a call is flagged as failed, or null if the flag is missing."""
    return col("is_success") == 0


def is_valid_csat() -> Column:
    """Return whether the CSAT score is in the valid range, or null for an unrated call."""
    return col("csat_score").between(MIN_CSAT_SCORE, MAX_CSAT_SCORE)


def calls() -> Column:
    """Count rows as ``calls``."""
    return count("*").alias("calls")


def failures() -> Column:
    """Count failed calls as ``failures``."""
    return count_if(is_failure()).alias("failures")


def spend() -> Column:
    """Sum the cost as ``spend_usd``, defaulting to 0 if there are no non-null costs."""
    return zero_if_null(stable_sum("cost_usd")).alias("spend_usd")


def csat_partial_aggregates() -> list[Column]:
    """Return ``csat_sum`` and ``ratings``, the additive partial aggregates of mean CSAT."""
    return [
        F.sum(col("csat_score").cast("double")).alias("csat_sum"),
        count("csat_score").alias("ratings"),
    ]


def pooled_csat() -> Column:
    """Compute the overall mean CSAT from rows of :func:`csat_partial_aggregates`."""
    return try_divide(F.sum("csat_sum"), F.sum("ratings"))
