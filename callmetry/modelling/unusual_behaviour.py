"""Detect anomalous account behaviour that may indicate abuse or a broken client.

A week is suspicious only if it deviates from both the account's history and its peers. Deviating
from just one is normal: a large customer always differs from its peers, and an outage raises every
account's error rate at once.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from callmetry.functions import measures
from callmetry.functions.calendar import MINUTE, SECOND, time_bucket, week_of
from callmetry.functions.nulls import or_unknown, zero_if_null, all_not_null
from callmetry.operators.deduplication import (
    BUCKET_COLUMN,
    deduplicate_calls_with_buckets,
    get_latest_per_key,
    compute_num_partitions,
)
from callmetry.operators.lookups import computed_lookup
from callmetry.sources.scratch import materialize


class SignalConfig(NamedTuple):
    """Scoring configuration for a signal.

    Attributes:
        least_spread: Lower bound on the scale used to normalise deviations, so that a trivial
            change does not score highly among low-variance accounts.
        either_way: Whether the signal is two-sided, scoring decreases as well as increases.
    """

    least_spread: float
    either_way: bool = False


SIGNALS = {
    "bursts": SignalConfig(0.15),
    "pace": SignalConfig(0.1),
    "prompt_size": SignalConfig(0.1, either_way=True),
    "error_rate": SignalConfig(0.03),
    "night_share": SignalConfig(0.06),
}

_NIGHT_END_HOUR = 6
_MIN_HISTORY_WEEKS = 3
_MIN_PEERS = 5

# A minute counts as busy if it has calls in at least this many distinct seconds.
_BUSY_SECONDS = 4

# Weekly signals are mostly noise below this call count; at twice this count they get half weight.
_SHRINKAGE_CALLS = 10

# A two-sided coverage probability of the normal distribution, and its z-score.
_USUAL_SHARE, _USUAL_DEVIATIONS = 0.95, 1.96


def detect_unusual_accounts(
    logs: DataFrame, profiles: DataFrame, since: date = date.min, threshold: float = 5.0
) -> DataFrame:
    """Return the most anomalous week for each customer with a timestamped call from ``since`` on.

    Each week is compared with the same week for customers on the same plan, and with all of the
    customer's earlier weeks. If that history is too short, later weeks are included too. An account
    that still has too few weeks is compared only with its peers.

    ``score`` combines the deviations of all signals, measured in standard deviations. It is
    corrected for multiple comparisons, so a long history raises no more false positives than a
    short one. ``is_unusual`` indicates whether it reaches ``threshold``, and the remaining columns
    describe the ``signal`` with the largest deviation.
    """
    account_keys = ["customer_id", "plan"]
    weekly_signals = materialize(
        _compute_weekly_signals(logs)
        .join(profiles.select(*account_keys), "customer_id", "left")
        .withColumn("plan", or_unknown("plan"))
    )
    with_baselines = materialize(
        _add_customer_baselines(weekly_signals).join(
            _compute_peer_medians(weekly_signals), ["week_start", "plan"]
        )
    )
    signal_scores = array(*_score_signals(with_baselines))
    sum_of_squares = aggregate(
        "evidence", lit(0.0), lambda acc, x: acc + x["departure"] ** 2
    )
    score = sqrt(greatest(sum_of_squares - 2 * log("weeks"), lit(0.0)))
    scored = (
        with_baselines.filter(col("week_start") >= since.isoformat())
        .withColumn("evidence", signal_scores)
        .select(
            *account_keys,
            "week_start",
            "calls",
            score.alias("score"),
            array_max("evidence").alias("top"),
        )
    )
    return (
        get_latest_per_key(scored, account_keys, order=["score", "week_start"])
        .select("*", (col("score") >= threshold).alias("is_unusual"), "top.*")
        .drop("top", "departure")
    )


def build_review_queue(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each :func:`detect_unusual_accounts` row to the latest review overlapping its week.

    An account ``needs_review`` if it is unusual and no such review is completed or in progress.
    """
    accounts = materialize(accounts)
    week_start = col("week_start")
    overlaps_week = (col("period_start") < date_add(week_start, 7)) & (
        col("period_end") >= week_start
    )
    overlapping_reviews = (
        accounts.select("customer_id", week_start)
        .join(reviews, "customer_id")
        .filter(overlaps_week)
    )
    verdicts = overlapping_reviews.select(
        "customer_id", "review_id", lower(trim("verdict")).alias("verdict")
    )
    return accounts.join(
        get_latest_per_key(verdicts, ["customer_id"], ["review_id"]),
        "customer_id",
        "left",
    ).withColumn("needs_review", col("is_unusual") & isnull("review_id"))


def _compute_weekly_signals(logs: DataFrame) -> DataFrame:
    """Compute the signals per customer and week; all but the two ratios are log-transformed.

    ``bursts`` is the peak number of calls per minute. ``pace`` is the number of busy minutes, which
    distinguishes sustained scripted traffic from an ordinary short batch.

    Aggregating by minute barely reduces the row count, so every shuffle uses as many partitions as
    there are deduplication buckets. Even for the busiest customer, the weekly aggregation receives
    at most one row per minute.
    """
    valid_logs = logs.filter(all_not_null("customer_id", "timestamp"))
    calls, num_buckets = deduplicate_calls_with_buckets(
        valid_logs, "customer_id", "timestamp", "input_tokens", "is_success"
    )
    log_tokens = log(when(col("input_tokens") > 0, col("input_tokens")))
    second = pmod(time_bucket("timestamp", SECOND), 60).cast("int")
    seconds_bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), second))
    week_keys = ["customer_id", "week_start"]
    minute_keys = [*week_keys, "minute"]
    sum_columns = ["calls", "failures", "night_calls", "log_tokens", "prompts"]
    minute_stats = (
        calls.withColumns(
            {
                "week_start": week_of("timestamp"),
                "minute": time_bucket("timestamp", MINUTE),
            }
        )
        .groupBy(BUCKET_COLUMN, *minute_keys)
        .agg(
            measures.calls(),
            measures.failures(),
            seconds_bitmask.alias("seconds"),
            count_if(hour("timestamp") < _NIGHT_END_HOUR).alias("night_calls"),
            F.sum(log_tokens).alias("log_tokens"),
            count(log_tokens).alias("prompts"),
        )
        .repartition(num_buckets, *minute_keys)
        .groupBy(*minute_keys)
        .agg(
            (bit_count(bit_or("seconds")) >= _BUSY_SECONDS).alias("is_busy"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .repartition(num_buckets, *week_keys)
    )
    return minute_stats.groupBy(*week_keys).agg(
        F.sum("calls").alias("calls"),
        log(F.max("calls")).alias("bursts"),
        log(greatest(count_if("is_busy"), lit(1))).alias("pace"),
        try_divide(F.sum("log_tokens"), F.sum("prompts")).alias("prompt_size"),
        (F.sum("failures") / F.sum("calls")).alias("error_rate"),
        (F.sum("night_calls") / F.sum("calls")).alias("night_share"),
    )


def _add_customer_baselines(weekly_signals: DataFrame) -> DataFrame:
    """Add each customer's week count as ``weeks`` and baseline signal means as ``own``."""
    customer_window = Window.partitionBy("customer_id").orderBy("week_start")
    expanding_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def leave_one_out_mean(name: str, window: WindowSpec) -> Column:
        # Cap the weights so that one high-volume week cannot mask an anomaly in the next.
        weight = zero_if_null(
            when(all_not_null(name), least("calls", lit(_SHRINKAGE_CALLS)))
        )
        weighted = zero_if_null(col(name)) * weight
        mean = try_divide(
            F.sum(weighted).over(window) - weighted, F.sum(weight).over(window) - weight
        )
        return when(count("*").over(window) > _MIN_HISTORY_WEEKS, mean)

    means = [
        coalesce(
            *(
                leave_one_out_mean(name, window)
                for window in (expanding_window, full_window)
            )
        ).alias(name)
        for name in SIGNALS
    ]
    partitioned = weekly_signals.repartition(
        compute_num_partitions(weekly_signals), "customer_id"
    )
    return partitioned.withColumns(
        {"weeks": count("*").over(full_window), "own": struct(*means)}
    )


def _compute_peer_medians(weekly_signals: DataFrame) -> DataFrame:
    """Compute signal medians per week and plan.

    Groups with too few peers fall back to the week's medians, then to the global medians.
    """
    medians = struct(*(percentile_approx(name, 0.5).alias(name) for name in SIGNALS))
    groups = weekly_signals.rollup("week_start", "plan").agg(
        count("*").alias("size"), medians.alias("medians")
    )
    group_medians = when(col("size") >= _MIN_PEERS, col("medians"))
    week_medians = F.max(when(isnull("plan"), group_medians)).over(
        Window.partitionBy("week_start")
    )
    global_medians = groups.filter(isnull("week_start")).select("medians").scalar()
    peers = groups.select(
        "week_start", "plan", coalesce(group_medians, week_medians).alias("peers")
    )
    return computed_lookup(peers.withColumn("peers", coalesce("peers", global_medians)))


def _score_signals(with_baselines: DataFrame) -> list[Column]:
    """Return one struct per signal, with the normalised deviation as its first field."""
    deviations = {}
    for name in SIGNALS:
        # The geometric mean is large only if both deviations are.
        deviations[name, "both"] = sqrt(
            _signal_deviation(name, "own") * _signal_deviation(name, "peers")
        )
        deviations[name, "peers"] = _signal_deviation(name, "peers")
    quantile_exprs = (
        zero_if_null(percentile_approx(deviation, _USUAL_SHARE))
        for deviation in deviations.values()
    )
    quantiles = (
        with_baselines.filter(col("calls") >= _SHRINKAGE_CALLS)
        .agg(*quantile_exprs)
        .first()
    )
    z_scores = {
        (name, baseline): deviation
        / max(quantile / _USUAL_DEVIATIONS, SIGNALS[name].least_spread)
        for ((name, baseline), deviation), quantile in zip(
            deviations.items(), quantiles, strict=True
        )
    }

    def build_score_struct(name: str) -> Column:
        own_mean = col("own")[name]
        peer_only_score = when(own_mean.isNull(), z_scores[name, "peers"])
        return struct(
            peer_only_score.otherwise(z_scores[name, "both"]).alias("departure"),
            lit(name).alias("signal"),
            col(name).alias("value"),
            own_mean.alias("own_mean"),
            col("peers")[name].alias("peer_median"),
        )

    return list(map(build_score_struct, SIGNALS))


def _signal_deviation(name: str, baseline: str) -> Column:
    """Return a signal's deviation from a baseline, shrunk for low volume; 0 if either is null."""
    diff = col(name) - col(baseline)[name]
    calls = col("calls")
    deviation = greatest(F.abs(diff) if SIGNALS[name].either_way else diff, lit(0.0))
    return deviation * calls / (calls + 2 * _SHRINKAGE_CALLS)
