"""Compare models by their ratings, adjusting for per-customer rating bias.

A rating is a deduplicated call with a customer, a catalogue model and a valid score. Spark
aggregates ratings by customer and model, and then by model pair; only the resulting matrix is
solved on the driver. Its size depends on the catalogue, not on the log volume.
"""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    posexplode,
    signum,
    sort_array,
    struct,
    transform,
)

from callmetry.functions.calendar import day_of
from callmetry.functions.measures import MAX_CSAT_SCORE, MIN_CSAT_SCORE, is_valid_csat
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import clip
from callmetry.modelling import TRAINING_END
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.lookups import broadcast_if_small, computed_lookup
from callmetry.sources.scratch import materialize

# Each bias term is shrunk towards zero as if it had this many additional unbiased ratings.
SHRINKAGE = 5.0

_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-11


def adjusted_csat(
    logs: DataFrame, catalog: DataFrame, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Return each model's mean CSAT score, both raw and adjusted for customer bias.

    Scores are fitted as a per-model effect plus a ridge-penalised per-customer bias. The biases
    are determined by the model effects, so eliminating them gives an exact solution in one pass.
    """
    weight = col("own.count") / (col("all_ratings") + shrinkage)
    models, (counts, totals, weighted_counts, weighted_totals) = _compute_pairwise_sums(
        _aggregate_ratings(logs, catalog),
        col("own.count"),
        col("own.total"),
        weight * col("rival.count"),
        weight * col("rival.total"),
    )
    rating_counts = counts.diagonal()
    score_sums = totals.diagonal()
    model_effects = np.linalg.solve(
        np.diag(rating_counts) - weighted_counts,
        score_sums - weighted_totals.sum(axis=1),
    )
    result_columns = {
        "ratings": rating_counts.astype(np.int64),
        "raw_csat": score_sums / rating_counts,
        "adjusted_csat": model_effects,
    }
    return logs.sparkSession.createDataFrame(
        pa.table({"model": models, **result_columns})
    )


def preference_ranking(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate Bradley-Terry model strengths from customers who rated more than one model.

    Each customer contributes one match per pair of models they rated, won by the higher mean score.
    The fit adds one drawn match between every pair of models to keep strengths positive.
    """
    own_mean, rival_mean = (
        col(f"{side}.total") / col(f"{side}.count") for side in ("own", "rival")
    )
    is_match = (col("own.model") != col("rival.model")).cast("int")
    models, (matches, points) = _compute_pairwise_sums(
        _aggregate_ratings(logs, catalog),
        is_match,
        is_match * (signum(own_mean - rival_mean) + 1) / 2,
    )
    has_matches = matches.any(axis=1)
    points = points[has_matches][:, has_matches]
    result_columns = {
        "model": models.filter(has_matches),
        "matches": matches[has_matches].sum(axis=1).astype(np.int64),
        "points": points.sum(axis=1),
        "strength": fit_bradley_terry(points + 0.5 * (1 - np.eye(len(points)))),
    }
    return logs.sparkSession.createDataFrame(pa.table(result_columns))


def fit_bradley_terry(points: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood strengths that sum to 1; ``points[a, b]`` is a's score against b."""
    matches = points + points.T
    log_strength = np.zeros(len(points))
    # Cap the step size so that lopsided results cannot make Newton's method overshoot.
    for _ in range(_NEWTON_STEPS):
        win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        gradient = (points * win_prob.T - points.T * win_prob).sum(axis=1)
        curvature = matches * win_prob * win_prob.T
        step = np.linalg.solve(np.diag(curvature.sum(axis=1)) - curvature + 1, gradient)
        log_strength += step / np.abs(2 * step).max(initial=1.0)
        if np.abs(step).max(initial=0.0) < _CONVERGENCE_TOLERANCE:
            break
    return np.exp(log_strength) / np.exp(log_strength).sum()


def recommendations(
    logs: DataFrame,
    catalog: DataFrame,
    training_end: date = TRAINING_END,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Predict each customer's score for every rated model, tried or not, and flag the best.

    Training uses only successful calls before ``training_end``. A prediction is the sum of the
    model's mean score, the customer's bias and a customer-model interaction term.
    """
    is_training_row = (col("is_success") == 1) & (day_of("timestamp") < training_end)
    rating_stats = materialize(
        _aggregate_ratings(logs.filter(is_training_row), catalog)
    )
    model_means = rating_stats.groupBy("model").agg(
        (F.sum("total") / F.sum("count")).alias("level")
    )
    residual_sum = F.sum(col("total") - col("count") * col("level"))
    rating_entries = collect_list(struct("model", struct("count", "total")))

    def predict_score(model_stats: Column) -> Column:
        customer_stats = col("tried")[model_stats["model"]]
        count = zero_if_null(customer_stats["count"])
        total = zero_if_null(customer_stats["total"])
        score = (total + shrinkage * (model_stats["level"] + col("leniency"))) / (
            count + shrinkage
        )
        sort_key = -clip(score, MIN_CSAT_SCORE, MAX_CSAT_SCORE)
        return struct(
            sort_key.alias("order"),
            model_stats["model"].alias("model"),
            count.alias("n"),
        )

    return (
        rating_stats.join(computed_lookup(model_means), "model")
        .groupBy("customer_id")
        .agg(
            (residual_sum / (F.sum("count") + shrinkage)).alias("leniency"),
            map_from_entries(rating_entries).alias("tried"),
        )
        .withColumn(
            "levels", model_means.agg(collect_list(struct("model", "level"))).scalar()
        )
        .select(
            "customer_id",
            sort_array(transform("levels", predict_score)).alias("ranked"),
        )
        .select("customer_id", posexplode("ranked").alias("place", "pair"))
        .select(
            "customer_id",
            "pair.model",
            col("pair.n").alias("ratings"),
            (-col("pair.order")).alias("predicted_csat"),
            (col("place") == 0).alias("recommended"),
        )
    )


def _aggregate_ratings(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``count`` and ``total`` of scores per customer and catalogue model."""
    models = broadcast_if_small(catalog.select("model"))
    rated_calls = logs.filter(all_not_null("customer_id") & is_valid_csat()).join(
        models, "model", "left_semi"
    )
    return (
        deduplicate_calls(rated_calls, "customer_id", "model", "csat_score")
        .groupBy("customer_id", "model")
        .agg(F.count("*").alias("count"), F.sum("csat_score").alias("total"))
    )


def _compute_pairwise_sums(
    rating_stats: DataFrame, *terms: Column
) -> tuple[pa.Array, np.ndarray]:
    """Return the rated models and one model-by-model matrix per term.

    Each entry sums the term over the customers who rated both models. A term may reference the
    customer's ``own`` and ``rival`` rating structs and the ``all_ratings`` count.
    """
    pairs = (
        rating_stats.groupBy("customer_id")
        .agg(
            F.sum("count").alias("all_ratings"),
            collect_list(struct("model", "count", "total")).alias("cells"),
        )
        .withColumn("own", explode("cells"))
        .withColumn("rival", explode("cells"))
        .groupBy(col("own.model").alias("row"), col("rival.model").alias("column"))
        .agg(*(F.sum(term).alias(f"sum_{i}") for i, term in enumerate(terms)))
        .toArrow()
    )
    models = pairs["row"].unique().sort()
    row_indices, col_indices = (
        pc.index_in(pairs[axis], models).to_numpy() for axis in ("row", "column")
    )
    matrices = np.zeros((len(terms), len(models), len(models)))
    matrices[:, row_indices, col_indices] = [
        sums.to_numpy() for sums in pairs.columns[2:]
    ]
    return models, matrices
