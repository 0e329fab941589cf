"""Logistic regression, fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from callmetry.functions.nulls import zero_if_null
from callmetry.schemas import PLANS

_RIDGE_PENALTY = 1e-4

# Round coefficients to this precision so that scores do not depend on task execution order.
_DECIMAL_PLACES = 7


def one_hot_encode_plan() -> dict[str, Column]:
    """Return a 0/1 feature for each known plan. A null or unknown plan is encoded as all zeros."""
    return {f"on_{plan}": col("plan").eqNullSafe(plan).cast("double") for plan in PLANS}


def fit_logistic_regression(
    training_data: DataFrame, features: Sequence[str]
) -> Column:
    """Fit the model and return P(``label`` = 1) as an expression over the non-null ``features``.

    ``training_data`` must contain the features, a 0/1 ``label`` and a ``weight``, and is scanned
    several times. If either class is missing, the smoothed base rate is returned instead.
    """
    total_weight, positive_weight = training_data.agg(
        zero_if_null(F.sum("weight")), zero_if_null(F.sum(col("weight") * col("label")))
    ).first()
    if not 0 < positive_weight < total_weight:
        return lit((positive_weight + 1) / (total_weight + 2))

    vector = array_to_vector(array(*(col(name).cast("double") for name in features)))
    regression = LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-5
    )
    model = regression.fit(
        training_data.select(vector.alias("features"), "label", "weight")
    )
    log_odds = lit(round(model.intercept, _DECIMAL_PLACES))
    for name, coefficient in zip(
        features, model.coefficients.toArray().tolist(), strict=True
    ):
        log_odds += round(coefficient, _DECIMAL_PLACES) * col(name)
    return 1 / (1 + exp(-log_odds))
