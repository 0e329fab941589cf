"""Per-group ordinary least squares regression in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from callmetry.functions.aggregates import has_multiple_values

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Regress ``target`` on an intercept and a few ``features`` per group; none may be null.

    Returns the keys, ``rows``, ``intercept``, one coefficient column per feature and
    ``r_squared``. All estimates are null if the solution is not unique. Groups are aggregated to
    means and covariances, and the normal equations are then solved in column expressions.
    """
    variables = [*features.values(), target]
    indices = range(len(variables))
    target_index = len(features)
    moments = df.groupBy(*keys).agg(
        count("*").alias("rows"),
        *(avg(x).alias(f"mean_{i}") for i, x in enumerate(variables)),
        *(
            when(has_multiple_values(x), var_pop(x)).alias(f"variance_{i}")
            for i, x in enumerate(variables)
        ),
        *(
            covar_pop(variables[min(i, j)], variables[max(i, j)]).alias(
                _matrix_column_name(i, j)
            )
            for i in indices
            for j in indices
        ),
    )
    solved = moments
    for pivot in range(target_index):
        solved = solved.withColumns(_eliminate(pivot, target_index))

    slopes = [col(_matrix_column_name(i, target_index)) for i in range(target_index)]
    explained_mean = sum(slope * col(f"mean_{i}") for i, slope in enumerate(slopes))
    return solved.select(
        *keys,
        "rows",
        (col(f"mean_{target_index}") - explained_mean).alias("intercept"),
        *(slope.alias(name) for name, slope in zip(features, slopes, strict=True)),
        (
            1
            - try_divide(
                _matrix_column_name(target_index, target_index),
                f"variance_{target_index}",
            )
        ).alias("r_squared"),
    )


def _eliminate(pivot: int, target_index: int) -> dict[str, Column]:
    """Return the entries to the right of the pivot after one Gauss-Jordan elimination step."""
    pivot_value = col(_matrix_column_name(pivot, pivot))
    is_valid_pivot = (col("rows") > target_index) & (
        pivot_value > _COLLINEARITY_TOLERANCE * col(f"variance_{pivot}")
    )
    entries = {}
    for j in range(pivot + 1, target_index + 1):
        scaled = when(
            is_valid_pivot, try_divide(_matrix_column_name(pivot, j), pivot_value)
        )
        for i in range(target_index + 1):
            reduced = (
                col(_matrix_column_name(i, j))
                - col(_matrix_column_name(i, pivot)) * scaled
            )
            entries[_matrix_column_name(i, j)] = scaled if i == pivot else reduced
    return entries


def _matrix_column_name(row: int, column: int) -> str:
    return f"matrix_{row}_{column}"
