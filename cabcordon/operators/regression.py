"""Ordinary least squares per group, in a single aggregation.

Covariances are aggregated across tasks, so groups can be of any size. The normal equations are then solved with column
expressions, which suits a small number of regressors. Variables are indexed from 0, with the response last.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from cabcordon.functions.arithmetic import has_multiple_values

# A regressor is treated as collinear if the preceding ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    group_keys: Sequence[str],
    response: Column,
    regressors: Mapping[str, Column],
) -> DataFrame:
    """Fit OLS per group, returning the complete-case count (``rows``), ``intercept``, coefficients and ``r_squared``.

    Each coefficient is named after its regressor. All estimates are null if the solution is not unique, and
    ``r_squared`` is also null if the response is constant.
    """
    names = list(regressors)
    response_index = len(regressors)
    matrix_df = _apply_gaussian_elimination(
        _compute_moments(df, group_keys, [*regressors.values(), response]),
        response_index,
    )
    for i in reversed(range(response_index)):
        solved_terms = sum(
            _matrix_cell(i, j) * col(names[j]) for j in range(i + 1, response_index)
        )
        matrix_df = matrix_df.withColumn(
            names[i],
            (_matrix_cell(i, response_index) - solved_terms) / _matrix_cell(i, i),
        )

    intercept = col(f"mean_{response_index}") - sum(
        col(name) * col(f"mean_{index}") for index, name in enumerate(names)
    )
    r_squared = 1 - try_divide(
        _matrix_cell(response_index, response_index), f"variance_{response_index}"
    )
    return matrix_df.select(
        *group_keys,
        "rows",
        intercept.alias("intercept"),
        *names,
        r_squared.alias("r_squared"),
    )


def _compute_moments(
    df: DataFrame, group_keys: Sequence[str], variables: Sequence[Column]
) -> DataFrame:
    """Compute each variable's mean and variance (null if constant), and the covariance matrix cells."""
    names = [f"variable_{index}" for index in range(len(variables))]
    index_pairs = combinations_with_replacement(range(len(variables)), 2)
    return (
        df.withColumns(dict(zip(names, variables, strict=True)))
        .dropna(subset=names)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rows"),
            *(avg(name).alias(f"mean_{index}") for index, name in enumerate(names)),
            *(
                when(has_multiple_values(name), var_pop(name)).alias(
                    f"variance_{index}"
                )
                for index, name in enumerate(names)
            ),
            *(
                covar_pop(names[i], names[j]).alias(f"cell_{i}_{j}")
                for i, j in index_pairs
            ),
        )
    )


def _apply_gaussian_elimination(matrix_df: DataFrame, response_index: int) -> DataFrame:
    """Apply Gaussian elimination to the upper triangle. A near-zero pivot becomes null, as do all later steps."""
    for step in range(response_index):
        pivot = when(
            _matrix_cell(step, step)
            > col(f"variance_{step}") * _COLLINEARITY_TOLERANCE,
            _matrix_cell(step, step),
        )
        submatrix_indices = combinations_with_replacement(
            range(step + 1, response_index + 1), 2
        )
        reduced_cells = {
            f"cell_{i}_{j}": _matrix_cell(i, j)
            - _matrix_cell(step, i) * _matrix_cell(step, j) / pivot
            for i, j in submatrix_indices
        }
        matrix_df = matrix_df.withColumns(
            {f"cell_{step}_{step}": pivot, **reduced_cells}
        )
    return matrix_df


def _matrix_cell(row: int, column: int) -> Column:
    return col(f"cell_{row}_{column}")
