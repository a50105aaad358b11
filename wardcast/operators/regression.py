"""Fit a separate regression model for each of many small groups."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, pandas_udf, sqrt, when


def fit_regression_per_group(
    training_df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Fit least squares per key, returning ``n_cases``, ``intercept``, each ``weight_<feature>`` and ``rmse``.

    Columns are orthogonalised sequentially (modified Gram-Schmidt) using windows that share one
    shuffle, so group size must be bounded. This stays accurate on nearly collinear counts, where
    the normal equations are numerically unstable. A redundant feature gets weight 0.
    """
    df = _orthogonalise(training_df, key, features, label)
    weights = {name: col(f"weight_{name}") for name in features}
    for index, pivot in reversed(list(enumerate(features))):
        solved_terms = sum(
            col(f"{pivot}_in_{name}") * weights[name] for name in features[index + 1 :]
        )
        df = df.withColumn(f"weight_{pivot}", col(f"{pivot}_in_{label}") - solved_terms)
    mean_contribution = sum(
        weight * col(f"mean_{name}") for name, weight in weights.items()
    )
    df = df.withColumn("intercept", col(f"mean_{label}") - mean_contribution)

    prediction = col("intercept") + sum(
        weight * col(name) for name, weight in weights.items()
    )
    return df.groupBy(key).agg(
        count("*").alias("n_cases"),
        first("intercept").alias("intercept"),
        *(first(weight).alias(f"weight_{name}") for name, weight in weights.items()),
        sqrt(avg(F.pow(prediction - col(label), 2))).alias("rmse"),
    )


def fit_lad_line(xs: Column, ys: Column) -> Column:
    """Fit a least absolute deviations line, returning ``level`` (the intercept), ``slope`` and ``abs_error``.

    ``xs`` and ``ys`` are short arrays of at least two points with distinct x. At least one optimal line
    passes through a data point, and the optimal slope through a given point is the weighted median of
    the slopes to the others, so trying each point as the pivot gives an exact solution.
    """

    @pandas_udf("level double, slope double, abs_error double")
    def fit(x_lists: pd.Series, y_lists: pd.Series) -> pd.DataFrame:
        # One row per series; shorter series are padded with NaN, which sorts last.
        x, y = (
            pd.DataFrame(lists.tolist()).to_numpy(float) for lists in (x_lists, y_lists)
        )
        row_indices = np.arange(len(x))
        best_fit = np.full((len(x), 3), np.inf)
        for pivot_x, pivot_y in zip(x.T, y.T):
            dx = x - pivot_x[:, None]
            dy = y - pivot_y[:, None]
            slopes = dy / np.where(dx == 0, np.nan, dx)
            order = np.argsort(slopes, axis=1)
            cum_weights = np.nancumsum(
                np.take_along_axis(abs(dx), order, axis=1), axis=1
            )
            slope = slopes[
                row_indices,
                order[
                    row_indices,
                    np.argmax(2 * cum_weights >= cum_weights[:, -1:], axis=1),
                ],
            ]
            error = np.nansum(abs(dy - slope[:, None] * dx), axis=1)
            is_better = ~np.isnan(slope) & (error < best_fit[:, 2])
            best_fit[is_better] = np.column_stack(
                [pivot_y - slope * pivot_x, slope, error]
            )[is_better]
        return pd.DataFrame(best_fit, columns=["level", "slope", "abs_error"])

    return fit(xs, ys)


def _orthogonalise(
    training_df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Add ``mean_<column>`` and ``<a>_in_<b>``, the projection coefficient of column b onto feature a's residual."""
    window = Window.partitionBy(key)
    columns = [*features, label]
    residuals = {name: col(f"rest_{name}") for name in columns}
    means = {f"mean_{name}": avg(name).over(window) for name in columns}
    tolerances = {
        f"noise_{name}": 1e-9 + 1e-22 * F.sum(F.pow(name, 2)).over(window)
        for name in features
    }
    df = training_df.withColumns(means | tolerances)
    df = df.withColumns(
        {f"rest_{name}": col(name) - col(f"mean_{name}") for name in columns}
    )
    for index, pivot in enumerate(features):
        remaining, squared_norm = columns[index + 1 :], F.sum(
            residuals[pivot] * residuals[pivot]
        ).over(window)
        is_independent = squared_norm > col(f"noise_{pivot}")
        dot_products = {
            name: F.sum(residuals[pivot] * residuals[name]).over(window)
            for name in remaining
        }
        coefficients = {
            f"{pivot}_in_{name}": when(
                is_independent, dot_products[name] / squared_norm
            ).otherwise(0)
            for name in remaining
        }
        new_residuals = {
            f"rest_{name}": residuals[name]
            - col(f"{pivot}_in_{name}") * residuals[pivot]
            for name in remaining
        }
        df = df.withColumns(coefficients).withColumns(new_residuals)
    return df
