"""Ordinary least squares per group."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, pandas_udf

from gridfold.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerances below which a spread, or an eigenvalue of the correlation matrix, is treated as rounding noise.
_SPREAD_TOLERANCE = 1e-13
_RANK_TOLERANCE = 1e-11


def has_variance(value: Column | str) -> Column:
    """Return an aggregate that is true if the values differ by more than floating-point summation error."""
    return F.max(value) - F.min(value) > _SPREAD_TOLERANCE * F.max(F.abs(value))


def fit_least_squares(
    df: DataFrame, group_by: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Return each group's row count (``rows``), plus ``intercept``, ``slopes`` and ``rmse`` if the fit is unique.

    Spark reduces each group to its means and covariances, which support partial aggregation, so a group may be
    of any size. Only that small matrix is passed to Python.
    """
    columns = [*features, target]
    upper_triangle = [
        covar_pop(left, right)
        for i, left in enumerate(columns)
        for right in columns[i:]
    ]
    moments = df.groupBy(*group_by).agg(
        count("*").alias("rows"),
        array(*map(avg, columns)).alias("means"),
        array(*upper_triangle).alias("covariances"),
    )

    @pandas_udf("intercept double, slopes array<double>, rmse double")
    def solve(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_fit_from_moments, means, covariances),
            columns=["intercept", "slopes", "rmse"],
        )

    return moments.withColumn("fit", solve("means", "covariances")).select(
        *group_by, "rows", "fit.*"
    )


def _fit_from_moments(means: np.ndarray, upper_triangle: np.ndarray) -> tuple:
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(np.diag(covariance)[:-1])
    if (
        not np.isfinite(covariance).all()
        or (stddev <= _SPREAD_TOLERANCE * np.abs(means[:-1])).any()
    ):
        return None, None, None
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None, None, None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    residual_variance = covariance[-1, -1] - slopes @ covariance[:-1, -1]
    return means[-1] - slopes @ means[:-1], slopes, np.sqrt(max(residual_variance, 0.0))
