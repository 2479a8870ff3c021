"""Empirical Bayes rate estimation: groups with fewer trials are shrunk more strongly towards their prior mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt

# Bounds on the prior strength (effective sample size), regardless of the variance between groups.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


def overall_rate(groups: DataFrame) -> float:
    """Return total ``failures`` over total ``trials``, with Laplace smoothing so the rate is never 0 or 1."""
    failures, trials = groups.agg(F.sum("failures"), F.sum("trials")).first()
    return ((failures or 0) + 1) / ((trials or 0) + 2)


def fit_prior_strength(groups: DataFrame, prior_mean: Column) -> float:
    """Fit a beta prior around each group's ``prior_mean`` by the method of moments; return its effective sample size.

    The more overdispersed the group rates are relative to binomial noise, the weaker the prior. Groups are weighted
    equally, so a single large group can't dominate the fit.
    """
    variance = prior_mean * (1 - prior_mean)
    trials = col("trials")
    excess_variance = (col("failures") / trials - prior_mean) ** 2 - variance / trials
    observed_excess, max_excess = (
        groups.filter(trials > 1)
        .agg(F.sum(excess_variance), F.sum(variance * (1 - 1 / trials)))
        .first()
    )
    if not observed_excess or observed_excess <= 0:
        return STRONGEST_PRIOR
    return min(max(max_excess / observed_excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def posterior_rate(prior_mean: Column, prior_strength: float) -> Column:
    """Return the mean of a group's beta posterior."""
    return (col("failures") + prior_strength * prior_mean) / (
        col("trials") + prior_strength
    )


def posterior_lower_bound(
    rate: Column, prior_strength: float, z_score: float
) -> Column:
    """Return the posterior mean ``rate`` minus ``z_score`` posterior standard deviations, floored at zero."""
    return greatest(
        rate - z_score * sqrt(rate * (1 - rate) / (col("trials") + prior_strength + 1)),
        lit(0.0),
    )
