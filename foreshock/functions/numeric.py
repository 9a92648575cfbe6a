"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < math.inf, value)


def is_probability(score: Column) -> Column:
    """Check whether a score is in [0, 1]. Returns false for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def kolmogorov_tail(squared: Column) -> Column:
    """Return P(K > x) for the Kolmogorov distribution, given x squared.

    The alternating series converges slowly for x < 1, so its Jacobi transform is used in that range. Five terms of
    either series are enough for double precision.
    """
    term_indices = range(1, 6)
    alternating = 2 * sum(
        (-1) ** (k - 1) * F.exp(-2 * k * k * squared) for k in term_indices
    )
    theta = sum(
        F.exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * squared)) for k in term_indices
    )
    return (
        F.when(squared >= 1, alternating)
        .when(squared > 0, 1 - F.sqrt(2 * math.pi / squared) * theta)
        .otherwise(1.0)
    )
