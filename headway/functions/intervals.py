"""Closed-form confidence intervals. String arguments are the names of count columns."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, exp, expr, sqrt, when


def wilson_limits(
    successes_col: str, trials_col: str, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion.

    The lower bound is exactly 0 if no trials succeeded, and the upper is exactly 1 if all did.
    """
    k = col(successes_col).cast("double")
    n = col(trials_col).cast("double")
    centre = (k + z * z / 2) / (n + z * z)
    margin = z * sqrt(k * (n - k) / n + z * z / 4) / (n + z * z)
    lower = when(k == 0, 0.0).otherwise(centre - margin)
    upper = when(k == n, 1.0).otherwise(centre + margin)
    return lower, upper


def bootstrap_median_rank(count_col: str, quantile: float) -> Column:
    """Return the 1-based rank in a sorted sample of the given quantile of its bootstrap median.

    Resampling n values is equivalent to drawing n uniform positions, whose m-th order statistic
    follows Beta(m, n - m + 1). Its quantile comes from Abramowitz and Stegun, formula 26.5.22.
    """
    n = col(count_col)
    a = expr(f"({count_col} + 1) DIV 2").cast("double")
    b = n + 1 - a
    y = NormalDist().inv_cdf(1 - quantile)
    lambda_ = (y * y - 3) / 6
    a_term, b_term = 1 / (2 * a - 1), 1 / (2 * b - 1)
    h = 2 / (a_term + b_term)
    w = y * sqrt(h + lambda_) / h - (b_term - a_term) * (lambda_ + 5 / 6 - 2 / (3 * h))
    return ceil(n * a / (a + b * exp(2 * w)))
