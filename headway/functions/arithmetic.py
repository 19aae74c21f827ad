"""Rounded ratios using integer arithmetic, so published figures have no floating-point error.

Arguments are SQL expressions, usually plain column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def divide_half_up(numerator: str, denominator: str) -> Column:
    """Round a non-negative ratio half up to an integer. Return null if the denominator is 0."""
    return expr(
        f"(2 * ({numerator}) + ({denominator})) DIV nullif(2 * ({denominator}), 0)"
    )


def basis_points(numerator: str, denominator: str) -> Column:
    """Return the ratio in basis points (hundredths of a percent), or null for a 0 denominator."""
    return divide_half_up(f"10000 * ({numerator})", denominator)


def mean_to_hundredths(total: str, count: str) -> Column:
    """Return ``total / count`` rounded once to two decimal places, with ties away from zero."""
    hundredths = divide_half_up(f"100 * abs({total})", count)
    return (hundredths * expr(f"if(({total}) < 0, -0.01, 0.01)")).cast("decimal(18,2)")
