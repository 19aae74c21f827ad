"""Exact ranks and medians for groups of any size.

Scores, growth values and rates have low cardinality. Pre-aggregating by value bounds every window
partition by that cardinality, regardless of how many rows the group has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return ``n_equal``, ``n_up_to`` (inclusive) and ``n_total`` for each group and value."""
    counts = df.groupBy(*group_cols, value_col).agg(expr(f"sum({weight}) AS n_equal"))
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    return counts.selectExpr(
        "*",
        f"sum(n_equal) OVER ({window_prefix} AND CURRENT ROW) AS n_up_to",
        f"sum(n_equal) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS n_total",
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a group's histogram to its value at a 1-based ascending rank."""
    return F.min(when(col("n_up_to") >= rank, col(value_col)))


def lower_median(value_col: str) -> Column:
    """Aggregate a group's histogram to its median, taking the lower of two middle values."""
    return value_at_rank(value_col, expr("(n_total + 1) DIV 2"))


def median(value_col: str) -> Column:
    """Aggregate a group's histogram to its median, taking the mean of two middle values."""
    return (
        lower_median(value_col) + value_at_rank(value_col, expr("n_total DIV 2 + 1"))
    ) / 2
