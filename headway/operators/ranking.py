"""Top-N selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL ``order_by``, numbered in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row per group by the SQL ``order_by``."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. With string columns, this is twice as fast as ``dropDuplicates``."""
    return first_row_per_group(df, [key], key)


def select_unseen_rows(df: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Return one row for each ``key`` that is not in ``seen``. Keys in ``seen`` must be unique."""
    # Use a left join because the optimizer would push an anti join below the deduplication.
    joined = deduplicate_by_key(df, key).join(
        seen.selectExpr(key, "true AS seen"), key, "left"
    )
    return joined.filter("seen IS NULL").drop("seen")
