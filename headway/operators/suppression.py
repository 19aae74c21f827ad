"""Complementary suppression for two-way count tables with marginal totals.

A single masked cell in a row or column could be recovered by subtraction. Three passes mask a
complementary cell for each such cell, and no pass needs a whole table at once:

1. In an inner row with one masked cell, mask the smallest other cell.
2. In a column with one masked cell, mask the column total.
3. If that leaves one masked cell in the totals row, mask the smallest total of another column
   with masked cells. Pass 1 guarantees that such a column exists and has at least two of them.

Each complementary cell is one of exactly two masked cells in the row or column it protects, so
none is redundant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping_id


def suppress_small_cells(
    counts: DataFrame,
    tables: Sequence[str],
    row: str,
    column: str,
    count: str,
    min_count: int,
) -> DataFrame:
    """Return the cells and totals of every table, with ``gid``, ``is_small`` and ``masked``.

    ``gid`` is 0 for an inner cell, 1 for a row total, 2 for a column total and 3 for the grand
    total. A table may have any number of rows; window size is bounded by its column count.
    """
    is_small = col(count) < min_count
    inner_rows = (
        counts.groupingSets(
            [[*tables, row, column], [*tables, row]], *tables, row, column
        )
        .agg(grouping_id().alias("gid"), F.sum(count).alias(count))
        .withColumn("masked", is_small)
    )
    inner_rows = _apply_complementary_suppression(
        inner_rows, [*tables, row], f"{count}, gid, {column}"
    )
    totals_row = (
        inner_rows.groupBy(*tables, column, (col("gid") + 2).alias("gid"))
        .agg(F.sum(count).alias(count), expr("count_if(masked) AS n_above"))
        .withColumn("masked", is_small | (col("n_above") == 1))
    )
    totals_row = _apply_complementary_suppression(
        totals_row, tables, f"n_above = 0, {count}, gid, {column}"
    )
    return inner_rows.unionByName(totals_row, allowMissingColumns=True).select(
        *tables, "gid", row, column, count, is_small.alias("is_small"), "masked"
    )


def _apply_complementary_suppression(
    cells: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """In each group with exactly one masked cell, mask the first unmasked cell by ``order_by``."""
    window_sql = f"PARTITION BY {', '.join(group_by)} ORDER BY masked DESC, {order_by}"
    full_window_sql = (
        f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    has_one_masked = f"count_if(masked) OVER ({full_window_sql}) = 1"
    is_complement = f"row_number() OVER ({window_sql}) = 2"
    return cells.withColumn(
        "masked", expr(f"masked OR ({has_one_masked} AND {is_complement})")
    )
