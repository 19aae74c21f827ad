"""Proportional allocation of an integer total into shares that sum to it exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from headway.operators.joins import null_safe_join, prepare_lookup_table
from headway.operators.sequences import with_running_total
from headway.sources.scratch import materialize


def apportion(
    df: DataFrame,
    group_columns: Sequence[str],
    weight_column: str,
    tiebreaker: str,
    total: int,
) -> DataFrame:
    """Add each row's ``share`` of its group's ``total`` using the largest remainder method.

    Shares are rounded down, then the rows with the largest remainders each get one unallocated
    unit. Ties go to the lowest ``tiebreaker`` value. Weights must be positive integers.
    """
    df = materialize(df)
    group_weights = prepare_lookup_table(
        df.groupBy(*group_columns).agg(F.sum(weight_column).alias("all_weight"))
    )
    numerator = f"CAST({weight_column} AS DECIMAL(19,0)) * {total}"
    base_shares = null_safe_join(df, group_weights, group_columns).selectExpr(
        *df.columns,
        f"{numerator} DIV all_weight AS share",
        f"-({numerator} % all_weight) AS shortfall",
    )
    unallocated = prepare_lookup_table(
        base_shares.groupBy(*group_columns).agg(
            expr(f"{total} - sum(share) AS n_spare")
        )
    )
    ranked = with_running_total(
        base_shares, group_columns, ["shortfall", tiebreaker], "1", "place"
    )
    return null_safe_join(ranked, unallocated, group_columns).selectExpr(
        *df.columns, "share + int(place <= n_spare) AS share"
    )
