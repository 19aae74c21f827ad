"""Skew-resistant lag and running totals for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lag, spark_partition_id, struct

from headway.operators.joins import null_safe_join
from headway.sources.scratch import materialize


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row in the group as the struct ``previous``; drop each group's first row.

    A window per group would put a huge group into one task. Instead, the data is range-partitioned
    evenly, and the first row of each partition gets the last row of the preceding one. The columns
    in ``group_by`` and ``order_by`` must be non-null and together form a unique key.
    """
    sort_key = [*group_by, *order_by]
    row_struct = struct(
        *sort_key, *(name for name in df.columns if name not in sort_key)
    )
    partitioned = _partition_by_range(df, sort_key)
    # One row per partition, so these are small enough to collect into an array and broadcast.
    last_rows = partitioned.groupBy("range_no").agg(F.max(row_struct).alias("last_row"))
    boundary_rows = (
        last_rows.selectExpr(
            "sort_array(collect_list(struct(range_no, last_row))) AS ranges"
        )
        .selectExpr("ranges", "posexplode(ranges.range_no) AS (place, range_no)")
        .selectExpr("range_no", "get(ranges, place - 1).last_row AS handed_over")
    )
    local_window = Window.partitionBy("range_no", *group_by).orderBy(*order_by)
    return (
        partitioned.withColumn("previous", lag(row_struct).over(local_window))
        .join(broadcast(boundary_rows), "range_no")
        .selectExpr(*df.columns, "coalesce(previous, handed_over) AS previous")
        .filter(" AND ".join(f"previous.{name} = {name}" for name in group_by))
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value_sql`` per group, including the current row.

    Each task handles at most one evenly sized range, even if ``group_by`` is empty. Nulls form
    their own groups and sort first. Rows that tie on ``order_by`` are summed in arbitrary order.
    """
    partitioned = _partition_by_range(df, [*group_by, *order_by])
    keys = ["range_no", *group_by]
    preceding_window = Window.partitionBy(*group_by).orderBy("range_no")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets = (
        partitioned.groupBy(*keys)
        .agg(expr(f"sum({value_sql}) AS subtotal"))
        .select(*keys, F.sum("subtotal").over(preceding_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        output_col, F.sum(expr(value_sql)).over(local_window)
    )
    return null_safe_join(local_totals, broadcast(offsets), keys, "left").selectExpr(
        *df.columns, f"{output_col} + coalesce(carried, 0) AS {output_col}"
    )


def _partition_by_range(df: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Range-partition and materialize ``df`` so the sampled boundaries stay fixed on reuse."""
    return materialize(
        df.repartitionByRange(*sort_key).withColumn("range_no", spark_partition_id())
    )
