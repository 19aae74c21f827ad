"""Apportion the language support budget among districts."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from headway.inputs import MAX_TASKS, InputTables
from headway.operators.apportionment import apportion
from headway.operators.joins import find_hot_keys
from headway.operators.ranking import first_row_per_group
from headway.operators.spells import school_year_sql
from headway.rules import (
    SCHOOL_YEAR_START_MONTH,
    FIRST_REPORTED_YEAR,
    LAST_REPORTED_YEAR,
)

YEARLY_BUDGET = Decimal("100000000.00")

# Target number of enrollments for one task to explode by school year, sort and group.
ENROLLMENTS_PER_TASK = 100_000

_STUDENT_YEAR_KEYS = ("student_id", "school_year")


def apportion_support_funds(
    spark: SparkSession,
    input_dir: str,
    *,
    budget: Decimal = YEARLY_BUDGET,
    first_year: int = FIRST_REPORTED_YEAR,
    last_year: int = LAST_REPORTED_YEAR,
) -> DataFrame:
    """Apportion each year's budget among districts by student-days in support.

    A day covered by several enrollments is funded once, under the one that started last. Each
    year's amounts sum to the budget to the cent.
    """
    inputs = InputTables(spark, input_dir)
    district_enrollments = inputs.with_school(inputs.table("enrollments")).filter(
        "district_id IS NOT NULL"
    )
    splits = _repartition_by_student(district_enrollments, inputs.table("enrollments"))
    interval_splits = (
        inputs.with_student(_build_enrollment_intervals(df, first_year, last_year))
        for df in splits
    )
    ranked_intervals = reduce(
        DataFrame.union, map(_collect_ranked_intervals, interval_splits)
    )
    district_totals = (
        _allocate_days_by_district(ranked_intervals)
        .groupBy("school_year", "district_id")
        .agg(expr("count(*) AS n_students"), expr("sum(n_days) AS n_days"))
    )
    shares = apportion(
        district_totals, ["school_year"], "n_days", "district_id", int(100 * budget)
    )
    return shares.selectExpr(
        *district_totals.columns, "CAST(share * 0.01 AS DECIMAL(18,2)) AS amount"
    )


def _repartition_by_student(df: DataFrame, enrollments: DataFrame) -> list[DataFrame]:
    """Repartition ``df`` by student so that later per-student steps need no shuffle.

    Hot keys in ``enrollments`` would cause skew. Their rows are returned as a second DataFrame
    without repartitioning, so they can be reduced map-side before the shuffle.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    target_partitions = math.ceil(enrollments.count() / ENROLLMENTS_PER_TASK)
    n_partitions = min(
        max(min_partitions, target_partitions), max(MAX_TASKS, shuffle_partitions)
    )
    hot_keys = find_hot_keys(enrollments, "student_id")
    is_hot_key = col("student_id").isin(hot_keys)
    repartitioned = df.filter(~is_hot_key).repartition(n_partitions, "student_id")
    return [repartitioned, df.filter(is_hot_key)] if hot_keys else [repartitioned]


def _build_enrollment_intervals(
    enrollments: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Split each enrollment into one half-open date interval per school year.

    A student's identical intervals are deduplicated, keeping the highest-priority enrollment, so
    their count is bounded by the number of possible date ranges.
    """
    start_year = f"greatest({school_year_sql('start_date')}, {first_year})"
    # least() ignores nulls, so an open enrollment runs through last_year.
    end_year = f"least({school_year_sql('end_date')}, {last_year})"
    intervals = (
        enrollments.filter(
            f"start_date <= coalesce(end_date, start_date) AND {start_year} <= {end_year}"
        )
        .withColumn("school_year", expr(f"explode(sequence({start_year}, {end_year}))"))
        .selectExpr(
            "*",
            f"greatest(start_date, make_date(school_year - 1, {SCHOOL_YEAR_START_MONTH}, 1)) AS opens",
            f"least(end_date + 1, make_date(school_year, {SCHOOL_YEAR_START_MONTH}, 1)) AS closes",
        )
    )
    priority_order = "start_date DESC, enrollment_id DESC"
    return first_row_per_group(
        intervals, [*_STUDENT_YEAR_KEYS, "opens", "closes"], priority_order
    )


def _collect_ranked_intervals(stretches: DataFrame) -> DataFrame:
    """Collect the intervals for each student and year into an array, highest priority first."""
    interval = struct("start_date", "enrollment_id", "district_id", "opens", "closes")
    return stretches.groupBy(*_STUDENT_YEAR_KEYS).agg(
        sort_array(collect_list(interval), asc=False).alias("claims")
    )


def _allocate_days_by_district(ranked_intervals: DataFrame) -> DataFrame:
    """Split each student-year at interval boundaries and sum the days per district.

    Each segment is assigned to the highest-priority interval that covers it.
    """
    segments_sql = """
        zip_with(cuts, slice(cuts, 2, size(cuts)), (day, next_cut) -> struct(
            get(filter(claims, c -> c.opens <= day AND day < c.closes), 0).district_id AS district,
            date_diff(next_cut, day) AS n_days
        ))"""
    district_days_sql = """
        transform(array_compact(array_distinct(pieces.district)), district -> struct(
            district AS district_id,
            aggregate(pieces, 0L, (n, p) -> n + if(p.district = district, p.n_days, 0)) AS n_days
        ))"""
    return (
        ranked_intervals.withColumn(
            "cuts", expr("array_sort(array_union(claims.opens, claims.closes))")
        )
        .withColumn("pieces", expr(segments_sql))
        .selectExpr("school_year", f"inline({district_days_sql})")
    )
