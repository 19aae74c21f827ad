"""Merge overlapping enrollments into spells: continuous date ranges per student and school."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, unix_date

from headway.operators.joins import find_hot_keys, shuffle_join, salted_join
from headway.rules import SCHOOL_YEAR_START_MONTH
from headway.sources.scratch import materialize

# Sentinel end for open enrollments, in days since the Unix epoch. Later than any valid date.
_OPEN_END = 2**32


def school_year_sql(date_sql: str) -> str:
    """Return a SQL expression for the school year that contains a date."""
    return (
        f"year({date_sql}) + if(month({date_sql}) >= {SCHOOL_YEAR_START_MONTH}, 1, 0)"
    )


def filter_valid_enrollments(enrollments: DataFrame) -> DataFrame:
    """Keep enrollments that have a school and a start date and do not end before they start."""
    return enrollments.filter(
        "school_id IS NOT NULL AND start_date IS NOT NULL"
        " AND (end_date IS NULL OR end_date >= start_date)"
    )


def merge_spells(enrollments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent valid enrollments for each student and school.

    Pre-aggregating to one row per start date bounds each window by the number of calendar days.
    """
    by_start_date = (
        filter_valid_enrollments(enrollments)
        .groupBy("student_id", "school_id", "start_date")
        .agg(
            expr(f"max(coalesce(unix_date(end_date), {_OPEN_END})) AS last_day"),
            expr("count(DISTINCT enrollment_id) AS n_enrollments"),
        )
    )
    window = Window.partitionBy("student_id", "school_id").orderBy("start_date")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start_date.withColumn(
            "after_gap", unix_date("start_date") > max_prior_end + 1
        )
        .withColumn("spell_no", count_if("after_gap").over(window))
        .groupBy("student_id", "school_id", "spell_no")
        .agg(
            expr("min(start_date) AS start_date"),
            expr(
                f"date_from_unix_date(int(nullif(max(last_day), {_OPEN_END}))) AS end_date"
            ),
            expr("sum(n_enrollments) AS n_enrollments"),
        )
        .selectExpr(
            "student_id",
            "school_id",
            "start_date",
            "end_date",
            "bigint(datediff(end_date, start_date)) + 1 AS n_days",
            "n_enrollments",
        )
    )


def find_overlapping_spells(spells: DataFrame) -> DataFrame:
    """Return the first and last shared day for each overlapping pair of a student's closed spells.

    Two spells overlap if and only if one contains the other's start date. Each spell is joined on
    the start dates it contains, so non-overlapping pairs are never generated.
    """
    spells = materialize(
        spells.select("student_id", "school_id", "start_date", "end_date")
    )
    start_dates = (
        spells.groupBy("student_id")
        .agg(
            expr("collect_set(start_date) AS days"),
            expr("min(school_id) < max(school_id) AS at_several_schools"),
        )
        .filter("at_several_schools")
    )
    hot_keys = find_hot_keys(spells, "student_id")
    with_start_dates = salted_join(
        spells, start_dates, "student_id", hot_keys, "school_id"
    )
    covering_spells = with_start_dates.selectExpr(
        "student_id",
        "school_id AS covering_school",
        "start_date AS covering_start",
        "end_date AS covering_end",
        "explode(filter(days, day -> day BETWEEN start_date AND end_date)) AS first_day",
    )
    starting_spells = spells.withColumnRenamed("start_date", "first_day")
    return (
        shuffle_join(covering_spells, starting_spells, ["student_id", "first_day"])
        .filter("covering_start < first_day OR covering_school < school_id")
        .selectExpr(
            "student_id",
            "least(covering_school, school_id) AS school_a",
            "greatest(covering_school, school_id) AS school_b",
            "first_day",
            "least(covering_end, end_date) AS last_day",
        )
    )
