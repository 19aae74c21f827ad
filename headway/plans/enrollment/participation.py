"""Test participation rates and nonresponse weights for enrolled students."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from headway.functions.arithmetic import basis_points
from headway.inputs import InputTables
from headway.operators.attendance import Attendance
from headway.operators.joins import find_hot_keys
from headway.operators.raking import rake
from headway.operators.rates import SCHOOL_YEAR
from headway.operators.spells import filter_valid_enrollments
from headway.rules import FIRST_REPORTED_YEAR, LAST_REPORTED_YEAR

_DISTRICT_YEAR_KEYS = ("school_year", "district_id")
_RAKING_COLUMNS = ("income_group", "disability", "birth_year")


def participation_rates(
    spark: SparkSession,
    input_dir: str,
    *,
    target_percent: int = 95,
    first_year: int = FIRST_REPORTED_YEAR,
    last_year: int = LAST_REPORTED_YEAR,
) -> DataFrame:
    """Compute the share of each school's students, as of 1 February, tested at any school."""
    eligible = _get_eligible_students(
        InputTables(spark, input_dir), Attendance(first_year, last_year), "school_id"
    )
    return (
        eligible.groupBy(*SCHOOL_YEAR)
        .agg(*_participation_count_exprs())
        .withColumn("participation_bp", basis_points("n_tested", "n_due"))
        .withColumn("below_target", expr(f"100 * n_tested < {target_percent} * n_due"))
    )


def nonresponse_weights(
    spark: SparkSession,
    input_dir: str,
    *,
    rounds: int = 20,
    first_year: int = FIRST_REPORTED_YEAR,
    last_year: int = LAST_REPORTED_YEAR,
) -> DataFrame:
    """Weight each district's tested students to represent all of its eligible students.

    To correct for uneven participation, the weights are raked to the district's counts by income
    group, disability and birth year.
    """
    eligible = _get_eligible_students(
        InputTables(spark, input_dir), Attendance(first_year, last_year), "district_id"
    )
    cells = (
        eligible.withColumn("birth_year", year("birth_date"))
        .groupBy(*_DISTRICT_YEAR_KEYS, *_RAKING_COLUMNS)
        .agg(*_participation_count_exprs())
    )
    return rake(cells, _DISTRICT_YEAR_KEYS, _RAKING_COLUMNS, rounds)


def _get_eligible_students(
    inputs: InputTables, attendance: Attendance, unit_col: str
) -> DataFrame:
    enrollments = filter_valid_enrollments(inputs.table("enrollments"))
    hot_keys = find_hot_keys(enrollments, "student_id")
    if unit_col not in enrollments.columns:
        enrollments = inputs.with_school(enrollments).filter(f"{unit_col} IS NOT NULL")
    students = inputs.table("students")
    scores = inputs.table("scores")
    return attendance.due_students(enrollments, students, scores, unit_col, hot_keys)


def _participation_count_exprs() -> list[Column]:
    return [expr("count(*) AS n_due"), expr("count_if(tested) AS n_tested")]
