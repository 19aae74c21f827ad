"""Identify students eligible to exit language support."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.ranking import first_row_per_group
from headway.operators.scores import on_scale, valid_scores
from headway.operators.spells import filter_valid_enrollments
from headway.rules import END_OF_LAST_YEAR, PROFICIENT_SCORE, SKILLS


def exit_candidates(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = END_OF_LAST_YEAR,
    min_skill: int = 350,
) -> DataFrame:
    """List the students whose latest official score is proficient but who are still in support.

    ``school_id`` comes from the latest-starting enrollment active on ``as_of``. ``ready`` is false
    if a skill score is missing or below ``min_skill``, which flags the student for school review.
    """
    inputs = InputTables(spark, input_dir)
    as_of_sql = f"DATE '{as_of}'"
    active_enrollments = filter_valid_enrollments(inputs.table("enrollments")).filter(
        f"start_date <= {as_of_sql} AND (end_date IS NULL OR end_date >= {as_of_sql})"
    )
    latest_enrollments = first_row_per_group(
        active_enrollments, ["student_id"], "start_date DESC, school_id"
    )
    scores = valid_scores(inputs.table("scores")).filter(
        f"date(tested_at) <= {as_of_sql}"
    )
    latest_scores = first_row_per_group(
        scores, ["student_id"], "school_year DESC, tested_at DESC, record_id DESC"
    )
    skill_cols = [f"skills.{skill}" for skill in SKILLS]
    lowest_skill_sql = f"if({' AND '.join(map(on_scale, skill_cols))}, least({', '.join(skill_cols)}), NULL)"
    return (
        inputs.with_student(latest_scores.filter(f"score >= {PROFICIENT_SCORE}"))
        .selectExpr(
            "student_id", "school_year", "score", f"{lowest_skill_sql} AS lowest_skill"
        )
        .join(latest_enrollments.select("student_id", "school_id"), "student_id")
        .withColumn("ready", expr(f"lowest_skill >= {min_skill} IS TRUE"))
    )
