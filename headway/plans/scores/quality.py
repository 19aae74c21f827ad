"""Data quality metrics for each school's score records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.rates import SCHOOL_YEAR, sums
from headway.operators.spells import merge_spells
from headway.rules import SKILLS


def score_quality_by_school(
    spark: SparkSession, input_dir: str, *, late_after_hours: int = 720
) -> DataFrame:
    """Count records failing quality checks per school and year, for timely correction.

    A record is flagged if its score or a skill is missing, its score differs from the mean of its
    skills, it arrived late, or the student was not enrolled at the school on the test date.
    """
    inputs = InputTables(spark, input_dir)
    skill_total = " + ".join(f"bigint(skills.{skill})" for skill in SKILLS)
    quality_checks = {
        "no_score": "score IS NULL",
        "partial": f"{skill_total} IS NULL",
        "mismatch": f"score * {len(SKILLS)} != {skill_total}",
        "late": f"received_at > tested_at + INTERVAL {late_after_hours} HOURS",
    }
    student_day_keys = (*SCHOOL_YEAR, "student_id", "test_date")
    # Pre-aggregate by student and day so the number of dates bounds the rows per join key below.
    daily_counts = (
        inputs.table("scores")
        .withColumn("test_date", expr("date(tested_at)"))
        .withColumns(
            {name: expr(condition) for name, condition in quality_checks.items()}
        )
        .groupBy("record_id", *student_day_keys, *quality_checks)
        .agg(expr("count(*) AS n_rows"))
        .groupBy(*student_day_keys)
        .agg(
            *sums("n_rows"),
            expr("count(*) AS n_records"),
            *(expr(f"count_if({name}) AS n_{name}") for name in quality_checks),
        )
    )
    enrollment_spells = merge_spells(inputs.table("enrollments")).selectExpr(
        "student_id AS enrolled_student",
        "school_id AS enrolled_school",
        "start_date",
        "end_date",
    )
    join_condition = """
        student_id = enrolled_student AND school_id = enrolled_school
        AND test_date >= start_date AND (end_date IS NULL OR test_date <= end_date)
    """
    not_enrolled = """
        student_id IS NOT NULL AND school_id IS NOT NULL AND test_date IS NOT NULL
        AND enrolled_student IS NULL
    """
    return (
        daily_counts.join(enrollment_spells, expr(join_condition), "left")
        .groupBy(*SCHOOL_YEAR)
        .agg(
            *sums("n_rows", "n_records", *(f"n_{name}" for name in quality_checks)),
            expr(f"sum(if({not_enrolled}, n_records, 0)) AS n_not_enrolled"),
        )
    )
