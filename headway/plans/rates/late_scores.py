"""Impact of late-arriving scores on progress rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.arithmetic import basis_points
from headway.inputs import InputTables
from headway.operators.bands import evaluate_progress
from headway.operators.rates import SCHOOL_YEAR, sums
from headway.operators.scores import valid_scores


def late_score_impact(
    spark: SparkSession, input_dir: str, *, deadline_month: int = 6
) -> DataFrame:
    """Compare each district's rate as of the reporting deadline with its final rate.

    Each year's deadline snapshot includes only the current and prior scores received before the
    first day of ``deadline_month`` in that year.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    snapshots = inputs.with_student(
        _build_deadline_and_final_snapshots(inputs, deadline_month)
    )
    school_counts = (
        evaluate_progress(snapshots, bands)
        .filter("met IS NOT NULL")
        .groupBy(*SCHOOL_YEAR)
        .agg(
            expr("count_if(NOT is_final) AS paired_deadline"),
            expr("count_if(NOT is_final AND met) AS met_deadline"),
            expr("count_if(is_final) AS paired_final"),
            expr("count_if(is_final AND met) AS met_final"),
        )
    )
    return (
        inputs.with_school(school_counts)
        .groupBy("school_year", "district_id")
        .agg(
            *sums("paired_deadline", "met_deadline"),
            basis_points("sum(met_deadline)", "sum(paired_deadline)").alias(
                "rate_bp_deadline"
            ),
            *sums("paired_final", "met_final"),
            basis_points("sum(met_final)", "sum(paired_final)").alias("rate_bp_final"),
        )
    )


def _build_deadline_and_final_snapshots(
    inputs: InputTables, deadline_month: int
) -> DataFrame:
    """Build two rows per student and year, distinguished by ``is_final``, in one scan of the scores."""
    first_report_year = (
        f"year(received_at) + if(month(received_at) < {deadline_month}, 0, 1)"
    )
    latest_sql = "max(struct(tested_at, record_id, score, school_id))"
    scores = valid_scores(inputs.table("scores"))
    latest_attempts = scores.groupBy("student_id", "school_year").agg(
        expr(f"{latest_sql} AS final"),
        expr(
            f"{latest_sql} FILTER (WHERE {first_report_year} <= school_year) AS on_time"
        ),
        expr(
            f"{latest_sql} FILTER (WHERE {first_report_year} - 1 <= school_year) AS a_year_on"
        ),
    )
    student_window = "OVER (PARTITION BY student_id ORDER BY school_year)"
    is_consecutive_year = f"lag(school_year) {student_window} + 1 = school_year"
    return (
        inputs.by_student(latest_attempts)
        .selectExpr(
            "*",
            f"if({is_consecutive_year}, lag(final.score) {student_window}, NULL) AS final_prior",
            f"if({is_consecutive_year}, lag(a_year_on.score) {student_window}, NULL) AS on_time_prior",
        )
        .selectExpr(
            "student_id",
            "school_year",
            """stack(2, true, final, final_prior, false, on_time, on_time_prior)
                AS (is_final, sitting, prior_score)""",
        )
        .selectExpr("*", "sitting.school_id", "sitting.score - prior_score AS growth")
    )
