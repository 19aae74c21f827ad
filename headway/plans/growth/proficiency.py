"""Student progress from baseline score to proficiency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, product

from headway.inputs import InputTables
from headway.rules import PROFICIENT_SCORE


def on_track_status(
    spark: SparkSession, input_dir: str, *, path_years: int = 5
) -> DataFrame:
    """Classify each yearly score against a linear trajectory from baseline to proficiency.

    Years without a score count towards ``path_years``. Once proficient, a student stays proficient.
    """
    history_window = (
        "OVER (PARTITION BY student_id ORDER BY school_year ROWS UNBOUNDED PRECEDING)"
    )
    status_sql = f"""CASE
        WHEN best_so_far >= {PROFICIENT_SCORE} THEN 'proficient'
        WHEN years_in = 0 THEN 'baseline'
        WHEN years_in >= {path_years} THEN 'overdue'
        WHEN (score - baseline_score) * {path_years}
            >= ({PROFICIENT_SCORE} - baseline_score) * years_in THEN 'on_track'
        ELSE 'behind'
    END"""
    return (
        InputTables(spark, input_dir)
        .yearly()
        .selectExpr(
            "student_id",
            "school_year",
            "score",
            f"first(score) {history_window} AS baseline_score",
            f"school_year - first(school_year) {history_window} AS years_in",
            f"max(score) {history_window} AS best_so_far",
        )
        .withColumn("status", expr(status_sql))
        .drop("best_so_far")
    )


def time_to_proficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cumulative share of students reaching proficiency over time, by starting band.

    Uses the Kaplan-Meier estimator. Students who never reach proficiency are right-censored at
    their last tested year.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    student_histories = (
        inputs.yearly()
        .groupBy("student_id")
        .agg(
            expr("min_by(score, school_year) AS first_score"),
            expr("min(school_year) AS first_year"),
            expr("max(school_year) AS last_year"),
            expr(
                f"min(if(score >= {PROFICIENT_SCORE}, school_year, NULL)) AS reached_in"
            ),
        )
        .filter(f"first_score < {PROFICIENT_SCORE}")
    )
    exit_counts = student_histories.groupBy(
        bands.band_of("first_score").alias("first_band"),
        expr("coalesce(reached_in, last_year) - first_year AS years_in"),
    ).agg(expr("count(*) AS n_exits"), expr("count(reached_in) AS n_reached"))
    band_window = Window.partitionBy("first_band").orderBy("years_in")
    at_risk_window = band_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return exit_counts.withColumn(
        "n_at_risk", F.sum("n_exits").over(at_risk_window)
    ).select(
        "first_band",
        "years_in",
        "n_at_risk",
        "n_reached",
        expr("n_exits - n_reached AS n_censored"),
        (1 - product(expr("1 - n_reached / n_at_risk")).over(band_window)).alias(
            "share_reached"
        ),
    )
