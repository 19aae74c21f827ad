"""Impact of retests on school progress rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.arithmetic import basis_points
from headway.inputs import InputTables
from headway.operators.bands import evaluate_progress
from headway.operators.rates import SCHOOL_YEAR, count_progress, with_rate
from headway.operators.scores import link_prior_scores, valid_scores


def retest_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each school's official rate with the rate based on its students' first attempts.

    The latest attempt is the official score, so a school could raise its rate by retesting students
    who missed their target. ``n_gained`` and ``n_lost`` count the outcomes changed by a retest.
    Both rates use the official prior scores.
    """
    inputs = InputTables(spark, input_dir)
    attempt_struct = "struct(tested_at, record_id, score, school_id)"
    yearly_scores = (
        valid_scores(inputs.table("scores"))
        .groupBy("student_id", "school_year")
        .agg(
            expr(f"min({attempt_struct}) AS first"),
            expr(f"max({attempt_struct}) AS latest"),
        )
        .select("student_id", "school_year", "first", "latest.*")
    )
    linked_scores = link_prior_scores(inputs.by_student(yearly_scores))
    paired = (
        evaluate_progress(inputs.with_student(linked_scores), inputs.bands())
        .filter("met IS NOT NULL")
        .withColumn(
            "met_at_first", expr("first.score - prior_score >= required_growth")
        )
    )
    counts = count_progress(
        paired,
        SCHOOL_YEAR,
        expr("count_if(first.record_id != record_id) AS n_retested"),
        expr("count_if(met AND NOT met_at_first) AS n_gained"),
        expr("count_if(met_at_first AND NOT met) AS n_lost"),
    )
    first_attempt_rate = basis_points("n_met - n_gained + n_lost", "n_paired")
    return with_rate(counts.drop("n_current")).withColumn(
        "first_sitting_bp", first_attempt_rate
    )
