"""Progress rates attributed to the school each student attended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.joins import find_hot_keys, salted_join
from headway.operators.ranking import first_row_per_group
from headway.operators.rates import SCHOOL_YEAR, count_progress, with_rate
from headway.operators.spells import merge_spells


def progress_by_attended_school(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each paired score to the school the student attended longest between the tests.

    Ties are broken by the lowest school id. Students with no enrollment between the tests get a
    null school. ``n_tested_elsewhere`` counts scores whose attributed and testing schools differ.
    """
    inputs = InputTables(spark, input_dir)
    paired = (
        inputs.progress(carry=["tested_at"])
        .filter("met IS NOT NULL")
        .selectExpr(
            "student_id",
            "school_year",
            "met",
            "school_id AS testing_school",
            "date(prior_tested_at) AS first_day",
            "date_sub(date(tested_at), 1) AS last_day",
        )
    )
    enrollments = inputs.table("enrollments")
    enrollment_intervals = merge_spells(enrollments)
    hot_keys = find_hot_keys(enrollments, "student_id")
    # least and greatest ignore nulls, so an open-ended enrollment extends through last_day.
    overlap_days = (
        "datediff(least(end_date, last_day), greatest(start_date, first_day)) + 1"
    )
    days_by_school = (
        salted_join(
            enrollment_intervals,
            paired,
            "student_id",
            hot_keys,
            spread_by="school_id",
            how="right",
        )
        .withColumn(
            "n_days", expr(f"if(school_id IS NULL, 0, greatest(0, {overlap_days}))")
        )
        .withColumn("school_id", expr("if(n_days > 0, school_id, NULL)"))
        .groupBy("student_id", *SCHOOL_YEAR, "testing_school", "met")
        .agg(expr("sum(n_days) AS n_days"))
    )
    attributed = first_row_per_group(
        days_by_school, ["student_id", "school_year"], "n_days DESC, school_id"
    )
    n_tested_elsewhere = expr(
        "count_if(school_id IS DISTINCT FROM testing_school) AS n_tested_elsewhere"
    )
    return with_rate(
        count_progress(attributed, SCHOOL_YEAR, n_tested_elsewhere).drop("n_current")
    )
