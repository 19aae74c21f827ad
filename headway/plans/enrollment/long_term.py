"""Report on long-term learners in language support."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.arithmetic import basis_points
from headway.inputs import InputTables
from headway.operators.rates import SCHOOL_YEAR, sums
from headway.operators.spells import school_year_sql, filter_valid_enrollments
from headway.rules import PROFICIENT_SCORE

_COUNT_COLUMNS = ("n_tested", "n_no_entry", "n_long_term", "n_stalled")


def long_term_learners(
    spark: SparkSession, input_dir: str, *, after_years: int = 5
) -> DataFrame:
    """Count each district's students who are still not proficient years after entering support.

    Years are counted from the first enrollment, as enrollment history predates the score data.
    ``n_stalled`` counts the long-term learners whose score did not improve on the prior year.
    Students with no enrollment by that year count in ``n_no_entry`` and are excluded from the rate.
    """
    inputs = InputTables(spark, input_dir)
    entry_years = (
        filter_valid_enrollments(inputs.table("enrollments"))
        .groupBy("student_id")
        .agg(expr(f"bigint({school_year_sql('min(start_date)')}) AS entry_year"))
    )
    running_max = "max(score) OVER (PARTITION BY student_id ORDER BY school_year)"
    is_long_term = f"school_year - entry_year >= {after_years} AND {running_max} < {PROFICIENT_SCORE}"
    school_counts = (
        inputs.linked()
        .join(entry_years, "student_id", "left")
        .withColumn("long_term", expr(is_long_term))
        .groupBy(*SCHOOL_YEAR)
        .agg(
            expr("count(*) AS n_tested"),
            expr(
                "count_if(entry_year IS NULL OR entry_year > school_year) AS n_no_entry"
            ),
            expr("count_if(long_term) AS n_long_term"),
            expr("count_if(long_term AND growth <= 0) AS n_stalled"),
        )
    )
    return (
        inputs.with_school(school_counts)
        .groupBy("school_year", "district_id")
        .agg(*sums(*_COUNT_COLUMNS))
        .withColumn(
            "long_term_bp", basis_points("n_long_term", "n_tested - n_no_entry")
        )
    )
