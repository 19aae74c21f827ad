"""Test reliability and standard error of measurement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.scores import on_scale
from headway.rules import MIN_GROUP_SIZE, SKILLS


def score_reliability(
    spark: SparkSession, input_dir: str, *, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the internal consistency of the four skills by year, grade and test mode.

    Used to detect faulty test forms. ``alpha`` is Cronbach's alpha, or null if all scores are
    equal. ``standard_error`` is the standard error of measurement in points; growth of less than
    about twice this value may be due to chance.
    """
    skills = [f"skills.{skill}" for skill in SKILLS]
    k = len(SKILLS)
    total_variance = f"var_samp({' + '.join(skills)})"
    skill_variances = " + ".join(f"var_samp({skill})" for skill in skills)
    alpha = f"(1 - try_divide({skill_variances}, {total_variance})) * {k} / {k - 1}"
    return (
        InputTables(spark, input_dir)
        .yearly()
        .filter(" AND ".join(map(on_scale, skills)))
        .groupBy("school_year", "grade", "test_mode")
        .agg(
            expr("count(*) AS n_scores"),
            expr(f"sqrt({total_variance}) / {k} AS sd_score"),
            expr(f"{alpha} AS alpha"),
        )
        .filter(f"n_scores >= {min_group_size}")
        .withColumn("standard_error", expr("sd_score * sqrt(greatest(0, 1 - alpha))"))
    )
