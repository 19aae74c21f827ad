"""Growth in each of the four skills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.scores import on_scale
from headway.rules import SKILLS


def skill_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate gains by year, grade and skill to show which skill limits progress.

    ``n_slowest`` counts students whose lowest gain was in this skill, among those with all four.
    """
    pairs = InputTables(spark, input_dir).pairs(carry=["skills"])
    gains = pairs.selectExpr(
        "school_year", "grade", *(_skill_gain_sql(skill) for skill in SKILLS)
    )
    min_gain_sql = f"if({' + '.join(SKILLS)} IS NULL, NULL, least({', '.join(SKILLS)}))"
    return (
        gains.withColumn("lowest", expr(min_gain_sql))
        .unpivot(["school_year", "grade", "lowest"], list(SKILLS), "skill", "gain")
        .filter("gain IS NOT NULL")
        .groupBy("school_year", "grade", "skill")
        .agg(
            expr("count(*) AS n_gains"),
            expr("avg(gain) AS mean_gain"),
            expr("stddev_samp(gain) AS sd_gain"),
            expr("count_if(gain = lowest) AS n_slowest"),
        )
    )


def _skill_gain_sql(skill: str) -> str:
    current = f"skills.{skill}"
    prior = f"prior_skills.{skill}"
    return f"if({on_scale(current)} AND {on_scale(prior)}, {current} - {prior}, NULL) AS {skill}"
