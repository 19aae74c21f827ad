"""Score imputation for students who missed one section of the test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.operators.least_squares import (
    CrossProducts,
    compute_cross_products,
    linear_predictor_sql,
)
from headway.operators.scores import on_scale
from headway.rules import MIN_SCORE, SCORE_LIMIT, SKILLS
from headway.sources.tables import read_table

_TERMS = {skill: skill for skill in SKILLS}


def impute_missing_skills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute the skill score and overall score for records missing exactly one of the four skills.

    Each skill is regressed on the other three using all complete records. The estimates are null
    if the regression has no unique solution.
    """
    skill_scores = (
        read_table(spark, input_dir, "scores")
        .select("record_id", "skills.*")
        .filter(
            " AND ".join(f"({skill} IS NULL OR {on_scale(skill)})" for skill in SKILLS)
        )
    )
    n_missing = " + ".join(f"int({skill} IS NULL)" for skill in SKILLS)
    cross_products = compute_cross_products(
        skill_scores.filter(f"{n_missing} = 0").distinct(), _TERMS
    )
    name_cases = " ".join(f"WHEN {skill} IS NULL THEN '{skill}'" for skill in SKILLS)
    estimate_cases = " ".join(
        f"WHEN '{skill}' THEN {_impute_skill_sql(cross_products, skill)}"
        for skill in SKILLS
    )
    imputed_sum = " + ".join(f"coalesce({skill}, skill_estimate)" for skill in SKILLS)
    return (
        skill_scores.filter(f"{n_missing} = 1")
        .distinct()
        .withColumn("skill", expr(f"CASE {name_cases} END"))
        .withColumn("skill_estimate", expr(f"CASE skill {estimate_cases} END"))
        .withColumn("score_estimate", expr(f"({imputed_sum}) / {len(SKILLS)}"))
        .drop(*SKILLS)
    )


def _impute_skill_sql(cross_products: CrossProducts, skill: str) -> str:
    fit = cross_products.fit(skill, [other for other in SKILLS if other != skill])
    if not fit.unique:
        return "double(NULL)"
    prediction_sql = linear_predictor_sql(fit.coefficients, _TERMS)
    return f"least({SCORE_LIMIT - 1}, greatest({MIN_SCORE}, {prediction_sql}))"
