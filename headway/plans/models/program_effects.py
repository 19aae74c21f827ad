"""Treatment effects of support programs on score growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from headway.inputs import InputTables
from headway.operators.programs import with_program
from headway.operators.propensity import with_propensity_scores
from headway.operators.strata import estimate_stratified_effects
from headway.plans.models.terms import (
    DEMOGRAPHIC_TERMS,
    GRADE_TERMS,
    build_binned_quadratic_terms,
)
from headway.sources.scratch import materialize

# Potential confounders of placement and growth, besides region. At most 5,600 distinct combinations.
_TERMS = {
    **build_binned_quadratic_terms("prior_score"),
    **GRADE_TERMS,
    **DEMOGRAPHIC_TERMS,
}


def program_effect_estimates(
    spark: SparkSession, input_dir: str, *, n_strata: int = 20
) -> DataFrame:
    """Estimate each program's effect on its students' yearly growth, relative to other programs.

    Propensity scores come from a logistic regression per program and region. Treated and control
    students are then compared within propensity strata. This adjusts for prior score, grade,
    income group, disability and region, but not for unobserved confounders. The confidence
    intervals treat a student's years as independent. Each score pair is assigned to the
    student's program as of the later test date.
    """
    inputs = InputTables(spark, input_dir)
    program_pairs = with_program(
        inputs.pairs(), inputs.table("program_changes"), "date(tested_at)"
    )
    growth_stats = materialize(
        inputs.with_school(program_pairs.filter("program_name IS NOT NULL"))
        .withColumn("terms", array(*map(expr, _TERMS.values())))
        .groupBy("program_name", "region_name", "terms")
        .agg(
            expr("count(*) AS n"),
            expr("double(sum(growth)) AS total"),
            expr("double(sum(growth * growth)) AS squares"),
        )
    )
    n_pairs, total_growth = growth_stats.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(total), 0)"
    ).first()
    control_mean = (
        f"try_divide({total_growth}D - n_treated * mean_outcome, {n_pairs} - n_treated)"
    )
    propensity_scores = with_propensity_scores(
        growth_stats, "program_name", "region_name"
    )
    return estimate_stratified_effects(
        propensity_scores, "program_name", n_strata
    ).selectExpr(
        "program_name",
        "n_treated AS n_pairs",
        "n_compared",
        "mean_outcome AS mean_growth",
        f"mean_outcome - {control_mean} AS raw_difference",
        "effect",
        "std_error",
        "effect_low",
        "effect_high",
    )
