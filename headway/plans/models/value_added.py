"""School value-added estimates, controlling for prior scores and student background."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from headway.inputs import InputTables
from headway.operators.least_squares import INTERCEPT, compute_cross_products_by
from headway.operators.rates import SCHOOL_YEAR
from headway.plans.models.terms import DEMOGRAPHIC_TERMS, PRIOR_SCORE_TERMS
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.small import create_small_df
from headway.storage.results import overwrite_table

_TERMS = {**PRIOR_SCORE_TERMS, "grade": "grade", **DEMOGRAPHIC_TERMS}


def school_value_added(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shrinkage: int = 10,
) -> DataFrame:
    """Estimate each school's value added from its students' actual minus predicted scores.

    One least-squares model is fitted per year and written to ``value_added_coefficients``. Each
    estimate is shrunk towards 0 as if the school had ``shrinkage`` more students with zero residual.
    """
    pairs = materialize(
        InputTables(spark, input_dir)
        .pairs()
        .filter("grade IS NOT NULL")
        .selectExpr(
            *SCHOOL_YEAR,
            "score",
            *(f"{term} AS {name}" for name, term in _TERMS.items()),
        )
    )
    coefficients = overwrite_table(
        _fit_yearly_models(pairs),
        f"{resolve_output_folder(spark, output_dir)}/value_added_coefficients",
    )
    # The model is linear, so a school's mean prediction equals the prediction at its feature means.
    school_means = pairs.groupBy(*SCHOOL_YEAR).agg(
        expr("count(*) AS n_pairs"),
        expr("double(sum(score)) / count(*) AS mean_score"),
        *(expr(f"avg({name}) AS mean_{name}") for name in _TERMS),
    )
    prediction_sql = " + ".join(
        [INTERCEPT, *(f"{name} * mean_{name}" for name in _TERMS)]
    )
    value_added_sql = (
        f"round((mean_score - mean_expected) * n_pairs / (n_pairs + {shrinkage}), 2)"
    )
    # Safe to broadcast: the number of years was checked when the cross products were collected.
    return (
        school_means.join(broadcast(coefficients), "school_year")
        .selectExpr(
            *SCHOOL_YEAR, "n_pairs", "mean_score", f"{prediction_sql} AS mean_expected"
        )
        .withColumn("value_added", expr(value_added_sql))
    )


def _fit_yearly_models(pairs: DataFrame) -> DataFrame:
    """Return one row of regression coefficients per year, in score points per feature unit."""
    terms = {**{name: name for name in _TERMS}, "hundredths": "100 * score"}
    rows = []
    for year, cross_products in compute_cross_products_by(
        pairs, terms, "school_year"
    ).items():
        fit = cross_products.fit("hundredths", list(_TERMS))
        rows.append((year, *(value / 100 for value in fit.coefficients.values())))
    coefficient_schema = ", ".join(f"{name} DOUBLE" for name in (INTERCEPT, *_TERMS))
    return create_small_df(
        pairs.sparkSession, rows, f"school_year INT, {coefficient_schema}"
    )
