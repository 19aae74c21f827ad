"""Early-warning model for students at risk of missing next year's growth target."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headway.inputs import InputTables
from headway.operators.bands import Bands, evaluate_progress
from headway.operators.least_squares import INTERCEPT, linear_predictor_sql
from headway.operators.logistic import fit_logistic, evaluate_predictions
from headway.plans.models.coefficients import load_coefficients, store_coefficients
from headway.plans.models.terms import (
    DEMOGRAPHIC_TERMS,
    GRADE_TERMS,
    build_binned_quadratic_terms,
)
from headway.rules import LAST_REPORTED_YEAR
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.results import overwrite_table

log = logging.getLogger(__name__)

# Features available at the time the target is set.
_TERMS = {
    **build_binned_quadratic_terms("score"),
    "required_growth": "double(required_growth)",
    "last_surplus_in_tens": "coalesce(rint(double(last_surplus) / 10), 0)",
    "no_last_target": "int(last_surplus IS NULL)",
    "on_paper": "int(test_mode <=> 'paper')",
    **GRADE_TERMS,
    **DEMOGRAPHIC_TERMS,
}


def missed_target_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = LAST_REPORTED_YEAR,
) -> DataFrame:
    """Predict each student's probability of missing their target in ``year``.

    Predictions use only data from earlier years. The logistic model is written to ``risk_model``
    and its evaluation metrics on known outcomes to ``risk_model_quality``. If there is no
    training data, every risk is 0.5.
    """
    inputs = InputTables(spark, input_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    targets = materialize(_build_targets_and_outcomes(inputs.linked(), inputs.bands()))

    training = targets.filter(f"school_year < {year - 1} AND missed IS NOT NULL")
    coefficients = (
        {INTERCEPT: 0.0}
        if training.isEmpty()
        else fit_logistic(training, "missed", _TERMS)
    )
    store_coefficients(spark, f"{output_dir}/risk_model", coefficients)

    log_odds = linear_predictor_sql(
        load_coefficients(spark, f"{output_dir}/risk_model"), _TERMS
    )
    predictions = targets.filter(f"school_year = {year - 1}").selectExpr(
        "student_id",
        "score",
        "required_growth",
        f"1 / (1 + exp(-({log_odds}))) AS risk",
        "missed",
    )
    metrics = overwrite_table(
        evaluate_predictions(predictions, "risk", "missed"),
        f"{output_dir}/risk_model_quality",
    )
    log.info("quality of the risks for %d: %s", year, metrics.first().asDict())
    return predictions


def _build_targets_and_outcomes(linked_scores: DataFrame, bands: Bands) -> DataFrame:
    """Return each yearly score that falls in a band, with its next target and ``missed`` label."""
    # The next row's outcome is null unless it is for the following year, with this score as its prior.
    missed_sql = "NOT lead(met) OVER (PARTITION BY student_id ORDER BY school_year)"
    return (
        evaluate_progress(linked_scores, bands)
        .selectExpr(
            "student_id",
            "school_year",
            "score",
            "grade",
            "test_mode",
            "income_group",
            "disability",
            "growth - required_growth AS last_surplus",
            f"{missed_sql} AS missed",
        )
        .withColumn("required_growth", bands.required_growth("score"))
        .filter(col("required_growth").isNotNull())
    )
