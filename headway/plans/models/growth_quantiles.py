"""Predict growth quartiles as per-student targets for low, typical and high growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from headway.inputs import InputTables
from headway.operators.histograms import histogram, value_at_rank
from headway.operators.least_squares import (
    INTERCEPT,
    compute_cross_products,
    linear_predictor_sql,
)
from headway.operators.scores import PRIOR_SCORE_BIN
from headway.plans.models.terms import GRADE_TERMS, PRIOR_SCORE_TERMS
from headway.rules import LAST_REPORTED_YEAR, MIN_SCORE, SCORE_LIMIT, START_BUCKET_WIDTH
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.small import collect_bounded, create_small_df
from headway.storage.results import overwrite_table

_TREND_TERMS = {**PRIOR_SCORE_TERMS, **GRADE_TERMS}
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_START_BUCKETS = [
    score // START_BUCKET_WIDTH
    for score in range(MIN_SCORE, SCORE_LIMIT, START_BUCKET_WIDTH)
]
# Shrinkage weight: the pooled quartiles count as this many pairs in each prior score bin.
_POOLED_WEIGHT = 100


def growth_quantile_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = LAST_REPORTED_YEAR,
) -> DataFrame:
    """Fit growth quartiles on earlier years and predict them for each score pair in ``year``.

    The model is written to ``growth_model``, and predictions use the stored copy.
    """
    columns = ("student_id", "prior_score", "growth")
    pairs = materialize(
        InputTables(spark, input_dir).pairs().select(*columns, "school_year", "grade")
    )
    fitted = fit_quartile_model(pairs.filter(f"school_year < {year}"))
    model = overwrite_table(
        fitted, f"{resolve_output_folder(spark, output_dir)}/growth_model"
    )
    predictions = predict_quartiles(pairs.filter(f"school_year = {year}"), model)
    return predictions.select(*columns, *_QUARTILES)


def fit_quartile_model(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares growth trend on prior score and grade, plus its residual quartiles.

    The model has one row per prior score bin, with the trend coefficients and that bin's quartiles.
    Bins with fewer pairs are shrunk more towards the pooled quartiles. The result is empty if
    there is no training data.
    """
    cross_products = compute_cross_products(
        pairs, {**_TREND_TERMS, "hundredths": "100 * growth"}
    )
    fit = cross_products.fit("hundredths", list(_TREND_TERMS))
    coefficients = {name: value / 100 for name, value in fit.coefficients.items()}
    quartiles = _compute_residual_quartiles(
        pairs, linear_predictor_sql(coefficients, _TREND_TERMS)
    )
    rows = [
        (b, *coefficients.values(), *quartiles.get(b, quartiles[None]))
        for b in _START_BUCKETS
        if quartiles
    ]
    columns_ddl = ", ".join(f"{name} DOUBLE" for name in (*coefficients, *_QUARTILES))
    return create_small_df(pairs.sparkSession, rows, f"start BIGINT, {columns_ddl}")


def predict_quartiles(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``q25``, ``q50`` and ``q75``. The model has one row per score bin, so it is broadcast."""
    trend_sql = " + ".join(
        [INTERCEPT, *(f"{name} * ({term})" for name, term in _TREND_TERMS.items())]
    )
    with_model = pairs.join(
        broadcast(model), expr(f"start = {PRIOR_SCORE_BIN}"), "left"
    )
    return with_model.selectExpr(
        *pairs.columns, *(f"{trend_sql} + {q} AS {q}" for q in _QUARTILES)
    )


def _compute_residual_quartiles(
    pairs: DataFrame, trend_sql: str
) -> dict[int | None, list[float]]:
    """Return residual quartiles by prior score bin, shrunk towards the pooled quartiles.

    Residuals are rounded to one decimal place. The ``None`` key holds the pooled quartiles.
    """
    residuals = pairs.selectExpr(
        f"explode(array({PRIOR_SCORE_BIN}, NULL)) AS start",
        f"rint(10 * (growth - ({trend_sql}))) / 10 AS residual",
    )
    agg_exprs = (
        value_at_rank("residual", col("n_total") * p) for p in _QUARTILES.values()
    )
    quartiles = (
        histogram(residuals, ["start"], "residual")
        .groupBy("start", "n_total")
        .agg(*agg_exprs)
    )
    rows = collect_bounded(quartiles, len(_START_BUCKETS) + 1, "starts")
    pooled = next((values for score_bin, _, *values in rows if score_bin is None), [])
    return {
        score_bin: [
            (n_pairs * bin_value + _POOLED_WEIGHT * pooled_value)
            / (n_pairs + _POOLED_WEIGHT)
            for bin_value, pooled_value in zip(values, pooled, strict=True)
        ]
        for score_bin, n_pairs, *values in rows
    }
