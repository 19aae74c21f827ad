"""Logistic regression, trained with MLlib and scored with plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from headway.operators.least_squares import INTERCEPT
from headway.sources.scratch import materialize

# A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
_L2_PENALTY = 1e-4
# The intercept is infinite when all labels are the same, so it is clipped to this magnitude.
_MAX_LOG_ODDS = 30.0
# Rounding drops the last digits, which vary with the order in which partitions are summed.
_DIGITS = 7


def fit_logistic(
    df: DataFrame, label: str, terms: Mapping[str, str]
) -> dict[str, float]:
    """Fit the log-odds that ``label`` is true and return the coefficients.

    ``terms`` are named, non-null SQL expressions, and ``df`` must not be empty. Rows with equal
    terms are pre-aggregated into weights. For low-cardinality terms, the data is therefore read
    once, and the cost of the iterations is independent of its size.
    """
    term_exprs = (expr(f"double({term}) AS {name}") for name, term in terms.items())
    counts = df.groupBy(expr(f"double({label}) AS label"), *term_exprs).count()
    training = materialize(counts).withColumn(
        "features", array_to_vector(array(*terms))
    )
    model = LogisticRegression(regParam=_L2_PENALTY, weightCol="count").fit(training)
    coefficients = [
        np.clip(model.intercept, -_MAX_LOG_ODDS, _MAX_LOG_ODDS),
        *model.coefficients.toArray(),
    ]
    return dict(
        zip([INTERCEPT, *terms], np.round(coefficients, _DIGITS).tolist(), strict=True)
    )


def evaluate_predictions(df: DataFrame, probability: str, label: str) -> DataFrame:
    """Return one row of metrics comparing predicted probabilities with the non-null labels.

    For ROC AUC, probabilities are binned at a width of 0.0001 to avoid sorting all rows.
    """
    bins = (
        df.filter(f"{label} IS NOT NULL")
        .groupBy(expr(f"int({probability} * 10000) AS step"))
        .agg(
            expr(f"count_if({label}) AS n_true"),
            expr(f"count_if(NOT {label}) AS n_false"),
            expr(f"sum({probability}) AS expected"),
            expr(f"sum(pow({probability} - int({label}), 2)) AS squared_error"),
        )
    )
    concordant_pairs = """
        aggregate(
            sort_array(collect_list(struct(step, n_true, n_false))),
            struct(0D AS false_below, 0D AS n_pairs),
            (so_far, s) -> struct(
                so_far.false_below + s.n_false AS false_below,
                so_far.n_pairs + s.n_true * (so_far.false_below + s.n_false / 2) AS n_pairs
            )
        ).n_pairs"""
    n_outcomes = "sum(n_true + n_false)"
    return bins.selectExpr(
        f"coalesce({n_outcomes}, 0) AS n_outcomes",
        f"sum(expected) / {n_outcomes} AS mean_predicted",
        f"sum(n_true) / {n_outcomes} AS share_observed",
        f"sum(squared_error) / {n_outcomes} AS brier_score",
        f"try_divide({concordant_pairs}, double(sum(n_true)) * sum(n_false)) AS roc_area",
    )
