"""Propensity scores for any number of treatments, fitted on pre-aggregated cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

from headway.operators.joins import null_safe_join
from headway.operators.rates import sums
from headway.sources.scratch import materialize

# A cell's row count, sum of outcomes and sum of squared outcomes.
TOTALS = ("n", "total", "squares")

# A ridge penalty on the standardised slopes keeps them finite where a treatment is rare.
_L2_PENALTY = 1.0
_MAX_STEPS = 100


def with_propensity_scores(
    cells: DataFrame, treatment_col: str, block_col: str
) -> DataFrame:
    """Return each treatment's ``treated`` and control cells, with the propensity as ``chance``.

    ``cells`` has one row per treatment, block and array of ``terms``, with the ``TOTALS``. Each
    treatment gets a separate logistic model in each block where it occurs, and is compared only
    there. Treatments and blocks remain rows, so only ``terms`` needs to have low cardinality.
    """
    population = (
        cells.groupBy(block_col, "terms")
        .agg(*sums(*TOTALS))
        .groupBy(block_col)
        .agg(sort_array(collect_list(struct("terms", *TOTALS))).alias("everyone"))
    )
    treated = cells.groupBy(treatment_col, block_col).agg(
        sort_array(collect_list(struct("terms", "n"))).alias("own")
    )
    fitted = null_safe_join(treated, materialize(population), [block_col]).select(
        treatment_col,
        block_col,
        "everyone",
        _propensity_scores_column().alias("chances"),
    )
    population_totals = ", ".join(f"cell.{name} AS all_{name}" for name in TOTALS)
    zipped = f"zip_with(everyone, chances, (cell, chance) -> struct(cell.terms, chance, {population_totals}))"
    propensities = fitted.selectExpr(
        treatment_col, block_col, f"inline({zipped})"
    ).hint("merge")
    treated_totals = ", ".join(TOTALS)
    control_totals = ", ".join(
        f"all_{name} - coalesce({name}, 0) AS {name}" for name in TOTALS
    )
    arms = f"array(struct(true AS treated, {treated_totals}), struct(false AS treated, {control_totals}))"
    return (
        null_safe_join(propensities, cells, [treatment_col, block_col, "terms"], "left")
        .selectExpr(treatment_col, "chance", f"inline({arms})")
        .filter("n > 0")
    )


def _propensity_scores_column() -> Column:
    @arrow_udf("array<double>")
    def fit(population: pa.Array, treated: pa.Array) -> pa.Array:
        model_inputs = zip(population, treated, strict=True)
        propensities = [
            _fit_propensity_scores(*_unpack(all_cells), *_unpack(treated_cells))
            for all_cells, treated_cells in model_inputs
        ]
        return pa.array(propensities, pa.list_(pa.float64()))

    return fit("everyone", "own")


def _unpack(cells: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    terms, counts, *_ = cells.values.flatten()
    return terms.flatten().to_numpy().reshape(len(counts), -1), counts.to_numpy()


def _fit_propensity_scores(
    terms: np.ndarray,
    counts: np.ndarray,
    treated_terms: np.ndarray,
    treated_counts: np.ndarray,
) -> np.ndarray:
    """Fit by Newton's method, capping each step's log-odds change at 2 to limit overshoot."""
    mean = np.average(terms, axis=0, weights=counts)
    std = np.sqrt(np.average((terms - mean) ** 2, axis=0, weights=counts))
    std[std == 0] = 1

    def build_design_matrix(values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(values)), (values - mean) / std])

    features = build_design_matrix(terms)
    treated_sums = treated_counts @ build_design_matrix(treated_terms)
    penalty = np.diag([1e-6, *[_L2_PENALTY] * len(mean)])
    coefficients = np.zeros(len(penalty))
    for _ in range(_MAX_STEPS):
        propensities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (
            treated_sums - (counts * propensities) @ features - penalty @ coefficients
        )
        neg_hessian = (
            features.T * counts * propensities * (1 - propensities)
        ) @ features + penalty
        step = np.linalg.solve(neg_hessian, gradient)
        if (max_logit_change := np.abs(features @ step).max()) < 1e-9:
            break
        coefficients += step / max(max_logit_change / 2, 1)
    return propensities
