"""Ordinary least squares on integers, from cross products that Spark aggregates in one pass.

The sums are exact, and so is the small system solved from them. A fit therefore does not depend
on how the rows are partitioned, and collinearity is detected without a tolerance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headway.sources.small import collect_bounded

INTERCEPT = "constant"

_MAX_MODELS = 10_000
_LOW_BITS = 31


@dataclass(frozen=True)
class LinearFit:
    """Coefficients for ``INTERCEPT`` and each feature; 0 for a linearly dependent feature."""

    coefficients: dict[str, float]
    unique: bool


@dataclass(frozen=True)
class CrossProducts:
    """The product of each pair of terms, summed over all rows."""

    sums: dict[frozenset[str], int]

    def fit(self, target: str, features: Sequence[str]) -> LinearFit:
        """Solve the normal equations by Gauss-Jordan elimination."""
        names = [INTERCEPT, *features]
        system = np.array(
            [
                [Fraction(self.sums[frozenset((a, b))]) for b in (*names, target)]
                for a in names
            ]
        )
        for i in range(len(names)):
            # In a matrix of cross products, a zero on the diagonal means a whole row of zeros.
            if pivot := system[i, i]:
                pivot_row = system[i] / pivot
                system -= np.outer(system[:, i], pivot_row)
                system[i] = pivot_row
        coefficients = dict(zip(names, map(float, system[:, -1]), strict=True))
        return LinearFit(coefficients, unique=all(system.diagonal()))


def compute_cross_products(df: DataFrame, terms: Mapping[str, str]) -> CrossProducts:
    """Compute cross products of ``terms``: named SQL expressions for integers below 3 billion."""
    zero_products = CrossProducts({frozenset(pair): 0 for pair in _term_pairs(terms)})
    return compute_cross_products_by(df, terms, "true").get(True, zero_products)


def compute_cross_products_by(
    df: DataFrame, terms: Mapping[str, str], group_sql: str
) -> dict[object, CrossProducts]:
    """Compute cross products of ``terms`` for each value of the expression ``group_sql``.

    The totals overflow 64 bits, but summing wide decimals row by row is slow. So each task sums
    the high and low bits of a product separately, and only those partial sums become decimals.
    """
    pairs = _term_pairs(terms)
    partial_aggs, final_aggs = [], []
    for i, (a, b) in enumerate(pairs):
        high, low = f"high_{i}", f"low_{i}"
        partial_aggs.append(expr(f"sum(shiftright({a} * {b}, {_LOW_BITS})) AS {high}"))
        partial_aggs.append(expr(f"sum(({a} * {b}) & {2**_LOW_BITS - 1}) AS {low}"))
        final_aggs.append(
            expr(f"sum(CAST({high} AS DECIMAL(20,0)) * {2**_LOW_BITS} + {low})")
        )
    term_exprs = (
        f"bigint({term}) AS {name}" for name, term in {INTERCEPT: "1", **terms}.items()
    )
    totals = (
        df.selectExpr(
            f"{group_sql} AS model", "spark_partition_id() AS task", *term_exprs
        )
        .groupBy("model", "task")
        .agg(*partial_aggs)
        .groupBy("model")
        .agg(*final_aggs)
    )
    return {
        model: CrossProducts(
            dict(zip(map(frozenset, pairs), map(int, sums), strict=True))
        )
        for model, *sums in collect_bounded(
            totals, _MAX_MODELS, f"values of {group_sql}"
        )
    }


def linear_predictor_sql(
    coefficients: Mapping[str, float], terms: Mapping[str, str]
) -> str:
    """Build the SQL for a linear model's prediction."""
    all_terms = {INTERCEPT: "1", **terms}
    return " + ".join(
        f"{coefficients[name]!r}D * ({all_terms[name]})"
        for name in sorted(coefficients)
    )


def _term_pairs(terms: Mapping[str, str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement([INTERCEPT, *terms], 2))
