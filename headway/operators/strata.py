"""Estimate treatment effects by propensity score stratification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    try_divide,
    when,
    zeroifnull,
)

from headway.operators.rates import sums

# Binning the propensity scores bounds the size of the window that assigns strata.
_PROPENSITY_BINS = 2000
_Z_95 = 1.96

_MOMENTS = {
    "n": "n",
    "sum_x": "n * chance",
    "sum_y": "total",
    "sum_xx": "n * chance * chance",
    "sum_xy": "chance * total",
    "sum_yy": "squares",
}


def estimate_stratified_effects(
    cells: DataFrame, treatment_col: str, n_strata: int
) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT) for each treatment.

    ``cells`` is the output of ``with_propensity_scores``. Treated and control rows are compared
    in up to ``n_strata`` propensity score strata. A linear adjustment corrects for residual
    imbalance within each stratum, which would otherwise exceed the sampling error on large data.
    ``n_compared`` counts all treated rows, unless there are no controls. The confidence interval
    requires at least two treated and two control rows.
    """
    stratum_keys = (treatment_col, "stratum")
    stratum_stats = (
        _aggregate_moments_by_stratum(cells, treatment_col, n_strata)
        .selectExpr(
            *stratum_keys,
            "treated",
            """struct(
                n, sum_x / n AS mean_x, sum_y / n AS mean_y, sum_xx - sum_x * sum_x / n AS xx,
                sum_xy - sum_x * sum_y / n AS xy, greatest(0, sum_yy - sum_y * sum_y / n) AS yy
            ) AS side""",
        )
        .groupBy(*stratum_keys)
        .agg(
            expr("first(side) FILTER (WHERE treated) AS own"),
            expr("first(side) FILTER (WHERE NOT treated) AS others"),
        )
    )
    propensity_varies = "own.xx + others.xx > 1e-12 * (own.n + others.n)"
    slope = f"if({propensity_varies}, (own.xy + others.xy) / (own.xx + others.xx), 0)"
    adjusted_diff = (
        f"own.mean_y - others.mean_y - {slope} * (own.mean_x - others.mean_x)"
    )
    variance = " + ".join(
        f"try_divide({arm}.yy, {arm}.n - 1) / {arm}.n" for arm in ("own", "others")
    )
    effects = stratum_stats.groupBy(treatment_col).agg(
        expr("sum(own.n) AS n_treated"),
        expr("sum(if(others IS NULL, 0, own.n)) AS n_compared"),
        expr("sum(own.n * own.mean_y) / sum(own.n) AS mean_outcome"),
        expr(f"sum(own.n * ({adjusted_diff})) / sum(own.n) AS effect"),
        expr(f"sqrt(sum(pow(own.n, 2) * ({variance}))) / sum(own.n) AS std_error"),
    )
    return effects.selectExpr(
        "*",
        f"effect - {_Z_95} * std_error AS effect_low",
        f"effect + {_Z_95} * std_error AS effect_high",
    )


def _aggregate_moments_by_stratum(
    cells: DataFrame, treatment_col: str, n_strata: int
) -> DataFrame:
    """Sum the moments of the treated and control arms in each stratum.

    Strata get equal shares of the sum of ``chance * (1 - chance)``, so they are wider where one
    arm is rare and are likely to contain both. A stratum with fewer than two rows in either arm is
    merged into the nearest stratum below it that has enough rows or, failing that, above it.
    """
    overlap = expr("sum(sum_x - sum_xx)")
    all_bins = Window.partitionBy(treatment_col)
    preceding_bins = all_bins.orderBy("step").rangeBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_share = try_divide(overlap.over(preceding_bins), overlap.over(all_bins))
    has_enough_rows = expr(
        f"sum(int(n >= 2)) OVER (PARTITION BY {treatment_col}, stratum) = 2"
    )
    valid_stratum = when(col("is_full"), col("stratum"))
    nearest_valid_stratum = coalesce(
        F.max(valid_stratum).over(all_bins.orderBy("stratum")),
        F.min(valid_stratum).over(all_bins),
    )
    return (
        cells.groupBy(
            treatment_col, "treated", expr(f"int(chance * {_PROPENSITY_BINS}) AS step")
        )
        .agg(*(expr(f"sum({term}) AS {name}") for name, term in _MOMENTS.items()))
        .withColumn("stratum", floor(n_strata * zeroifnull(cumulative_share)))
        .groupBy(treatment_col, "stratum", "treated")
        .agg(*sums(*_MOMENTS))
        .withColumn("is_full", has_enough_rows)
        .withColumn("stratum", nearest_valid_stratum)
        .groupBy(treatment_col, "stratum", "treated")
        .agg(*sums(*_MOMENTS))
    )
