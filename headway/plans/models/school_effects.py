"""School effects on score growth, controlling for student effects."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, expr

from headway.inputs import InputTables
from headway.operators.effects import fit_school_effects
from headway.operators.scores import PRIOR_SCORE_BIN
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.small import create_small_df
from headway.storage.results import overwrite_table

log = logging.getLogger(__name__)


def school_effects_net_of_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    student_penalty: float = 5,
    school_penalty: float = 10,
    tolerance: float = 1e-8,
    max_sweeps: int = 200,
) -> DataFrame:
    """Estimate each school's expected growth for average students, pooling all years.

    Growth is centered on the mean of its prior-score bin, and the residual is decomposed into
    student and school effects. Whether the effects converged to within ``tolerance`` points is
    logged and written to ``effects_convergence``.
    """
    pairs = materialize(
        InputTables(spark, input_dir)
        .pairs()
        .filter("school_id IS NOT NULL")
        .selectExpr(
            "student_id",
            "school_id",
            f"{PRIOR_SCORE_BIN} AS start",
            "double(growth) AS growth",
        )
    )
    # Safe to broadcast: the test scale has only 20 prior-score bins.
    bin_means = broadcast(pairs.groupBy("start").agg(expr("avg(growth) AS usual")))
    residuals = pairs.join(bin_means, "start").withColumn(
        "excess", expr("growth - usual")
    )
    fit = fit_school_effects(
        residuals, student_penalty, school_penalty, tolerance, max_sweeps
    )

    status = (fit.converged, fit.sweeps, fit.error_bound)
    level = logging.INFO if fit.converged else logging.WARNING
    log.log(
        level,
        "school effects converged: %s, after %d sweeps, error at most %g",
        *status,
    )
    overwrite_table(
        create_small_df(
            spark, [status], "converged BOOLEAN, sweeps INT, error_bound DOUBLE"
        ),
        f"{resolve_output_folder(spark, output_dir)}/effects_convergence",
    )
    mean_growth = pairs.select(avg("growth")).scalar()
    return (
        pairs.groupBy("school_id")
        .agg(expr("count(*) AS n_pairs"))
        .join(fit.effects, "school_id")
        .select(
            "school_id",
            "n_pairs",
            (mean_growth + col("effect")).alias("adjusted_growth"),
        )
    )
