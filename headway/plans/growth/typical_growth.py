"""Growth quantiles and confidence intervals for median growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, map_from_arrays, percentile_approx

from headway.functions.intervals import bootstrap_median_rank
from headway.inputs import InputTables
from headway.operators.histograms import histogram, lower_median, value_at_rank
from headway.rules import MIN_GROUP_SIZE

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def approx_growth_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 40, 50, 60, 75, 90),
) -> DataFrame:
    """Compute approximate growth quantiles by prior band and grade to inform target setting.

    Each task builds a small quantile sketch of its rows, and only the sketches are shuffled.
    """
    probabilities = [percent / 100 for percent in percents]
    return (
        InputTables(spark, input_dir)
        .progress()
        .filter("growth IS NOT NULL")
        .groupBy("prior_band", "grade")
        .agg(
            expr("count(*) AS n_pairs"),
            percentile_approx("growth", probabilities, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumn("by_percent", map_from_arrays(lit(list(percents)), "estimates"))
        .selectExpr("*", "explode(by_percent) AS (pct, growth_estimate)")
        .select("prior_band", "grade", "pct", "n_pairs", "growth_estimate")
    )


def median_growth_intervals(
    spark: SparkSession,
    input_dir: str,
    *,
    confidence: float = 0.95,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute each district's median growth with a bootstrap interval to show sampling error.

    The bootstrap distribution of a median has a closed form, so the bounds equal those from
    infinitely many resamples. No resampling or seed is needed, and the result is deterministic.
    """
    inputs = InputTables(spark, input_dir)
    group_keys = ("school_year", "district_id")
    tail_prob = (1 - confidence) / 2
    low_rank, high_rank = (
        bootstrap_median_rank("n_total", p) for p in (tail_prob, 1 - tail_prob)
    )
    return (
        histogram(inputs.with_school(inputs.pairs()), group_keys, "growth")
        .filter(f"n_total >= {min_group_size}")
        .groupBy(*group_keys)
        .agg(
            F.max("n_total").alias("n_pairs"),
            lower_median("growth").alias("median_growth"),
            value_at_rank("growth", low_rank).cast("double").alias("growth_low"),
            value_at_rank("growth", high_rank).cast("double").alias("growth_high"),
        )
    )
