"""School rates pooled over several years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.intervals import wilson_limits
from headway.inputs import InputTables
from headway.operators.rates import SCHOOL_YEAR, count_progress, with_rate


def pooled_progress_rates(
    spark: SparkSession, input_dir: str, *, years: int = 3, z: float = 1.96
) -> DataFrame:
    """Compute rolling multi-year rates with Wilson intervals, so small schools can be evaluated too."""
    paired = (
        InputTables(spark, input_dir)
        .progress()
        .filter("met IS NOT NULL AND school_id IS NOT NULL")
    )
    rolling_window = f"OVER (PARTITION BY school_id ORDER BY bigint(school_year) RANGE {years - 1} PRECEDING)"
    pooled_counts = count_progress(paired, SCHOOL_YEAR).select(
        *SCHOOL_YEAR,
        expr(f"count(*) {rolling_window} AS n_years"),
        expr(f"sum(n_paired) {rolling_window} AS n_paired"),
        expr(f"sum(n_met) {rolling_window} AS n_met"),
    )
    low, high = wilson_limits("n_met", "n_paired", z)
    return with_rate(pooled_counts).withColumns({"share_low": low, "share_high": high})
