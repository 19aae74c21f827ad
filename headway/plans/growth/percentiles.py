"""Student growth percentiles relative to peers with similar prior scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from headway.inputs import InputTables
from headway.operators.histograms import histogram, median
from headway.operators.joins import null_safe_join, prepare_lookup_table
from headway.operators.rates import SCHOOL_YEAR
from headway.operators.scores import PRIOR_SCORE_BIN
from headway.sources.scratch import materialize

_PEER_GROUP_KEYS = ("school_year", "grade", "start")


def growth_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each student's growth percentile (1-99) within year, grade and prior score bin."""
    ranked = add_growth_percentiles(
        InputTables(spark, input_dir).pairs(), "student_id", "growth"
    )
    return ranked.select(
        "student_id", "school_year", "growth", "n_peers", "growth_percentile"
    )


def school_median_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median growth and median growth percentile per school and year."""
    ranked = add_growth_percentiles(InputTables(spark, input_dir).pairs(), "school_id")
    metrics = ranked.selectExpr(
        *SCHOOL_YEAR,
        "stack(2, true, hundredths, false, growth_percentile) AS (is_growth, value)",
    )
    return (
        histogram(metrics, [*SCHOOL_YEAR, "is_growth"], "value")
        .groupBy(*SCHOOL_YEAR, "is_growth", "n_total")
        .agg(median("value").alias("middle"))
        .groupBy(*SCHOOL_YEAR, col("n_total").alias("n_pairs"))
        .agg(
            expr("max(middle / 100) FILTER (WHERE is_growth) AS median_growth"),
            expr("max(middle) FILTER (WHERE NOT is_growth) AS median_percentile"),
        )
    )


def add_growth_percentiles(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Add ``n_peers`` and ``growth_percentile`` to each score pair, counting half of ties as lower.

    Each peer group reduces to at most 99 growth ranges, so the pairs can look up their percentile
    without a shuffle.
    """
    derived_exprs = (f"{PRIOR_SCORE_BIN} AS start", "int(100 * growth) AS hundredths")
    binned = materialize(
        pairs.selectExpr(*keep_cols, "school_year", "grade", *derived_exprs)
    )
    percentile_sql = (
        "int(least(99, greatest(1, 50 * (2 * n_up_to - n_equal) DIV n_total)))"
    )
    ranges = (
        histogram(binned, _PEER_GROUP_KEYS, "hundredths")
        .selectExpr("*", "n_total AS n_peers", f"{percentile_sql} AS growth_percentile")
        .groupBy(*_PEER_GROUP_KEYS, "n_peers", "growth_percentile")
        .agg(expr("min(hundredths) AS lowest"), expr("max(hundredths) AS highest"))
    )
    in_range = "hundredths BETWEEN lowest AND highest"
    return null_safe_join(
        binned, prepare_lookup_table(ranges), _PEER_GROUP_KEYS
    ).filter(in_range)
