"""The schools with the lowest progress rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.histograms import histogram
from headway.operators.joins import prepare_lookup_table
from headway.operators.rates import SCHOOL_YEAR, count_progress, with_rate
from headway.rules import MIN_GROUP_SIZE
from headway.sources.scratch import materialize


def lowest_progress_schools(
    spark: SparkSession,
    input_dir: str,
    *,
    percent: int = 5,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Flag each year's lowest-rate schools for support and count their consecutive years flagged.

    All schools tied at the cutoff are included.
    """
    progress = InputTables(spark, input_dir).progress().filter("school_id IS NOT NULL")
    counts = count_progress(progress, SCHOOL_YEAR).filter(
        f"n_paired >= {max(1, min_group_size)}"
    )
    school_rates = materialize(with_rate(counts))
    lowest_rates = (
        histogram(school_rates, ["school_year"], "rate_bp")
        .selectExpr("*", "n_total AS n_rated", "1 + n_up_to - n_equal AS low_rank")
        .filter(f"100 * (low_rank - 1) < {percent} * n_rated")
    )
    # Gaps and islands: year minus row number is constant within a streak of consecutive years.
    streak_id = "bigint(school_year) - row_number() OVER (PARTITION BY school_id ORDER BY school_year)"
    streak_length = (
        "row_number() OVER (PARTITION BY school_id, run ORDER BY school_year)"
    )
    return (
        school_rates.join(
            prepare_lookup_table(lowest_rates), ["school_year", "rate_bp"]
        )
        .withColumn("run", expr(streak_id))
        .selectExpr(
            *SCHOOL_YEAR,
            "n_paired",
            "rate_bp",
            "n_rated",
            "low_rank",
            f"bigint({streak_length}) AS years_running",
        )
    )
