"""Gaps in progress between home-language groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from headway.functions.arithmetic import basis_points
from headway.functions.text import clean_text
from headway.inputs import InputTables
from headway.operators.joins import null_safe_join
from headway.operators.rates import SCHOOL_YEAR, count_progress, sums
from headway.rules import MIN_GROUP_SIZE
from headway.sources.scratch import materialize

_DISTRICT_YEAR_KEYS = ("school_year", "district_id")


def language_group_gaps(
    spark: SparkSession, input_dir: str, *, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the rate gap between each home-language group and the rest of its district.

    A row is masked if either group has fewer than ``min_group_size`` paired scores.
    """
    inputs = InputTables(spark, input_dir)
    paired = inputs.progress().filter("met IS NOT NULL")
    group_counts = materialize(
        inputs.with_school(count_progress(paired, [*SCHOOL_YEAR, "home_language"]))
        .withColumn("home_language", clean_text("home_language"))
        .groupBy(*_DISTRICT_YEAR_KEYS, "home_language")
        .agg(*sums("n_paired", "n_met"))
    )
    district_totals = group_counts.groupBy(*_DISTRICT_YEAR_KEYS).agg(
        expr("sum(n_paired) AS all_paired"), expr("sum(n_met) AS all_met")
    )
    meets_min_size = expr(f"least(n_paired, all_paired - n_paired) >= {min_group_size}")
    group_rate = when(meets_min_size, basis_points("n_met", "n_paired"))
    comparison_rate = when(
        meets_min_size, basis_points("all_met - n_met", "all_paired - n_paired")
    )
    return null_safe_join(group_counts, district_totals, _DISTRICT_YEAR_KEYS).select(
        *_DISTRICT_YEAR_KEYS,
        "home_language",
        group_rate.alias("rate_bp"),
        comparison_rate.alias("others_bp"),
        (group_rate - comparison_rate).alias("gap_bp"),
        (~meets_min_size).alias("masked"),
    )
