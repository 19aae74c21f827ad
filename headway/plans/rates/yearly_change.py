"""Decomposition of year-over-year changes in district progress rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_add

from headway.inputs import InputTables
from headway.operators.rates import SCHOOL_YEAR, count_progress, sums

_DISTRICT_YEAR_KEYS = ("school_year", "district_id")


def rate_change_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each district's year-over-year rate change into a mix effect and a rate effect.

    Target difficulty varies by band. ``mix_part`` is the change due to the distribution of students
    across prior bands, and ``results_part`` is the change due to within-band rates. They sum to
    ``rate - previous_rate`` (Kitagawa, 1955). A band with students in only one of the two years
    contributes only to the mix effect.
    """
    inputs = InputTables(spark, input_dir)
    paired = inputs.progress().filter("met IS NOT NULL")
    # A district has only one row per year and band here, so all steps below can share one shuffle.
    band_counts = (
        inputs.with_school(count_progress(paired, [*SCHOOL_YEAR, "prior_band"]))
        .groupBy(*_DISTRICT_YEAR_KEYS, "prior_band")
        .agg(*sums("n_paired", "n_met"))
        .repartition("district_id")
    )
    band_share = "n_paired / sum(n_paired) OVER (PARTITION BY school_year, district_id)"
    year_over_year = (
        band_counts.selectExpr(
            "*", f"struct({band_share} AS share, n_met / n_paired AS rate) AS band"
        )
        .withColumn("years_on", expr("explode(array(0, 1))"))
        .withColumn("school_year", try_add("school_year", "years_on"))
        .groupBy(*_DISTRICT_YEAR_KEYS, "prior_band")
        .agg(
            expr("first(band) FILTER (WHERE years_on = 0) AS new"),
            expr("first(band) FILTER (WHERE years_on = 1) AS old"),
        )
    )
    mean_rate = "coalesce((old.rate + new.rate) / 2, old.rate, new.rate)"
    mix_effect = f"(zeroifnull(new.share) - zeroifnull(old.share)) * {mean_rate}"
    rate_effect = "zeroifnull((new.rate - old.rate) * (old.share + new.share) / 2)"
    return (
        year_over_year.groupBy(*_DISTRICT_YEAR_KEYS)
        .agg(
            expr("sum(old.share * old.rate) AS previous_rate"),
            expr("sum(new.share * new.rate) AS rate"),
            expr(f"sum({mix_effect}) AS mix_part"),
            expr(f"sum({rate_effect}) AS results_part"),
        )
        .filter("previous_rate IS NOT NULL AND rate IS NOT NULL")
    )
