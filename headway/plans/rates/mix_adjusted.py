"""School results adjusted for student mix by indirect standardization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from headway.inputs import InputTables
from headway.operators.joins import null_safe_join, prepare_lookup_table
from headway.operators.rates import SCHOOL_YEAR, count_progress, sums
from headway.sources.scratch import materialize

_STRATUM_KEYS = ("school_year", "prior_band", "grade")


def mix_adjusted_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each school's observed and expected number of students meeting their target.

    A student's expected probability is the overall rate in their stratum (year, prior band, grade).
    """
    paired = InputTables(spark, input_dir).progress().filter("met IS NOT NULL")
    counts = materialize(
        count_progress(paired, [*_STRATUM_KEYS, "school_id"]).drop("n_current")
    )
    stratum_rates = counts.groupBy(*_STRATUM_KEYS).agg(
        expr("sum(n_met) / sum(n_paired) AS chance")
    )
    return (
        null_safe_join(counts, prepare_lookup_table(stratum_rates), _STRATUM_KEYS)
        .groupBy(*SCHOOL_YEAR)
        .agg(*sums("n_paired", "n_met"), expr("sum(n_paired * chance) AS expected_met"))
        .withColumn("success_ratio", try_divide("n_met", "expected_met"))
    )
