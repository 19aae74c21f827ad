"""Outlier detection for school mean growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.arithmetic import mean_to_hundredths
from headway.inputs import InputTables
from headway.operators.histograms import histogram, median
from headway.operators.joins import prepare_lookup_table
from headway.operators.rates import SCHOOL_YEAR
from headway.rules import MIN_GROUP_SIZE
from headway.sources.scratch import materialize


def unusual_school_gains(
    spark: SparkSession,
    input_dir: str,
    *,
    max_deviations: float = 5,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Flag schools whose mean growth is implausibly high or low, for review before publishing.

    The threshold is a multiple of the median absolute deviation (MAD) across that year's schools,
    which is robust to outliers.
    """
    schools = materialize(
        InputTables(spark, input_dir)
        .pairs()
        .filter("school_id IS NOT NULL")
        .groupBy(*SCHOOL_YEAR)
        .agg(
            expr("count(*) AS n_pairs"),
            mean_to_hundredths("sum(growth)", "count(*)").alias("mean_growth"),
        )
        .filter(f"n_pairs >= {min_group_size}")
    )
    deviations = _with_year_median(schools, "mean_growth", "year_median").withColumn(
        "deviation", expr("abs(mean_growth - year_median)")
    )
    direction_sql = "if(mean_growth > year_median, 'high', 'low')"
    return _with_year_median(deviations, "deviation", "year_mad").selectExpr(
        *schools.columns,
        "double(year_median) AS year_median",
        "double(year_mad) AS year_mad",
        f"if(deviation > {max_deviations} * year_mad, {direction_sql}, NULL) AS flag",
    )


def _with_year_median(schools: DataFrame, value_col: str, output_col: str) -> DataFrame:
    counts = histogram(schools, ["school_year"], value_col)
    medians = counts.groupBy("school_year").agg(median(value_col).alias(output_col))
    return schools.join(prepare_lookup_table(medians), "school_year")
