"""Approximate distinct counts of tested students per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, hll_sketch_agg, hll_union_agg

from headway.inputs import InputTables
from headway.operators.rates import SCHOOL_YEAR
from headway.sources.scratch import resolve_output_folder
from headway.storage.results import overwrite_table

# A HyperLogLog sketch with 2**13 registers uses at most 8 KB and has about 1.2% relative error.
_REGISTER_BITS = 13


def approx_students_tested(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct students each district tested in every range of years.

    One sketch per district and year is written to ``student_sketches``, and the range estimates
    are computed from those sketches alone.
    """
    inputs = InputTables(spark, input_dir)
    school_sketches = (
        inputs.table("scores")
        .filter("student_id IS NOT NULL AND school_year IS NOT NULL")
        .groupBy(*SCHOOL_YEAR)
        .agg(hll_sketch_agg("student_id", _REGISTER_BITS).alias("sketch"))
    )
    sketches = (
        inputs.with_school(school_sketches)
        .groupBy("district_id", "school_year")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return estimate_distinct_by_year_range(
        overwrite_table(
            sketches, f"{resolve_output_folder(spark, output_dir)}/student_sketches"
        )
    )


def estimate_distinct_by_year_range(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by merging each district's sketches from every start year onwards."""
    start_years_sql = (
        "collect_list(school_year) OVER (PARTITION BY district_id ORDER BY school_year)"
    )
    union_sql = "hll_union_agg(sketch) OVER (PARTITION BY district_id, from_year ORDER BY school_year)"
    return (
        sketches.withColumn("years_so_far", expr(start_years_sql))
        .withColumn("from_year", explode("years_so_far"))
        .selectExpr(
            "district_id",
            "from_year",
            "school_year AS to_year",
            f"hll_sketch_estimate({union_sql}) AS students_estimate",
        )
    )
