"""Continuous enrollment spells and enrollment conflicts between schools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, least, lit

from headway.operators.spells import merge_spells, find_overlapping_spells
from headway.rules import END_OF_LAST_YEAR
from headway.sources.tables import read_table


def enrollment_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge adjacent and overlapping enrollments into continuous spells per student and school."""
    return merge_spells(read_table(spark, input_dir, "enrollments"))


def enrollment_conflicts(
    spark: SparkSession, input_dir: str, *, as_of: date = END_OF_LAST_YEAR
) -> DataFrame:
    """Find students enrolled at two schools on the same days, up to and including ``as_of``."""
    enrollments = read_table(spark, input_dir, "enrollments")
    clipped_enrollments = enrollments.withColumn(
        "end_date", least("end_date", lit(as_of))
    )
    return (
        find_overlapping_spells(merge_spells(clipped_enrollments))
        .groupBy("student_id", "school_a", "school_b")
        .agg(
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
            expr("sum(datediff(last_day, first_day) + 1) AS n_days"),
        )
    )
