"""Exclusion reasons for score records."""

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.scores import flag_exclusions


def score_exclusions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every score row with its exclusion reason; ``exclusion`` is null for valid rows."""
    inputs = InputTables(spark, input_dir)
    return flag_exclusions(inputs.table("scores"), inputs.table("students")).select(
        "record_id", "student_id", "school_year", "tested_at", "score", "exclusion"
    )
