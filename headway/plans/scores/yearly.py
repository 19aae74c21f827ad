"""Official scores per student and school year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.scores import valid_scores


def yearly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the official score, its band and the best score for each student and year.

    The official score is the latest valid test attempt. ``n_valid`` counts the valid attempts.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    yearly_summary = (
        valid_scores(inputs.table("scores"))
        .select("student_id", "school_year", "record_id", "tested_at", "score")
        .distinct()
        .groupBy("student_id", "school_year")
        .agg(
            expr("max(struct(tested_at, record_id, score)) AS latest"),
            expr("count(*) AS n_valid"),
            expr("max(score) AS best_score"),
        )
    )
    return inputs.with_student(inputs.by_student(yearly_summary)).select(
        "student_id",
        "school_year",
        "latest.record_id",
        "latest.tested_at",
        "latest.score",
        bands.band_of("latest.score").alias("band"),
        "n_valid",
        "best_score",
    )
