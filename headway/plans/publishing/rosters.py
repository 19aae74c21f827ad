"""Rosters of tested students, exported for districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.sources.scratch import resolve_output_folder
from headway.storage.releases import publish


def export_student_rosters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export rosters of tested students to CSV and return the rows read back from the files.

    The files are published as ``rosters``, partitioned by year, and replace the previous export.
    Names from the student register round-trip unchanged.
    """
    inputs = InputTables(spark, input_dir)
    rosters = inputs.with_school(inputs.yearly()).select(
        "student_id",
        "school_year",
        "tested_at",
        "score",
        "district_id",
        "school_name",
        "family_name",
        "given_name",
        "home_language",
    )
    return publish(
        rosters,
        f"{resolve_output_folder(spark, output_dir)}/rosters",
        "school_year",
        "csv",
    )
