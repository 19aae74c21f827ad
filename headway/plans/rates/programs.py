"""Progress rates by support program."""

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.programs import with_program
from headway.operators.rates import count_progress, with_rate


def progress_by_program(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute progress rates by each student's support program as of the test date."""
    inputs = InputTables(spark, input_dir)
    progress = with_program(
        inputs.progress(), inputs.table("program_changes"), "date(tested_at)"
    )
    return with_rate(count_progress(progress, ["school_year", "program_name"]))
