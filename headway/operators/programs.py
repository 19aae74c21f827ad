"""Validity periods (SCD Type 2) of students' support programs, built from change records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headway.operators.ranking import first_row_per_group


def build_program_periods(changes: DataFrame) -> DataFrame:
    """Build each student's versioned program periods, covering ``[valid_from, valid_to)``.

    Changes are deduplicated to the last recorded per day, which bounds each window partition.
    A change that repeats the current program does not start a new period.
    """
    dated_changes = changes.filter("effective_date IS NOT NULL")
    latest_changes = first_row_per_group(
        dated_changes,
        ["student_id", "effective_date"],
        "recorded_at DESC, change_id DESC",
    )
    window = "OVER (PARTITION BY student_id ORDER BY effective_date)"
    is_first = f"row_number() {window} = 1"
    program_changed = f"program_name IS DISTINCT FROM lag(program_name) {window}"
    return (
        latest_changes.withColumn(
            "opens_period", expr(f"{is_first} OR {program_changed}")
        )
        .filter("opens_period")
        .selectExpr(
            "student_id",
            "effective_date AS valid_from",
            f"lead(effective_date) {window} AS valid_to",
            "program_name",
            f"bigint(row_number() {window}) AS version_no",
        )
    )


def with_program(df: DataFrame, changes: DataFrame, date_sql: str) -> DataFrame:
    """Add each student's ``program_name`` as of the expression ``date_sql``; null if none."""
    periods = build_program_periods(changes).selectExpr(
        "student_id AS member_id", "valid_from", "valid_to", "program_name"
    )
    join_condition = f"student_id = member_id AND valid_from <= {date_sql} AND (valid_to IS NULL OR {date_sql} < valid_to)"
    return df.join(periods, expr(join_condition), "left").drop(
        "member_id", "valid_from", "valid_to"
    )
