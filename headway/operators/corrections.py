"""The change feed of rescored, added and voided records."""

from pyspark.sql import DataFrame

from headway.operators.ranking import first_row_per_group

# The columns of a score record that an upsert sets.
CORRECTED_COLUMNS = ("student_id", "school_id", "school_year", "tested_at", "score")

# Other change kinds, such as a review, are no-ops.
IS_UPSERT_OR_DELETE = "change_kind IN ('upsert', 'delete')"


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued upsert or delete for each record."""
    changes = corrections.filter(IS_UPSERT_OR_DELETE)
    return first_row_per_group(
        changes, ["record_id"], "issued_at DESC, correction_id DESC"
    )
