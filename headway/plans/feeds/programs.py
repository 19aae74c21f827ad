"""Maintain each student's support program history as a type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.programs import build_program_periods
from headway.operators.ranking import select_unseen_rows
from headway.sources.schemas import SCHEMAS, as_ddl
from headway.sources.scratch import resolve_output_folder
from headway.storage.keyed import KeyedTable
from headway.storage.partitions import id_range_partition_sql
from headway.storage.stored import StoredTable
from headway.streaming.batches import FILES_PER_BATCH, run_batches

_CHANGE_SCHEMA = as_ddl(SCHEMAS["program_changes"])
_PERIOD_SCHEMA = """
    student_id BIGINT, valid_from DATE, valid_to DATE, program_name STRING, version_no BIGINT
"""


class ProgramHistory:
    """Each student's program periods and the change reports they are derived from.

    No-op reports are retained because a backdated change can make them relevant. The tables are
    partitioned by student ID range, and a batch reads only the affected partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        keys = ["student_id", "valid_from"]
        layout = {
            "partition_by": "ids",
            "partition_as": id_range_partition_sql(keys[0]),
            "sort_by": keys[0],
        }
        self.periods = KeyedTable(
            spark, f"{output_dir}/program_history", _PERIOD_SCHEMA, keys, **layout
        )
        self.reports, self.quarantine = (
            StoredTable(spark, f"{output_dir}/{name}", _CHANGE_SCHEMA, **layout)
            for name in ("program_reports", "undated_changes")
        )

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Recompute the history of the students in the batch and write only the differences."""
        undated_changes = changes.filter("effective_date IS NULL")
        self.quarantine.append(
            self.quarantine.lacking(undated_changes, "change_id"), batch_id
        )
        dated_changes = changes.filter("effective_date IS NOT NULL")
        stored_changes = self.reports.matching(dated_changes, ["student_id"])
        self.periods.revise(
            stored=self.periods.matching(dated_changes, ["student_id"]),
            wanted=build_program_periods(dated_changes.unionByName(stored_changes)),
        )
        self.reports.append(
            select_unseen_rows(dated_changes, stored_changes, "change_id"), batch_id
        )


def program_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each student's program validity periods from reports that may arrive out of order.

    Feed files are merged into ``program_history`` in micro-batches, and later runs process only
    new files. Reports without an effective date are quarantined in ``undated_changes``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    history = ProgramHistory(spark, output_dir)
    inputs = InputTables(spark, input_dir)
    feed = inputs.stream("program_changes", files_per_batch)
    run_batches(
        feed, inputs.checking(history.apply), f"{output_dir}/_streams/program_changes"
    )
    return history.periods.read()
