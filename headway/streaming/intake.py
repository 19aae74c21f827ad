"""Streaming ingestion of score records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.ranking import select_unseen_rows
from headway.operators.scores import flag_exclusions
from headway.sources.schemas import SCHEMAS, as_ddl
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.partitions import month_partition_sql
from headway.storage.stored import StoredTable
from headway.streaming.batches import FILES_PER_BATCH, run_batches

_INTAKE_SCHEMA = f"{as_ddl(SCHEMAS['scores'])}, outcome STRING"


class ScoreIntake:
    """Writes each score record exactly once to either the accepted or the quarantine table."""

    def __init__(
        self, spark: SparkSession, output_dir: str, students: DataFrame
    ) -> None:
        # Duplicates are exact copies, so the original is always in the same month partition.
        layout = {
            "partition_as": month_partition_sql("received_at"),
            "sort_by": "record_id",
        }
        self.accepted, self.quarantine = (
            StoredTable(
                spark, f"{output_dir}/{name}", _INTAKE_SCHEMA, "month", **layout
            )
            for name in ("accepted_scores", "quarantined_scores")
        )
        self._students = students

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        keys = ["record_id"]
        existing = self.accepted.matching(batch, keys).union(
            self.quarantine.matching(batch, keys)
        )
        flagged = flag_exclusions(
            select_unseen_rows(batch, existing, "record_id"), self._students
        )
        records = materialize(flagged).selectExpr(
            "*", "coalesce(exclusion, 'accepted') AS outcome"
        )
        self.accepted.append(records.filter("exclusion IS NULL"), batch_id)
        self.quarantine.append(records.filter("exclusion IS NOT NULL"), batch_id)


def stream_score_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and validate incoming scores, and store each record exactly once.

    Records go to ``accepted_scores``, or to ``quarantined_scores`` with the reason as ``outcome``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    inputs = InputTables(spark, input_dir)
    intake = ScoreIntake(spark, output_dir, inputs.table("students"))
    scores = inputs.stream("scores", files_per_batch)
    process_batch = inputs.checking(intake.apply)
    run_batches(scores, process_batch, f"{output_dir}/_streams/intake", poll_seconds)
    output_columns = (
        "record_id",
        "student_id",
        "school_year",
        "score",
        "received_at",
        "outcome",
    )
    return (
        intake.accepted.read().union(intake.quarantine.read()).select(*output_columns)
    )
