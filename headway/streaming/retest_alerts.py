"""Streaming alerts for retest scores that differ sharply from the previous attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.joins import prepare_lookup_table
from headway.operators.ranking import select_unseen_rows
from headway.operators.scores import valid_scores
from headway.operators.sequences import with_previous
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.keyed import KeyedTable
from headway.storage.partitions import year_student_partition_sql
from headway.storage.stored import StoredTable
from headway.streaming.batches import FILES_PER_BATCH, run_batches

ALERT_THRESHOLD_POINTS = 40

_STUDENT_YEAR_KEYS = ["student_id", "school_year"]
_ATTEMPT_SCHEMA = """
    record_id BIGINT, student_id BIGINT, school_year INT, score DECIMAL(18,2),
    tested_at TIMESTAMP_NTZ
"""
_ALERT_SCHEMA = """
    record_id BIGINT, student_id BIGINT, school_year INT, score DECIMAL(18,2),
    previous_record_id BIGINT, previous_score DECIMAL(18,2)
"""


class RetestAlerts:
    """Stores all valid test attempts and the active alerts."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        layout = {"partition_as": year_student_partition_sql(), "sort_by": "student_id"}
        self.sittings = StoredTable(
            spark, f"{output_dir}/sittings", _ATTEMPT_SCHEMA, "students", **layout
        )
        keys = ["student_id", "record_id"]
        self.alerts = KeyedTable(
            spark,
            f"{output_dir}/retest_alerts",
            _ALERT_SCHEMA,
            keys,
            "students",
            **layout,
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Recompute the alerts for each student and year in the batch."""
        existing = materialize(self.sittings.matching(batch, _STUDENT_YEAR_KEYS))
        new_attempts = materialize(select_unseen_rows(batch, existing, "record_id"))
        self.sittings.append(new_attempts, batch_id)
        attempts = existing.unionByName(new_attempts)
        # Most students have only one attempt, so filter them out early.
        retested = prepare_lookup_table(
            attempts.groupBy(*_STUDENT_YEAR_KEYS).count().filter("count > 1")
        )
        retests = materialize(attempts.join(retested, _STUDENT_YEAR_KEYS, "semi"))
        self.alerts.revise(
            self.alerts.matching(retests, _STUDENT_YEAR_KEYS),
            detect_retest_anomalies(retests),
        )


def detect_retest_anomalies(attempts: DataFrame) -> DataFrame:
    """Return attempts whose score changed by at least ``ALERT_THRESHOLD_POINTS``.

    Each attempt is compared with the student's previous attempt in the same school year.
    """
    return (
        with_previous(attempts, _STUDENT_YEAR_KEYS, ["tested_at", "record_id"])
        .filter(f"abs(score - previous.score) >= {ALERT_THRESHOLD_POINTS}")
        .selectExpr(
            "record_id",
            *_STUDENT_YEAR_KEYS,
            "score",
            "previous.record_id AS previous_record_id",
            "previous.score AS previous_score",
        )
    )


def stream_retest_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise an alert when a retest differs sharply from the student's previous attempt that year.

    Alerts are stored in ``retest_alerts``. A late-arriving record that falls between two attempts
    retracts their alert and is compared with both.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    state = RetestAlerts(spark, output_dir)
    inputs = InputTables(spark, input_dir)
    scores = valid_scores(inputs.stream("scores", files_per_batch))
    attempts = scores.select(*state.sittings.schema.names)
    checkpoint = f"{output_dir}/_streams/retest_alerts"
    run_batches(attempts, inputs.checking(state.apply), checkpoint, poll_seconds)
    return state.alerts.read()
