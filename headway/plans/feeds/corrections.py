"""Incrementally merge the corrections feed into the stored score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headway.inputs import InputTables
from headway.operators.corrections import IS_UPSERT_OR_DELETE, get_latest_corrections
from headway.operators.ranking import select_unseen_rows
from headway.sources.schemas import SCHEMAS, as_ddl
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.keyed import KeyedTable
from headway.storage.partitions import id_range_partition_sql
from headway.storage.stored import StoredTable
from headway.streaming.batches import FILES_PER_BATCH, run_batches

_KEY_COLUMNS = ["record_id"]
_RECORD_SCHEMA = """
    record_id BIGINT, student_id BIGINT, school_id BIGINT, school_year INT,
    tested_at TIMESTAMP_NTZ, score DECIMAL(18,2), correction_id BIGINT
"""
_DECISION_SCHEMA = "record_id BIGINT, issued_at TIMESTAMP_NTZ, correction_id BIGINT"


class CorrectedScores:
    """Score records, along with the latest correction applied to each corrected record.

    An entry in ``decisions`` remains as a tombstone after a delete, so a late-arriving older upsert
    cannot restore the record. Batches can therefore be replayed or arrive out of order. The tables
    are partitioned by ID range, and a batch reads, writes and compacts only affected partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        layout = {
            "partition_by": "ids",
            "partition_as": id_range_partition_sql(*_KEY_COLUMNS),
            "sort_by": "record_id",
        }
        self.records, self.decisions = (
            KeyedTable(spark, f"{output_dir}/{name}", schema, _KEY_COLUMNS, **layout)
            for name, schema in (
                ("corrected_scores", _RECORD_SCHEMA),
                ("correction_decisions", _DECISION_SCHEMA),
            )
        )
        schema = as_ddl(SCHEMAS["score_corrections"])
        self.set_aside = StoredTable(
            spark, f"{output_dir}/corrections_set_aside", schema, **layout
        )

    def add_scores(self, scores: DataFrame, batch_id: str | None = None) -> None:
        """Insert records that have not already been stored, corrected or deleted."""
        uncorrected = self.records.matching(scores, _KEY_COLUMNS).filter(
            "correction_id IS NULL"
        )
        existing_keys = uncorrected.select(*_KEY_COLUMNS).union(
            self.decisions.matching(scores, _KEY_COLUMNS).select(*_KEY_COLUMNS)
        )
        new_records = select_unseen_rows(scores, existing_keys, "record_id")
        self.records.merge(
            new_records.withColumn("correction_id", lit(None)), mark=batch_id
        )

    def apply(self, corrections: DataFrame, batch_id: str) -> None:
        """Merge corrections that are newer than the last one applied to their record.

        ``decisions`` is written last so that a retry after a partial failure reapplies the batch.
        """
        invalid = corrections.filter(f"({IS_UPSERT_OR_DELETE}) IS NOT TRUE")
        self.set_aside.append(
            self.set_aside.lacking(invalid, "correction_id"), batch_id
        )
        last_applied = self.decisions.matching(corrections, _KEY_COLUMNS).selectExpr(
            *_KEY_COLUMNS, "struct(issued_at, correction_id) AS decided"
        )
        newer_corrections = materialize(
            get_latest_corrections(corrections)
            .join(last_applied, _KEY_COLUMNS, "left")
            .filter("decided IS NULL OR struct(issued_at, correction_id) > decided")
        )
        self.records.merge(
            newer_corrections, remove="change_kind = 'delete'", mark=batch_id
        )
        self.decisions.merge(newer_corrections, mark=batch_id)


def merge_score_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge the feed of rescored, added and voided records into the ``corrected_scores`` table.

    Scores and corrections are merged in micro-batches, and later runs process only new files.
    Corrections that are neither upserts nor deletes are quarantined in ``corrections_set_aside``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = CorrectedScores(spark, output_dir)
    inputs = InputTables(spark, input_dir)
    for name, handler in (
        ("scores", table.add_scores),
        ("score_corrections", table.apply),
    ):
        checkpoint_dir = f"{output_dir}/_streams/merged_{name}"
        run_batches(
            inputs.stream(name, files_per_batch),
            inputs.checking(handler),
            checkpoint_dir,
        )
    return table.records.read()
