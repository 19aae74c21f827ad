"""Streaming join of score corrections to score records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.keyed import KeyedTable
from headway.storage.partitions import month_partition_sql
from headway.storage.stored import Partition, StoredTable, collect_partition_values
from headway.streaming.batches import FILES_PER_BATCH, run_batches

REVIEW_PERIOD_HOURS = 720

_CORRECTION_COLUMNS = (
    "correction_id",
    "record_id",
    "change_kind",
    "issued_at",
    "new_score",
)
_RECORD_SCHEMA = "record_id BIGINT, received_at TIMESTAMP_NTZ, old_score DECIMAL(18,2)"
_MATCH_SCHEMA = """
    correction_id BIGINT, record_id BIGINT, change_kind STRING, matched BOOLEAN,
    old_score DECIMAL(18,2), new_score DECIMAL(18,2), issued_at TIMESTAMP_NTZ
"""


class CorrectionMatches:
    """Stores all score records and corrections, partitioned by the month received or issued."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.records = StoredTable(
            spark,
            f"{output_dir}/received_records",
            _RECORD_SCHEMA,
            "month",
            partition_as=month_partition_sql("received_at"),
            sort_by="record_id",
        )
        self.matches = KeyedTable(
            spark,
            f"{output_dir}/correction_matches",
            _MATCH_SCHEMA,
            ["record_id", "correction_id"],
            "month",
            partition_as=month_partition_sql("issued_at"),
            sort_by="record_id",
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Match new corrections, and retry unmatched ones whose record arrived in this batch."""
        records = batch.filter("correction_id IS NULL").select(
            *self.records.schema.names
        )
        self.records.append(self.records.lacking(records, "record_id"), batch_id)

        incoming = batch.filter("correction_id IS NOT NULL").select(
            *_CORRECTION_COLUMNS
        )
        months = _get_review_period_months(records, "received_at")
        unmatched = self.matches.matching(records, ["record_id"], months).filter(
            "NOT matched"
        )
        corrections = materialize(
            incoming.union(unmatched.select(*_CORRECTION_COLUMNS)).distinct()
        )
        months = _get_review_period_months(corrections, "issued_at")
        stored_records = self.records.matching(corrections, ["record_id"], months)
        self.matches.merge(
            match_corrections(corrections, stored_records), mark=batch_id
        )


def _get_review_period_months(df: DataFrame, timestamp_col: str) -> set[Partition]:
    """Return the month partitions within the review period before or after any timestamp."""
    days = df.selectExpr(f"date({timestamp_col}) AS day").distinct()
    n_days = math.ceil(REVIEW_PERIOD_HOURS / 24)
    review_days = days.selectExpr(
        f"explode(sequence(day - {n_days}, day + {n_days})) AS day"
    )
    return collect_partition_values(review_days, month_partition_sql("day"))


def match_corrections(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``matched`` and ``old_score`` by left joining records received in the review period."""
    period = f"INTERVAL {REVIEW_PERIOD_HOURS} HOURS"
    in_period = f"issued_at BETWEEN received_at - {period} AND received_at + {period}"
    lookup = records.selectExpr("record_id AS held_id", "received_at", "old_score")
    return corrections.join(
        lookup, expr(f"record_id = held_id AND {in_period}"), "left"
    ).selectExpr(*corrections.columns, "held_id IS NOT NULL AS matched", "old_score")


def stream_correction_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match incoming corrections to score records received within 30 days of their issue time.

    Each correction is written to ``correction_matches`` immediately and updated if its record
    arrives later.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    state = CorrectionMatches(spark, output_dir)
    inputs = InputTables(spark, input_dir)
    records = inputs.stream("scores", files_per_batch).withColumnRenamed(
        "score", "old_score"
    )
    corrections = inputs.stream("score_corrections", files_per_batch)
    combined_stream = records.select(*state.records.schema.names).unionByName(
        corrections.withColumnRenamed("score", "new_score").select(
            *_CORRECTION_COLUMNS
        ),
        allowMissingColumns=True,
    )
    checkpoint = f"{output_dir}/_streams/correction_matches"
    run_batches(combined_stream, inputs.checking(state.apply), checkpoint, poll_seconds)
    return state.matches.read().drop("issued_at")
