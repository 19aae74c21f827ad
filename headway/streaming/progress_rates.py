"""Incremental updates to school progress rates as scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.errors import InputError
from headway.inputs import InputTables
from headway.operators.bands import Bands
from headway.operators.rates import (
    COUNTS,
    SCHOOL_RATE_COLUMNS,
    SCHOOL_YEAR,
    apply_count_deltas,
    compute_count_deltas,
    with_rate,
)
from headway.operators.scores import latest_per_year, valid_scores
from headway.sources.files import Folder
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.keyed import KeyedTable
from headway.storage.partitions import year_student_partition_sql
from headway.storage.stored import collect_partition_values
from headway.streaming.batches import FILES_PER_BATCH, run_batches

_STUDENT_YEAR_KEYS = ["student_id", "school_year"]
_ATTEMPT_COLUMNS = (*_STUDENT_YEAR_KEYS, "record_id", "tested_at", "school_id", "score")
_YEARLY_SCHEMA = """
    student_id BIGINT, school_year INT, record_id BIGINT, tested_at TIMESTAMP_NTZ,
    school_id BIGINT, score DECIMAL(18,2)
"""


class StreamingRates:
    """Maintains the stored yearly scores and the school rates derived from them."""

    def __init__(
        self, spark: SparkSession, output_dir: str, students: DataFrame, bands: Bands
    ) -> None:
        self.yearly = KeyedTable(
            spark,
            f"{output_dir}/live_yearly_scores",
            _YEARLY_SCHEMA,
            _STUDENT_YEAR_KEYS,
            "students",
            partition_as=year_student_partition_sql(),
            sort_by="student_id",
        )
        self.rates = KeyedTable(
            spark,
            f"{output_dir}/live_rates",
            SCHOOL_RATE_COLUMNS,
            SCHOOL_YEAR,
            "school_year",
        )
        self._students = students.select("student_id")
        self._bands = bands

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Apply count deltas from the affected students' scores before and after the batch.

        Yearly scores are committed last so that a replayed batch still sees their previous state.
        """
        if self.yearly.commit.mark == batch_id:
            return
        partition_exprs = ", ".join(
            year_student_partition_sql(f"school_year + {offset}L")
            for offset in (-1, 0, 1)
        )
        partitions = collect_partition_values(
            batch, f"explode(array({partition_exprs}))"
        )
        existing = self.yearly.matching(batch, ["student_id"], partitions)
        if self.yearly.folders(partitions):
            existing = materialize(existing)
        updates = materialize(self._newly_official(batch, existing))
        if self.rates.commit.mark != batch_id:
            before = existing.join(updates, "student_id", "semi")
            after = before.join(updates, _STUDENT_YEAR_KEYS, "anti").unionByName(
                updates
            )
            signed = before.selectExpr("*", "-1 AS sign").union(
                after.selectExpr("*", "1")
            )
            deltas = materialize(compute_count_deltas(signed, self._bands))
            years = collect_partition_values(deltas, "school_year")
            old_counts = self.rates.matching(deltas, SCHOOL_YEAR, years)
            counts = apply_count_deltas(old_counts, deltas, SCHOOL_YEAR, COUNTS)
            self.rates.merge(with_rate(counts), remove="n_current = 0", mark=batch_id)
        self.yearly.merge(updates, mark=batch_id)

    def _newly_official(self, batch: DataFrame, existing: DataFrame) -> DataFrame:
        """Return each registered student's latest attempt per year, if newer than any stored."""
        stored = existing.selectExpr(
            *_STUDENT_YEAR_KEYS, "struct(tested_at, record_id) AS known"
        )
        return (
            latest_per_year(batch)
            .join(stored, _STUDENT_YEAR_KEYS, "left")
            .filter("known IS NULL OR struct(tested_at, record_id) > known")
            .join(self._students, "student_id")
            .drop("known")
        )


def stream_progress_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each school's rate as scores arrive, including retests and late prior-year scores.

    Writes ``live_yearly_scores`` and ``live_rates``. A score is included only if its student is in
    the ``students`` table when it arrives. Changing the bands requires a new output folder.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    output_dir = resolve_output_folder(spark, output_dir)
    # Counts are updated with deltas, which are only valid while the targets stay the same.
    stored_bands = Folder(spark, f"{output_dir}/live_rates").first_text(
        "_bands", str(bands)
    )
    if stored_bands != str(bands):
        raise InputError(
            f"the stored rates were counted under other bands: {stored_bands}"
        )
    state = StreamingRates(spark, output_dir, inputs.table("students"), bands)
    scores = valid_scores(inputs.stream("scores", files_per_batch)).select(
        *_ATTEMPT_COLUMNS
    )
    run_batches(
        scores,
        inputs.checking(state.apply),
        f"{output_dir}/_streams/rates",
        poll_seconds,
    )
    return state.rates.read()
