"""Restate published school rates after score corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from headway.functions.arithmetic import basis_points
from headway.inputs import InputTables
from headway.operators.bands import Bands, evaluate_progress
from headway.operators.corrections import CORRECTED_COLUMNS, get_latest_corrections
from headway.operators.joins import prepare_lookup_table
from headway.operators.rates import (
    COUNTS,
    SCHOOL_RATE_COLUMNS,
    SCHOOL_YEAR,
    count_progress,
    compute_count_deltas,
    with_rate,
)
from headway.operators.scores import latest_per_year, valid_scores
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.tables import fingerprint_tables
from headway.storage.stored import StoredTable, collect_partition_values

_LOG_SCHEMA = """
    restatement_no INT, school_year INT, school_id BIGINT,
    paired_before BIGINT, met_before BIGINT, rate_bp_before BIGINT,
    paired_after BIGINT, met_after BIGINT, rate_bp_after BIGINT
"""
_COUNTS_CHANGED_SQL = "paired_before != paired_after OR met_before != met_after"


class SchoolRates:
    """Stored tables for uncorrected rates, current rates and the restatement audit log."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.uncorrected = StoredTable(
            spark, f"{output_dir}/uncorrected_school_rates", SCHOOL_RATE_COLUMNS
        )
        self.current = StoredTable(
            spark, f"{output_dir}/school_rates", SCHOOL_RATE_COLUMNS, "school_year"
        )
        self.log = StoredTable(
            spark, f"{output_dir}/restatements", _LOG_SCHEMA, "restatement_no"
        )

    def restate(self, counts: DataFrame) -> None:
        """Update the current rates from the summed ``counts``, overwriting only changed years.

        The log is written first, keyed by the table version being restated. If a run fails before
        writing the rates, the retry overwrites its log partition instead of duplicating it.
        """
        comparison = materialize(_join_before_and_after(self.current.read(), counts))
        changed = comparison.filter(
            f"{_COUNTS_CHANGED_SQL} OR current_before != current_after"
        )
        years = collect_partition_values(changed, "school_year")
        version = self.current.commit.version
        if not years and not self.log.folders([version]):
            return
        entries = comparison.filter(_COUNTS_CHANGED_SQL).withColumn(
            "restatement_no", lit(version)
        )
        self.log.replace(entries, partitions=[version])
        restated = comparison.filter(col("school_year").isin(years)).filter(
            "current_after > 0"
        )
        renames = {
            "current_after": "n_current",
            "paired_after": "n_paired",
            "met_after": "n_met",
        }
        self.current.replace(
            with_rate(restated.withColumnsRenamed(renames)), partitions=years
        )


def restate_progress_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply score corrections to the stored ``school_rates`` and return the changed rates.

    Only students affected by a correction are recomputed, across all their years. The uncorrected
    rates are rebuilt only when the scores, students or bands input files have changed.
    Each change to the stored rates is also logged in ``restatements``.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    rates = SchoolRates(spark, resolve_output_folder(spark, output_dir))
    fingerprint = fingerprint_tables(spark, input_dir, ["scores", "students", "bands"])
    if rates.uncorrected.commit.mark != fingerprint:
        counts = count_progress(evaluate_progress(inputs.linked(), bands), SCHOOL_YEAR)
        rates.uncorrected.replace(with_rate(counts), mark=fingerprint)
    uncorrected = rates.uncorrected.read()
    if not rates.current.commit.version:
        rates.current.replace(uncorrected)

    rates.restate(
        uncorrected.drop("rate_bp").unionByName(
            _compute_correction_deltas(inputs, bands)
        )
    )
    changed = _join_before_and_after(uncorrected, rates.current.read()).filter(
        _COUNTS_CHANGED_SQL
    )
    return changed.drop("current_before", "current_after")


def _compute_correction_deltas(inputs: InputTables, bands: Bands) -> DataFrame:
    """Compute count deltas for students who lose or gain a record through a correction."""
    columns = ("record_id", *CORRECTED_COLUMNS)
    scores = valid_scores(inputs.table("scores"))
    corrections = materialize(get_latest_corrections(inputs.table("score_corrections")))
    upserts = valid_scores(corrections.filter("change_kind = 'upsert'"))
    corrected_ids = prepare_lookup_table(
        corrections.selectExpr("record_id", "true AS corrected")
    )
    original_students = scores.join(corrected_ids, "record_id").select("student_id")
    affected = inputs.with_student(
        original_students.union(upserts.select("student_id")).distinct()
    )
    affected_ids = prepare_lookup_table(affected.select("student_id"))

    # Uncorrected records appear in both the before (-1) and after (+1) versions.
    signed_scores = (
        scores.join(affected_ids, "student_id")
        .join(corrected_ids, "record_id", "left")
        .selectExpr(*columns, "explode(if(corrected, array(-1), array(-1, 1))) AS sign")
        .union(upserts.join(affected_ids, "student_id").selectExpr(*columns, "1"))
    )
    return compute_count_deltas(
        latest_per_year(signed_scores, by=["student_id", "sign"]), bands
    )


def _join_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after metrics per school and year, treating missing counts as 0."""
    combined = before.selectExpr(*SCHOOL_YEAR, *COUNTS, "'before' AS side").union(
        after.selectExpr(*SCHOOL_YEAR, *COUNTS, "'after'")
    )
    agg_exprs = []
    for side in ("before", "after"):
        current, paired, met = (
            f"sum(if(side = '{side}', {column}, 0))" for column in COUNTS
        )
        agg_exprs += [
            expr(f"{current} AS current_{side}"),
            expr(f"{paired} AS paired_{side}"),
            expr(f"{met} AS met_{side}"),
            basis_points(met, paired).alias(f"rate_bp_{side}"),
        ]
    return combined.groupBy(*SCHOOL_YEAR).agg(*agg_exprs)
