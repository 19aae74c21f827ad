"""The persisted student-level progress table from which all rates are derived."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from headway.inputs import InputTables
from headway.operators.bands import Bands, evaluate_progress
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.small import collect_bounded
from headway.storage.stored import MAX_PARTITIONS, StoredTable

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = """
    student_id BIGINT, school_year INT, record_id BIGINT, school_id BIGINT, score DECIMAL(18,2),
    prior_score DECIMAL(18,2), prior_band BIGINT, required_growth DECIMAL(18,2),
    growth DECIMAL(18,2), met BOOLEAN
"""


def open_progress_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/student_progress", _PROGRESS_SCHEMA, "school_year"
    )


def student_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rebuild_years: Sequence[int] = (),
    years_per_step: int = 4,
) -> DataFrame:
    """Incrementally update the table of yearly scores, prior scores, targets and outcomes.

    The input is read once. A year partition of ``student_progress`` is written only if it is
    missing, its rows or the bands have changed, or it is listed in ``rebuild_years``. Years with
    no yearly scores are dropped. Partitions are committed in batches of ``years_per_step``, so an
    interrupted run loses at most one batch.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    table = open_progress_table(spark, resolve_output_folder(spark, output_dir))
    progress = materialize(
        evaluate_progress(inputs.linked(), bands).select(*table.schema.names)
    )
    digests, new_digests = dict(table.commit.mark or []), _compute_yearly_digests(
        progress, bands
    )
    years = sorted(
        {*rebuild_years, *(year for year, _ in digests.items() ^ new_digests.items())}
    )
    for start in range(0, len(years), years_per_step):
        batch = years[start : start + years_per_step]
        digests |= {year: new_digests.get(year) for year in batch}
        mark = [(year, digest) for year, digest in digests.items() if digest]
        table.replace(
            progress.filter(col("school_year").isin(batch)), partitions=batch, mark=mark
        )
        log.info("stored the progress of %s", batch)
    return table.read()


def _compute_yearly_digests(progress: DataFrame, bands: Bands) -> dict[int, str]:
    """Compute a digest of each year's rows and the bands, independent of row order."""
    # xxhash64 skips nulls, so each column's null indicator must be hashed too.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in progress.columns)
    checksums = progress.groupBy("school_year").agg(
        expr(f"bit_xor(xxhash64({hash_inputs}))")
    )
    return {
        year: hashlib.sha256(f"{checksum} {bands}".encode()).hexdigest()
        for year, checksum in collect_bounded(checksums, MAX_PARTITIONS, "school years")
    }
