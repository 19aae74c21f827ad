"""The yearly progress report, from raw scores to the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.rates import (
    SCHOOL_YEAR,
    check_roll_up,
    count_progress,
    mask_small_groups,
    rank_units,
    roll_up,
    with_rate,
)
from headway.operators.scores import excluded_scores
from headway.rules import MIN_GROUP_SIZE
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.releases import publish
from headway.storage.results import overwrite_table

_SCOPE_COLUMNS = {
    "region": "region_name",
    "district": "district_id",
    "school": "school_id",
}
_SUBGROUP_COLUMNS = ("income_group", "disability")


def progress_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_group_size: int = MIN_GROUP_SIZE,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish masked and ranked progress rates by region, district, school and subgroup.

    The report is published as ``report``, and rejected score rows are written to
    ``excluded_scores`` with the exclusion reason. No output is written unless the rollup counts
    reconcile, and the previous report remains current until the new one is complete.
    """
    inputs = InputTables(spark, input_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    counts = count_progress(inputs.progress(), [*SCHOOL_YEAR, *_SUBGROUP_COLUMNS])
    totals = materialize(
        roll_up(inputs.with_school(counts), _SCOPE_COLUMNS, _SUBGROUP_COLUMNS)
    )
    check_roll_up(totals)

    excluded = excluded_scores(inputs.table("scores"), inputs.table("students"))
    overwrite_table(excluded, f"{output_dir}/excluded_scores")

    report = rank_units(mask_small_groups(with_rate(totals), min_group_size))
    return publish(report, f"{output_dir}/report", "school_year", file_format)
