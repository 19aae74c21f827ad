"""Backtesting of proposed growth targets against historical results."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from headway.errors import OverlappingBandsError
from headway.inputs import MAX_BANDS, InputTables
from headway.operators.bands import Band, Bands
from headway.operators.rates import count_progress, with_rate
from headway.sources.scratch import resolve_output_folder
from headway.sources.small import collect_bounded, create_small_df
from headway.storage.results import overwrite_table

log = logging.getLogger(__name__)


def band_proposal_impact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-evaluate all years under each proposal's targets and count the outcomes that would change.

    Invalid proposals are logged and written to ``rejected_proposals`` with the rejection reason.
    """
    inputs = InputTables(spark, input_dir)
    progress = inputs.progress()
    accepted, rejected = validate_proposals(inputs.table("band_proposals"))
    for name, reason in rejected.items():
        log.warning("rejected proposal %s: %s", name, reason)
    overwrite_table(
        create_small_df(spark, rejected.items(), "proposal STRING, reason STRING"),
        f"{resolve_output_folder(spark, output_dir)}/rejected_proposals",
    )
    return evaluate_proposals(progress, accepted)


def validate_proposals(proposals: DataFrame) -> tuple[dict[str, Bands], dict[str, str]]:
    """Return the bands of each valid proposal and the rejection reason for each invalid one."""
    bands_by_proposal = defaultdict(set)
    for row in collect_bounded(proposals, MAX_BANDS, "proposed bands"):
        bands_by_proposal[row.proposal].add(
            Band(row.band, row.lo, row.hi, row.required_growth)
        )
    accepted, rejected = {}, {}
    for name, bands in sorted(bands_by_proposal.items()):
        if empty_bands := [band.band for band in bands if band.lo >= band.hi]:
            rejected[name] = f"band {min(empty_bands)} holds no score"
            continue
        try:
            accepted[name] = Bands(sorted(bands))
        except OverlappingBandsError as exc:
            rejected[name] = str(exc)
    return accepted, rejected


def evaluate_proposals(
    progress: DataFrame, proposals: Mapping[str, Bands]
) -> DataFrame:
    """Evaluate yearly scores against all proposals in one pass and aggregate by proposal and year."""
    outcomes = array(
        *(
            struct(
                lit(name).alias("proposal"),
                (col("growth") >= bands.required_growth("prior_score")).alias("met"),
            )
            for name, bands in proposals.items()
        )
    ).cast("array<struct<proposal: string, met: boolean>>")
    counts = count_progress(
        progress.select("school_year", col("met").alias("met_today"), inline(outcomes)),
        ["proposal", "school_year"],
        expr("count_if(met AND NOT met_today) AS n_gained"),
        expr("count_if(met_today AND NOT met) AS n_lost"),
    )
    return with_rate(counts).select(
        "proposal", "school_year", "n_paired", "n_met", "rate_bp", "n_gained", "n_lost"
    )
