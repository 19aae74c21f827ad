"""Score bands and the year-over-year growth required for each."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from headway.errors import OverlappingBandsError


class Band(NamedTuple):
    """A score range from ``lo`` (inclusive) to ``hi`` (exclusive)."""

    band: int
    lo: Decimal | int
    hi: Decimal | int
    required_growth: Decimal | int


class Bands:
    """Non-overlapping score bands. Gaps are allowed; a score in a gap has no band.

    Lookups use a CASE expression, so they need no join and cannot duplicate rows.
    """

    def __init__(self, bands: Iterable[Band]) -> None:
        self._bands = sorted(
            (band for band in bands if band.lo < band.hi), key=lambda b: b.lo
        )
        for lower, upper in pairwise(self._bands):
            if upper.lo < lower.hi:
                raise OverlappingBandsError(
                    f"band {lower.band} [{lower.lo}, {lower.hi}) overlaps"
                    f" band {upper.band} [{upper.lo}, {upper.hi})"
                )

    def __str__(self) -> str:
        return "; ".join(
            f"{b.band}: [{b.lo}, {b.hi}) {b.required_growth:+}" for b in self._bands
        )

    def band_of(self, score: str) -> Column:
        return self._look_up(score, "band", "BIGINT")

    def required_growth(self, score: str) -> Column:
        return self._look_up(score, "required_growth", "DECIMAL(18,2)")

    def _look_up(self, score: str, field: str, data_type: str) -> Column:
        when_clauses = " ".join(
            f"WHEN {score} >= {band.lo} AND {score} < {band.hi} THEN {getattr(band, field)}"
            for band in self._bands
        )
        case_expr = f"CASE {when_clauses} END" if when_clauses else "NULL"
        return expr(f"CAST({case_expr} AS {data_type})")


def evaluate_progress(linked_scores: DataFrame, bands: Bands) -> DataFrame:
    """Add ``prior_band``, ``required_growth`` and ``met`` to scores linked to their prior scores.

    ``met`` is null if the prior score is missing or has no band, so that unmatched students are
    not counted as failing.
    """
    target_columns = {
        "prior_band": bands.band_of("prior_score"),
        "required_growth": bands.required_growth("prior_score"),
    }
    return linked_scores.withColumns(target_columns).withColumn(
        "met", expr("growth >= required_growth")
    )
