"""Validate scores, deduplicate them per student and year, and link prior-year scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from headway.operators.joins import prepare_lookup_table
from headway.operators.ranking import first_row_per_group
from headway.rules import MIN_SCORE, SCORE_LIMIT, START_BUCKET_WIDTH

# SQL expression that assigns the prior score to a fixed-width bin.
PRIOR_SCORE_BIN = f"(prior_score DIV {START_BUCKET_WIDTH})"

_HAS_KEYS = (
    "student_id IS NOT NULL AND school_year IS NOT NULL AND tested_at IS NOT NULL"
)


def on_scale(column: str, limit: int = SCORE_LIMIT) -> str:
    """Return a SQL predicate that a score or skill is in range, not a sentinel such as -99."""
    return f"({column} >= {MIN_SCORE} AND {column} < {limit})"


_EXCLUSION_REASON_SQL = f"""CASE
    WHEN NOT ({_HAS_KEYS}) THEN 'missing_key'
    WHEN score IS NULL THEN 'missing_score'
    WHEN NOT {on_scale("score")} THEN 'out_of_range'
END"""
_UNKNOWN_ENTITY = "unknown_entity"


def as_scores(
    df: DataFrame, *, record: str, entity: str, time: str, period: str, score: str
) -> DataFrame:
    """Map repeated measurements to the score schema, given a SQL expression for each column.

    A value that cannot be cast becomes null, which makes the row invalid.
    """
    return df.selectExpr(
        f"try_cast({record} AS BIGINT) AS record_id",
        f"try_cast({entity} AS BIGINT) AS student_id",
        f"try_cast({time} AS TIMESTAMP_NTZ) AS tested_at",
        f"try_cast({period} AS INT) AS school_year",
        f"try_cast({score} AS DECIMAL(18,2)) AS score",
    )


def flag_exclusions(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Add ``exclusion`` to every row: the first validation rule it fails, or null."""
    reason_sql = f"coalesce({_EXCLUSION_REASON_SQL}, if(listed, NULL, '{_UNKNOWN_ENTITY}')) AS exclusion"
    return _with_listed(scores, students).selectExpr(*scores.columns, reason_sql)


def excluded_scores(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Return only the rows that ``flag_exclusions`` would flag, without shuffling the rest.

    Most checks are filters. The unknown-student check joins only the distinct IDs to ``students``.
    """
    invalid = scores.withColumn("exclusion", expr(_EXCLUSION_REASON_SQL)).filter(
        "exclusion IS NOT NULL"
    )
    valid = valid_scores(scores)
    student_ids = _with_listed(valid.select("student_id").distinct(), students)
    unknown_ids = prepare_lookup_table(
        student_ids.filter("listed IS NULL").select("student_id")
    )
    unmatched = valid.join(unknown_ids, "student_id", "semi").withColumn(
        "exclusion", lit(_UNKNOWN_ENTITY)
    )
    return invalid.unionByName(unmatched)


def _with_listed(df: DataFrame, students: DataFrame) -> DataFrame:
    return df.join(
        students.selectExpr("student_id", "true AS listed"), "student_id", "left"
    )


def valid_scores(scores: DataFrame, limit: int = SCORE_LIMIT) -> DataFrame:
    """Return rows with a non-null student, year and test time, and an in-range score."""
    return scores.filter(f"{_HAS_KEYS} AND {on_scale('score', limit)}")


def latest_per_year(
    scores: DataFrame, by: Sequence[str] = ("student_id",)
) -> DataFrame:
    """Deduplicate valid scores per key and year by latest test time, then highest record ID."""
    return first_row_per_group(
        scores, [*by, "school_year"], "tested_at DESC, record_id DESC"
    )


def link_prior_scores(
    yearly_scores: DataFrame,
    carry: Sequence[str] = (),
    by: Sequence[str] = ("student_id",),
) -> DataFrame:
    """Add ``prior_score``, ``growth`` and ``prior_<name>`` for each column in ``carry``.

    These are null unless the immediately preceding year has a score; older years are never used.
    The input has one row per student and year, so window size is bounded by the number of years.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(by)} ORDER BY school_year)"
    is_consecutive = f"lag(school_year) {window_sql} + 1 = school_year"
    prior_exprs = [
        f"CASE WHEN {is_consecutive} THEN lag({name}) {window_sql} END AS prior_{name}"
        for name in ("score", *carry)
    ]
    growth = expr("CAST(score - prior_score AS DECIMAL(18,2))")
    return yearly_scores.selectExpr("*", *prior_exprs).withColumn("growth", growth)
