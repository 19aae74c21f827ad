"""Forecast the number of tested students by district and grade."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from headway.inputs import InputTables
from headway.operators.rates import sums
from headway.rules import LAST_REPORTED_YEAR, PROFICIENT_SCORE
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.results import overwrite_table

log = logging.getLogger(__name__)

_MAX_GRADE = 12
_GRADES = range(_MAX_GRADE + 1)
# ``was_proficient`` is null for new entrants: students not tested one grade lower the year before.
_GROUP_KEYS = ("school_year", "grade", "proficient", "was_proficient")


def forecast_tested_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = LAST_REPORTED_YEAR,
    n_past_years: int = 3,
) -> DataFrame:
    """Forecast each district's tested students by grade for the year after ``year``.

    Students advance one grade, with separate retest rates for proficient and non-proficient
    students. Each grade also gains new entrants in proportion to district size. Rates are estimated
    from the ``n_past_years`` before each forecast year. ``year`` itself is forecast as a backtest,
    whose errors are logged and written to ``forecast_backtest``.
    """
    inputs = InputTables(spark, input_dir)
    counts = materialize(
        inputs.with_school(inputs.linked(["grade"]))
        .filter(f"school_year BETWEEN {year - n_past_years - 1} AND {year + 1}")
        .filter(f"district_id IS NOT NULL AND grade BETWEEN 0 AND {_MAX_GRADE}")
        .selectExpr(
            "*",
            f"score >= {PROFICIENT_SCORE} AS proficient",
            f"if(prior_grade = grade - 1, prior_score >= {PROFICIENT_SCORE}, NULL) was_proficient",
        )
        .groupBy("district_id", *_GROUP_KEYS)
        .agg(count("*").alias("n"))
    )
    # Safe to collect: a few years x 13 grades x 6 proficiency combinations.
    totals = counts.groupBy(*_GROUP_KEYS).agg(*sums("n")).collect()
    backtest, forecast = (
        _forecast_counts(counts, totals, y, n_past_years) for y in (year, year + 1)
    )
    errors = backtest.selectExpr(
        "sum(n_actual) AS n_actual",
        "sum(forecast) AS n_forecast",
        "sum(abs(forecast - n_actual)) AS absolute_error",
        "sum(abs(n_before - n_actual)) AS error_without_change",
    )
    stored_errors = overwrite_table(
        errors, f"{resolve_output_folder(spark, output_dir)}/forecast_backtest"
    )
    log.info("backtest on %d: %s", year, stored_errors.first())
    return backtest.union(forecast)


def _forecast_counts(
    counts: DataFrame, totals: list[Row], year: int, n_past_years: int
) -> DataFrame:
    """Forecast each grade's count as a weighted sum of its district's prior-year counts."""
    forecast = (
        counts.filter(f"school_year = {year - 1}")
        .withColumn("next_grade", expr(f"explode(sequence(0, {_MAX_GRADE}))"))
        .groupBy("district_id", "next_grade")
        .agg(
            expr("sum(if(grade = next_grade, n, 0)) AS n_before"),
            F.sum(
                col("n") * _grade_progression_ratio(totals, year, n_past_years)
            ).alias("forecast"),
        )
        .withColumnRenamed("next_grade", "grade")
    )
    actual = (
        counts.filter(f"school_year = {year}")
        .groupBy("district_id", "grade")
        .agg(*sums("n"))
    )
    default_count = 0 if any(row.school_year == year for row in totals) else "NULL"
    return forecast.join(actual, ["district_id", "grade"], "left").selectExpr(
        f"{year} AS school_year",
        "district_id",
        "grade",
        "n_before",
        f"coalesce(n, {default_count}) AS n_actual",
        "double(forecast) AS forecast",
    )


def _grade_progression_ratio(totals: list[Row], year: int, n_past_years: int) -> Column:
    """Return the expected number of students in ``next_grade`` per student in ``grade``.

    Without two consecutive years of history, counts are assumed to stay unchanged. The ratio is
    cast to decimal so that the forecast does not depend on summation order.
    """
    available_years = {row.school_year for row in totals}
    training_years = {
        y for y in range(year - n_past_years, year) if {y - 1, y} <= available_years
    }
    if not training_years:
        return expr("int(next_grade = grade)")
    prior = [row for row in totals if row.school_year + 1 in training_years]
    current = [row for row in totals if row.school_year in training_years]

    def estimate_retest_rate(proficient: bool) -> float:
        n_eligible = sum(
            r.n for r in prior if r.proficient == proficient and r.grade < _MAX_GRADE
        )
        return sum(row.n for row in current if row.was_proficient == proficient) / max(
            n_eligible, 1
        )

    def estimate_entry_rate(grade: int) -> float:
        n_entrants = sum(
            row.n
            for row in current
            if row.was_proficient is None and row.grade == grade
        )
        return n_entrants / sum(row.n for row in prior)

    retest_rate = when(col("proficient"), estimate_retest_rate(True)).otherwise(
        estimate_retest_rate(False)
    )
    entry_rate = lit([estimate_entry_rate(grade) for grade in _GRADES])[
        col("next_grade")
    ]
    return (retest_rate * expr("int(next_grade = grade + 1)") + entry_rate).cast(
        "decimal(18,9)"
    )
