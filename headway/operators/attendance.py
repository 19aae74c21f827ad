"""Determine the school years in which students were due to be tested, and whether they were.

Sets of years are encoded as bitmasks, so each student is shuffled once rather than once
per year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headway.operators.joins import salted_join
from headway.operators.scores import valid_scores

# Students who are enrolled on 1 February, the 32nd day of the year, are due to be tested.
_CENSUS_DAY = 32
_MAX_YEARS = 62


@dataclass(frozen=True)
class Attendance:
    """Test attendance from ``first_year`` through ``last_year``, inclusive."""

    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if not 0 <= self.last_year - self.first_year < _MAX_YEARS:
            raise ValueError(f"attendance covers 1 to {_MAX_YEARS} years at a time")

    def due_students(
        self,
        enrollments: DataFrame,
        students: DataFrame,
        scores: DataFrame,
        unit_column: str,
        hot_student_ids: list[int],
    ) -> DataFrame:
        """Return one row per student, unit and ``school_year`` in which they were due for testing.

        Only students in ``students`` are included. Each row has the student's columns and
        ``tested``, which is true if they have a valid score that year.
        """
        due_years = (
            enrollments.withColumn("due_years", expr(self._years_covered()))
            .filter("due_years != 0")
            .groupBy("student_id", unit_column)
            .agg(expr("bit_or(due_years) AS due_years"))
        )
        tested_years = (
            valid_scores(scores)
            .filter(f"school_year BETWEEN {self.first_year} AND {self.last_year}")
            .groupBy("student_id")
            .agg(expr(f"bit_or({self._bit('school_year')}) AS tested_years"))
        )
        enriched_students = students.join(tested_years, "student_id", "left")
        years = expr(f"explode(sequence({self.first_year}, {self.last_year}))")
        return (
            salted_join(
                due_years, enriched_students, "student_id", hot_student_ids, unit_column
            )
            .withColumn("school_year", years)
            .filter(self._holds_year("due_years"))
            .withColumn("tested", expr(self._holds_year("coalesce(tested_years, 0)")))
            .drop("due_years", "tested_years")
        )

    def _years_covered(self) -> str:
        """Return SQL for the bitmask of years whose census day falls within an enrollment."""
        end_year_exclusive = self.last_year + 1
        start_expr = (
            f"year(start_date) + if(dayofyear(start_date) > {_CENSUS_DAY}, 1, 0)"
        )
        end_expr = f"year(end_date) + if(dayofyear(end_date) >= {_CENSUS_DAY}, 1, 0)"
        # least() ignores nulls, so an open-ended enrollment extends past the last year.
        start_bit, end_bit = (
            self._bit(
                f"greatest({self.first_year}, least({end_year_exclusive}, {year}))"
            )
            for year in (start_expr, end_expr)
        )
        return f"greatest(0, {end_bit} - {start_bit})"

    def _holds_year(self, year_mask: str) -> str:
        return f"({year_mask} & {self._bit('school_year')}) != 0"

    def _bit(self, year: str) -> str:
        return f"shiftleft(1L, {year} - {self.first_year})"
