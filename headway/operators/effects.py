"""Decomposition of an outcome into student and school effects.

The effects minimize ``sum((excess - a - b)^2) + student_penalty * sum(a^2) + school_penalty *
sum(b^2)``. Each student's ``a`` has a closed form, which leaves one equation per school, coupled to
other schools only by the students they share. The penalties make these equations diagonally
dominant, so Jacobi sweeps converge quickly and their remaining error has a known bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headway.operators.joins import find_hot_keys, salted_join
from headway.sources.scratch import materialize

_SWEEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class SchoolEffects:
    """Fit result. ``effects`` has ``school_id`` and ``effect``, accurate to ``error_bound``."""

    effects: DataFrame
    sweeps: int
    error_bound: float
    converged: bool


def fit_school_effects(
    outcomes: DataFrame,
    student_penalty: float,
    school_penalty: float,
    tolerance: float,
    max_sweeps: int,
) -> SchoolEffects:
    """Fit school effects from rows of ``student_id``, ``school_id`` and ``excess``."""
    equations = materialize(_build_equations(outcomes, student_penalty, school_penalty))
    effects = equations.filter("other_school = school_id").selectExpr(
        "school_id", "own_total / own_weight AS effect"
    )
    hot_school_ids = find_hot_keys(equations, "other_school")
    sweeps, error_bound = 0, float("inf")
    while error_bound > tolerance and sweeps < max_sweeps:
        for _ in range(min(_SWEEPS_PER_CHECKPOINT, max_sweeps - sweeps)):
            effects = _jacobi_sweep(equations, effects, hot_school_ids)
            sweeps += 1
        effects = materialize(effects)
        bound_sql = "coalesce(max(abs(effect - previous)) * max(reliance) / (1 - max(reliance)), 0)"
        error_bound = effects.selectExpr(bound_sql).first()[0]
    effects = effects.select("school_id", "effect")
    return SchoolEffects(
        effects, sweeps, error_bound, converged=error_bound <= tolerance
    )


def _build_equations(
    outcomes: DataFrame, student_penalty: float, school_penalty: float
) -> DataFrame:
    """Build the terms of ``own_weight * b = own_total + sum(tie * b of other_school)`` per school.

    A student has one outcome per year, so the number of years bounds their collected schools.
    """
    students = (
        outcomes.repartition("student_id")
        .groupBy("student_id", "school_id")
        .agg(expr("double(count(*)) AS n"), expr("sum(excess) AS excess"))
        .groupBy("student_id")
        .agg(
            expr("collect_list(struct(school_id, n, excess)) AS stays"),
            expr(f"sum(n) + {student_penalty} AS student_weight"),
            expr("sum(excess) AS student_excess"),
        )
    )
    is_diagonal = "other_school = school_id"
    return (
        students.selectExpr("*", "inline(stays)")
        .selectExpr("*", "explode(stays) AS other")
        .groupBy("school_id", expr("other.school_id AS other_school"))
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * other.n / student_weight) AS tie"),
            expr("sum(excess - n * student_excess / student_weight) AS total"),
        )
        .selectExpr(
            "school_id",
            "other_school",
            f"if({is_diagonal}, n + {school_penalty} - tie, 0) AS own_weight",
            f"if({is_diagonal}, total, 0) AS own_total",
            f"if({is_diagonal}, 0, tie) AS tie",
        )
    )


def _jacobi_sweep(
    equations: DataFrame, effects: DataFrame, hot_school_ids: list[int]
) -> DataFrame:
    """Solve each school's equation with the other effects fixed. ``reliance`` is their weight."""
    prev_effects = effects.selectExpr("school_id AS other_school", "effect")
    return (
        salted_join(
            equations,
            prev_effects,
            "other_school",
            hot_school_ids,
            spread_by="school_id",
        )
        .groupBy("school_id")
        .agg(
            expr("sum(own_total + tie * effect) / sum(own_weight) AS effect"),
            expr("max(if(other_school = school_id, effect, NULL)) AS previous"),
            expr("sum(tie) / sum(own_weight) AS reliance"),
        )
    )
