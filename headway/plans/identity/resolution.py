"""Resolve linked student ids to a canonical person id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.components import connected_components
from headway.operators.joins import prepare_lookup_table
from headway.sources.scratch import resolve_output_folder
from headway.storage.results import overwrite_table


def resolve_student_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each student id to a person id via transitive links, and write ``person_ids``.

    ``person_id`` is the smallest of the person's ids in ``students``, and ``n_ids`` counts those.
    Links are also followed through ids that are missing from ``students``.
    """
    inputs = InputTables(spark, input_dir)
    students = inputs.table("students").select("student_id")
    groups = group_linked_ids(inputs.table("id_links"))
    persons = prepare_lookup_table(
        groups.join(students, "student_id")
        .groupBy("id_group")
        .agg(expr("min(student_id) AS person_id"), expr("count(*) AS n_ids"))
    )
    resolved = students.join(
        groups.join(persons, "id_group"), "student_id", "left"
    ).selectExpr(
        "student_id",
        "coalesce(person_id, student_id) AS person_id",
        "coalesce(n_ids, 1) AS n_ids",
    )
    return overwrite_table(
        resolved, f"{resolve_output_folder(spark, output_dir)}/person_ids"
    )


def group_linked_ids(id_links: DataFrame) -> DataFrame:
    """Map each linked ``student_id`` to ``id_group``, an arbitrary id in its connected component."""
    components = connected_components(id_links, "student_id", "other_student_id")
    return components.selectExpr("id AS student_id", "component AS id_group")
