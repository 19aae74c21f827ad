"""Progress rates after identity resolution of linked student ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.bands import evaluate_progress
from headway.operators.joins import prepare_lookup_table
from headway.operators.rates import SCHOOL_YEAR, count_progress, with_rate
from headway.operators.scores import latest_per_year, link_prior_scores, valid_scores
from headway.plans.identity.resolution import group_linked_ids


def progress_by_person(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute school rates treating linked ids as one person, recovering transfer students' pairs.

    ``n_recovered`` counts the paired scores whose prior score was recorded under a different id.
    """
    inputs = InputTables(spark, input_dir)
    bands = inputs.bands()
    id_mapping = inputs.with_student(group_linked_ids(inputs.table("id_links")))
    id_mapping = prepare_lookup_table(id_mapping.select("student_id", "id_group"))
    # Few ids are linked, so only their scores are regrouped by person.
    unmapped_scores = inputs.linked(["student_id"]).join(
        id_mapping, "student_id", "anti"
    )
    mapped_scores = valid_scores(inputs.table("scores")).join(id_mapping, "student_id")
    person_scores = link_prior_scores(
        latest_per_year(mapped_scores, by=["id_group"]), ["student_id"], by=["id_group"]
    )
    progress = evaluate_progress(
        unmapped_scores.unionByName(person_scores, allowMissingColumns=True), bands
    )
    n_recovered = expr(
        "count(met) FILTER (WHERE prior_student_id != student_id) AS n_recovered"
    )
    return with_rate(count_progress(progress, SCHOOL_YEAR, n_recovered))
