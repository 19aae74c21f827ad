"""K-means clustering of relative skill strengths and weaknesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.inputs import InputTables
from headway.operators.clustering import MAX_ROUNDS, k_means
from headway.operators.scores import on_scale
from headway.rules import SKILLS
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.small import create_small_df
from headway.storage.results import overwrite_table

# Mean-centered skill scores are scaled by this factor so that the clustering features are integers.
_SCALE = len(SKILLS)
_PROFILE_SCHEMA = "profile INT, n_scores BIGINT, " + ", ".join(
    f"{s} DOUBLE" for s in SKILLS
)
_STATUS_SCHEMA = "converged BOOLEAN, rounds INT"


def skill_profile_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_profiles: int = 4,
    seed: int = 0,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Cluster yearly scores into skill profiles, independent of the overall score level.

    The features are the four skill scores, each minus the record's mean. Cluster centroids and
    sizes are written to ``skill_profiles``, and the convergence status to ``profiles_convergence``.
    """
    skill_sum = " + ".join(f"skills.{skill}" for skill in SKILLS)
    features = materialize(
        InputTables(spark, input_dir)
        .yearly()
        .filter(" AND ".join(on_scale(f"skills.{skill}") for skill in SKILLS))
        .selectExpr(
            "student_id",
            "school_year",
            *(
                f"{_SCALE} * skills.{skill} - ({skill_sum}) AS {skill}"
                for skill in SKILLS
            ),
        )
    )
    clusters = k_means(features, SKILLS, n_profiles, seed, max_rounds)
    profiles = [
        (
            cluster_id,
            clusters.sizes[cluster_id],
            *(value / _SCALE for value in centroid),
        )
        for cluster_id, centroid in sorted(clusters.means.items())
    ]
    output_dir = resolve_output_folder(spark, output_dir)
    overwrite_table(
        create_small_df(spark, profiles, _PROFILE_SCHEMA),
        f"{output_dir}/skill_profiles",
    )
    status = [(clusters.converged, clusters.rounds)]
    overwrite_table(
        create_small_df(spark, status, _STATUS_SCHEMA),
        f"{output_dir}/profiles_convergence",
    )
    return clusters.assign(features).selectExpr(
        "student_id",
        "school_year",
        "cluster AS profile",
        f"distance / {_SCALE} AS distance",
    )
