"""Find peer schools with similar student populations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.arithmetic import divide_half_up
from headway.inputs import InputTables
from headway.operators.neighbours import find_nearest_neighbours
from headway.operators.rates import SCHOOL_YEAR
from headway.rules import MIN_GROUP_SIZE, SCORE_LIMIT
from headway.sources.scratch import materialize

# Similarity features. Each aggregate is divided by the number of score pairs and rounded.
_DEMOGRAPHIC_FEATURES = {
    "low_income_percent": "100 * count_if(income_group = 'low')",
    "disability_percent": "100 * count_if(disability = 'yes')",
    "mean_prior": "sum(prior_score)",
}


def peer_schools(
    spark: SparkSession,
    input_dir: str,
    *,
    n_peers: int = 5,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each school's nearest neighbours in the same year, with their mean growth.

    ``distance`` is the squared Euclidean distance over the low-income percentage, the disability
    percentage and the mean prior score.
    """
    schools = materialize(
        InputTables(spark, input_dir)
        .pairs()
        .filter("school_id IS NOT NULL")
        .groupBy(*SCHOOL_YEAR)
        .agg(
            *(
                divide_half_up(total, "count(*)").alias(name)
                for name, total in _DEMOGRAPHIC_FEATURES.items()
            ),
            expr("double(sum(growth)) / count(*) AS mean_growth"),
            expr("count(*) AS n_pairs"),
        )
        .filter(f"n_pairs >= {min_group_size}")
        .drop("n_pairs")
    )
    feature_bits = max(100, SCORE_LIMIT).bit_length()
    peers = find_nearest_neighbours(
        schools,
        "school_year",
        "school_id",
        list(_DEMOGRAPHIC_FEATURES),
        feature_bits,
        n_peers,
        carry=["mean_growth"],
    )
    return peers.selectExpr(
        *SCHOOL_YEAR,
        "rank AS peer_rank",
        "neighbour.school_id AS peer_school_id",
        "distance",
        "mean_growth",
        "neighbour.mean_growth AS peer_mean_growth",
    )
