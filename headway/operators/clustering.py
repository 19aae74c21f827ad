"""Deterministic k-means on integer features: for given data, results depend only on the seed.

MLlib samples its initial centroids per partition, so its clusters change when the same rows are
partitioned differently. Here they are sampled from all rows by hash, and the sums are exact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

log = logging.getLogger(__name__)

Point = Sequence[float]

MAX_ROUNDS = 100

_CANDIDATES_PER_CENTROID = 8
# Clustering has converged when at most this fraction of the rows would change cluster.
_CONVERGENCE_FRACTION = 0.002


@dataclass(frozen=True)
class Clusters:
    """A k-means model. ``centres`` assign rows to clusters; ``means`` and ``sizes`` describe them."""

    axes: Sequence[str]
    centres: dict[int, Point]
    means: dict[int, Point]
    sizes: dict[int, int]
    converged: bool = False
    rounds: int = 0

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each row's 1-based ``cluster`` and its ``distance`` from that cluster's mean."""
        distances = ", ".join(
            f"{cluster_id}, sqrt({_squared_distance_sql(self.axes, mean)})"
            for cluster_id, mean in self.means.items()
        )
        distance = f"map({distances})[cluster]" if distances else "double(NULL)"
        assigned = points.withColumn(
            "cluster", expr(_nearest_centroid_sql(self.axes, self.centres))
        )
        return assigned.withColumn("distance", expr(distance))


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seed: int,
    max_rounds: int = MAX_ROUNDS,
) -> Clusters:
    """Run Lloyd's algorithm with one aggregation per round. Expects materialized, distinct rows.

    All ``k`` clusters are used if there are at least that many distinct points.
    """
    initial_centroids = dict(
        enumerate(_init_centroids(points, feature_cols, k, seed), start=1)
    )
    if not initial_centroids:
        return Clusters(feature_cols, {}, {}, {}, converged=True)
    clusters, _ = _reassign_clusters(
        points, feature_cols, initial_centroids, initial_centroids
    )
    for round_no in range(1, max_rounds + 1):
        centroids = {**clusters.means, **_reseed_empty_cluster(points, clusters, k)}
        updated, n_reassigned = _reassign_clusters(
            points, feature_cols, centroids, clusters.centres
        )
        if centroids == clusters.means and n_reassigned <= _CONVERGENCE_FRACTION * sum(
            clusters.sizes.values()
        ):
            return replace(clusters, converged=True, rounds=round_no)
        clusters = updated
    log.warning("the clusters had not settled after %d rounds", max_rounds)
    return replace(clusters, rounds=max_rounds)


def _reassign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: dict[int, Point],
    prev_centroids: Mapping[int, Point],
) -> tuple[Clusters, int]:
    """Assign rows to ``centroids``; return the clusters and the number of reassigned rows."""
    cluster_stats = (
        points.selectExpr(
            *feature_cols,
            f"{_nearest_centroid_sql(feature_cols, centroids)} AS cluster",
            f"{_nearest_centroid_sql(feature_cols, prev_centroids)} AS before",
        )
        .groupBy("cluster")
        .agg(
            expr("count(*) AS size"),
            expr("count_if(cluster != before) AS n_moved"),
            expr(
                f"array({', '.join(f'sum({column}) / count(*)' for column in feature_cols)}) AS mean"
            ),
        )
        .collect()
    )
    means = {row.cluster: row.mean for row in cluster_stats}
    sizes = {row.cluster: row.size for row in cluster_stats}
    return Clusters(feature_cols, centroids, means, sizes), sum(
        row.n_moved for row in cluster_stats
    )


def _reseed_empty_cluster(
    points: DataFrame, clusters: Clusters, k: int
) -> dict[int, Point]:
    """Reseed one empty cluster, if any, at the point farthest from its nearest cluster mean."""
    empty_ids = set(range(1, k + 1)) - clusters.means.keys()
    if not empty_ids:
        return {}
    feature_cols = clusters.axes
    candidates = points.withColumn(
        "gap", expr(_min_squared_distance_sql(feature_cols, clusters.means.values()))
    ).filter("gap > 0")
    farthest = (
        candidates.orderBy(desc("gap"), *feature_cols).select(*feature_cols).take(1)
    )
    return {min(empty_ids): [float(value) for value in point] for point in farthest}


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> list[Point]:
    """Choose initial centroids by greedy k-means++, keeping each step's lowest-cost candidate.

    Rows are sampled in proportion to their squared distance from the nearest chosen centroid.
    Each row gets an exponential sampling key derived from its hash, and the smallest is selected.
    """
    centroids = []
    for centroid_idx in range(k):
        weighted = points.selectExpr(
            f"CAST(array({', '.join(feature_cols)}) AS ARRAY<DOUBLE>) AS point",
            f"{_min_squared_distance_sql(feature_cols, centroids) if centroids else 1} AS weight",
            f"xxhash64({seed}, {centroid_idx}, *) AS lot",
        ).filter("weight > 0")
        sampling_keys = (
            f"-ln((shiftrightunsigned(xxhash64(lot, {trial}), 11) + 1) / {2**53}D) / weight"
            for trial in range(_CANDIDATES_PER_CENTROID if centroids else 1)
        )
        candidates = weighted.selectExpr(
            *(f"min_by(point, {key})" for key in sampling_keys)
        ).first()
        if candidates[0] is None:
            break
        costs = points.selectExpr(
            *(
                f"sum({_min_squared_distance_sql(feature_cols, [*centroids, candidate])})"
                for candidate in candidates
            )
        )
        centroids.append(min(zip(costs.first(), candidates, strict=True))[1])
    return centroids


def _min_squared_distance_sql(
    feature_cols: Sequence[str], centroids: Iterable[Point]
) -> str:
    """Build the SQL for the squared distance to the nearest centroid."""
    return f"array_min(array({', '.join(_squared_distance_sql(feature_cols, c) for c in centroids)}))"


def _nearest_centroid_sql(
    feature_cols: Sequence[str], centroids: Mapping[int, Point]
) -> str:
    """Build the SQL for the id of the nearest centroid, breaking ties by lowest id."""
    distance_structs = ", ".join(
        f"struct({_squared_distance_sql(feature_cols, centroid)} AS gap, {cluster_id} AS number)"
        for cluster_id, centroid in centroids.items()
    )
    return (
        f"array_min(array({distance_structs})).number"
        if distance_structs
        else "int(NULL)"
    )


def _squared_distance_sql(feature_cols: Sequence[str], centroid: Point) -> str:
    coordinates = zip(feature_cols, centroid, strict=True)
    return " + ".join(f"pow({column} - {value!r}D, 2)" for column, value in coordinates)
