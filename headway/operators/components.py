"""Connected components by iterative graph contraction.

In each round, every vertex is mapped to the lowest-ranked vertex that any task finds connected to
it, and the edges are rewritten between those roots. Ranks are rehashed each round, so the number
of rounds is logarithmic in the number of vertices and does not grow with the graph's diameter
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from headway.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, one: str, other: str, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per ``id`` linked to another, with a representative id as ``component``."""
    edges = _deduplicate_edges(links, one, other)
    components = None
    for round_no in count():
        n_tasks = max(1, math.ceil(edges.count() / links_per_task))
        roots = materialize(_find_roots(edges, n_tasks, round_no))
        if components is None:
            components = roots.withColumnRenamed("leader", "component")
        else:
            components = materialize(_replace_with_root(components, "component", roots))
        if n_tasks == 1:
            return components
        contracted = _replace_with_root(
            _replace_with_root(edges, "a", roots), "b", roots
        )
        edges = _deduplicate_edges(contracted, "a", "b")


def _deduplicate_edges(links: DataFrame, one: str, other: str) -> DataFrame:
    endpoints = (f"least({one}, {other}) AS a", f"greatest({one}, {other}) AS b")
    return materialize(
        links.filter(f"{one} != {other}").selectExpr(*endpoints).distinct()
    )


def _find_roots(links: DataFrame, n_tasks: int, round_no: int) -> DataFrame:
    """Find each vertex's root for this round.

    Range partitioning on both endpoints colocates nearby ids and splits high-degree vertices.
    """
    partitioned = (
        links.coalesce(1)
        if n_tasks == 1
        else links.repartitionByRange(n_tasks, "a", "b")
    )
    return (
        partitioned.selectExpr(
            "*",
            *(
                f"xxhash64({round_no}, {endpoint}) AS rank_{endpoint}"
                for endpoint in "ab"
            ),
        )
        .mapInArrow(_find_partition_roots, "id BIGINT, leader BIGINT")
        .groupBy("id")
        .agg(expr(f"min_by(leader, xxhash64({round_no}, leader)) AS leader"))
    )


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find over one partition's edges, with vertices indexed in rank order."""
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ranks = np.concatenate([rank_a, rank_b])
    _, first_indices, vertex_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    ids = np.concatenate([a, b])[first_indices]
    parent = np.arange(len(ids))
    endpoints = vertex_indices.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"id": ids, "leader": ids[parent]})


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("id", column), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)
