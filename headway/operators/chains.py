"""Resolve pointer chains, such as the successors of closed schools, to their terminal nodes."""

from pyspark.sql import DataFrame

from headway.sources.scratch import materialize

_DOUBLINGS_PER_CHECKPOINT = 2


def find_chain_ends(
    nodes: DataFrame, node_column: str, successor_column: str
) -> DataFrame:
    """Return ``node_column`` and ``chain_end`` for each node whose successor is in ``nodes``.

    A chain ends at its last node present in ``nodes`` or, if it enters a cycle, at the cycle's
    smallest node. Pointer jumping doubles every path each iteration, so long chains resolve quickly.
    """
    edges = nodes.selectExpr(f"{node_column} AS start", f"{successor_column} AS ahead")
    paths = materialize(
        edges.join(
            nodes.selectExpr(f"{node_column} AS ahead"), "ahead", "semi"
        ).selectExpr("start", "ahead", "start AS lowest", "false AS ended")
    )
    while not paths.filter("NOT ended").isEmpty():
        for _ in range(_DOUBLINGS_PER_CHECKPOINT):
            paths = _double_pointers(paths)
        paths = materialize(paths)
    return paths.selectExpr(f"start AS {node_column}", "ahead AS chain_end")


def _double_pointers(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its current endpoint.

    ``lowest`` is the smallest node visited before the endpoint. If it is the same for both paths,
    that node was visited twice, so they cover a full cycle and it is the cycle's smallest node.
    """
    next_paths = paths.selectExpr(
        "start AS ahead", "struct(ahead, lowest, ended) AS onward"
    )
    is_terminal = "ended OR onward IS NULL"
    has_cycle = "NOT onward.ended AND onward.lowest = lowest"
    return paths.join(next_paths, "ahead", "left").selectExpr(
        "start",
        f"CASE WHEN {is_terminal} THEN ahead WHEN {has_cycle} THEN lowest ELSE onward.ahead END AS ahead",
        "least(lowest, onward.lowest) AS lowest",
        f"{is_terminal} OR onward.ended OR ({has_cycle}) AS ended",
    )
