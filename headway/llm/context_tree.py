"""Byte-level context-tree weighting, with one Spark table per tree level.

Each byte is decomposed into eight binary decisions. Each decision has its own tree, whose node at
depth ``d`` counts the zeros and ones seen after the last ``d`` bytes. A node gives equal weight to
its own Krichevsky-Trofimov (KT) estimate and the product of its children, which averages over all
prunings of the tree (Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic
properties", 1995).

The model depends only on counts, not on their order, so it is computed with aggregations and joins.
A node has at most 256 children, so the joins have no hot keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from headway.operators.joins import shuffle_join
from headway.sources.scratch import stage

# A context and its next byte are packed into one signed 64-bit integer.
MAX_DEPTH = 6


def byte_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p`` of the last byte of each ``gram`` given the preceding ``depth`` bytes.

    ``gram`` encodes those bytes as a big-endian integer, and ``n`` is its count in the training
    data. N-grams with ``n`` of 0 are scored without affecting the model.
    """
    # A node id is its context, followed by a byte with a leading 1 and the bits decided so far.
    decisions = grams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "gram",
        "n",
        "gram & -256 | shiftright(gram & 255 | 256, place + 1) AS node",
        "getbit(gram, place) AS bit",
    )
    leaves = _predict_leaf_probabilities(_compute_level_weights(decisions, depth))
    return (
        shuffle_join(decisions, leaves, ["node"])
        .groupBy("gram")
        .agg(expr("sum(log10(if(bit = 1, p_one, p_zero))) AS log10_p"))
    )


def _compute_level_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes of each level, root first, with the ``weight`` of their own KT estimate."""
    nodes = decisions.selectExpr(
        "node", "n * (1 - bit) AS zeros", "n * bit AS ones", "0D AS log_weighted"
    )
    log_kt_sql = f"""
        {_log_gamma_sql("zeros + 0.5D")} + {_log_gamma_sql("ones + 0.5D")}
        - {_log_gamma_sql("zeros + ones + 1D")} - {math.log(math.pi)}D
    """
    levels = []
    for level in range(depth, -1, -1):
        if level == depth:
            weight_sql, log_weighted_sql = "1D", "own"
        else:
            weight_sql = "1 / (1 + exp(children - own))"
            log_weighted_sql = (
                "greatest(own, children) + log1p(exp(-abs(own - children))) - ln(2)"
            )
        nodes = stage(
            nodes.groupBy(expr(f"{_ancestor_sql(level)} AS node"))
            .agg(
                *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
            )
            .selectExpr(
                "node",
                "zeros",
                "ones",
                "log_weighted AS children",
                f"{log_kt_sql} AS own",
            )
            .selectExpr(
                "*", f"{weight_sql} AS weight", f"{log_weighted_sql} AS log_weighted"
            )
            .drop("children", "own")
        )
        levels.insert(0, nodes)
    return levels


def _predict_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the mixture probabilities ``p_zero`` and ``p_one`` at each leaf.

    ``rest`` is the weight remaining for deeper nodes.
    """
    mixture = None
    for level, nodes in enumerate(levels):
        if mixture is None:
            nodes = nodes.selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS rest")
        else:
            parents = mixture.withColumnRenamed("node", "parent")
            nodes = nodes.withColumn("parent", expr(_ancestor_sql(level - 1))).join(
                parents, "parent"
            )
        mixture = nodes.selectExpr(
            "node",
            "p_zero + rest * weight * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + rest * weight * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "rest * (1 - weight) AS rest",
        )
    return mixture


def _ancestor_sql(level: int) -> str:
    return f"node & {256 ** (level + 1) - 1}L"


def _log_gamma_sql(x: str) -> str:
    """Build SQL for log-gamma using Stirling's series at ``x + 6``, accurate to nine decimals."""
    rising_factorial = " * ".join(f"({x} + {i})" for i in range(6))
    z = f"({x} + 6)"
    series = f"1 / (12 * {z}) - pow({z}, -3) / 360 + pow({z}, -5) / 1260 - pow({z}, -7) / 1680"
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
