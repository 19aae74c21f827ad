"""Join helpers for nullable keys, skewed keys and broadcast control."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from headway.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
HOT_KEY_ROWS = 20_000
N_SALTS = 1024

_SAMPLE_FRACTION = 0.01
# Any key beyond this many of the most frequent accounts for under 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow, derived DataFrame for a join with a much larger table.

    Spark learns the size of a derived side only after it has shuffled both sides. Counting it
    first lets a small side be broadcast, which avoids that shuffle. A larger one is reshuffled,
    which lets adaptive execution split the hot keys of the other side.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def shuffle_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join without broadcasting, since Spark's size estimates ignore growth from explode."""
    return left.hint("merge").join(right, keys)


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the heavily skewed values of ``key``, estimated from a sample.

    The estimate only affects how ``salted_join`` distributes its work, never its result.
    """
    counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = counts.filter(
        f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION} AND {key} IS NOT NULL"
    )
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]


def salted_join(
    skewed: DataFrame,
    few: DataFrame,
    key: str,
    hot_keys: Collection[int],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the hot keys of ``skewed`` to distribute their rows across tasks.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle.
    Use this when one side is already grouped by the join key. The rows of ``few`` with a hot key
    are replicated for each salt, so a right join may return unmatched duplicates of them.
    """
    if not hot_keys:
        return skewed.join(few, key, how)
    n_salts = when(col(key).isin(*hot_keys), N_SALTS).otherwise(1)
    salted = skewed.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated = few.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
