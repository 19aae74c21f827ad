"""Fuzzy string matching by edit distance within blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, when

from headway.functions.text import MAX_EDITS, edit_signatures
from headway.operators.joins import shuffle_join

# Up to this block size, a string has fewer candidates than signatures, so compare all pairs.
_SMALL_BLOCK_SIZE = 16


def find_fuzzy_matches(
    df: DataFrame, block_col: str, size_col: str, text_col: str
) -> DataFrame:
    """Return the unique pairs of distinct strings in each block within ``MAX_EDITS`` edits.

    The result has ``block_col``, ``text_a``, ``text_b`` and ``edits``. Strings are compared only
    if they share a signature, which also distributes a very large block across many tasks.
    """
    is_small_block = col(size_col) <= _SMALL_BLOCK_SIZE
    signatures = when(is_small_block, expr("array(0L)")).otherwise(
        edit_signatures(text_col)
    )
    signature_index = (
        df.select(block_col, size_col, text_col)
        .distinct()
        .select(explode(signatures).alias("signature"), block_col, text_col)
    )
    left, right = (
        signature_index.withColumnRenamed(text_col, alias)
        for alias in ("text_a", "text_b")
    )
    return (
        shuffle_join(left, right, ["signature", block_col])
        .filter("text_a < text_b")
        .selectExpr(
            block_col,
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {MAX_EDITS}) AS edits",
        )
        .filter("edits > 0")
        .distinct()
    )
