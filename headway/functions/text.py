"""Normalization and fuzzy matching of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_EDITS = 2

# Strings up to this length have at most a few hundred two-character deletion variants.
_SHORT_TEXT_LENGTH = 30


def clean_text(column: str) -> Column:
    """Normalize to lowercase Unicode NFC, then collapse and trim spaces. Return null if empty."""
    # Spark has no built-in NFC function, but it bundles the ICU library. ASCII text is already NFC.
    nfc_sql = (
        f"if(octet_length({column}) > length({column}),"
        f" reflect('com.ibm.icu.text.Normalizer', 'compose', {column}, false), {column})"
    )
    cleaned_sql = f"trim(regexp_replace(lower({nfc_sql}), ' {{2,}}', ' '))"
    return expr(f"nullif({cleaned_sql}, '')")


def edit_signatures(column: str) -> Column:
    """Return hashed blocking keys. Any two strings within ``MAX_EDITS`` edits share at least one.

    Joining on them finds every fuzzy match without a cross join. The shorter string determines
    whether a pair shares a deletion or a segment signature, so strings just over
    ``_SHORT_TEXT_LENGTH`` get both kinds.
    """
    deletions = f"if(length({column}) <= {_SHORT_TEXT_LENGTH + MAX_EDITS}, {_deletion_variants_sql(column)}, array())"
    segments = f"if(length({column}) > {_SHORT_TEXT_LENGTH}, {_segment_substrings_sql(column)}, array())"
    return expr(f"array_distinct(concat({deletions}, {segments}))")


def _deletion_variants_sql(column: str) -> str:
    """Build SQL that hashes each variant with positions i and j deleted (0 means no deletion).

    Two strings within two edits become equal when at most two characters are deleted from each.
    """
    return f"""
        flatten(transform(sequence(0, length({column})), j -> transform(sequence(0, j), i ->
            xxhash64(concat(
                left({column}, i - 1), substr({column}, i + 1, j - i - 1), substr({column}, j + 1)
            ))
        )))"""


def _segment_substrings_sql(column: str) -> str:
    """Build SQL that hashes each substring that could match a segment of another string.

    The other string is the same length or slightly shorter, and is split into three segments. Two
    edits leave one segment intact and shift it by at most two positions (Li, Deng, Wang and Feng,
    "Pass-Join", 2011). The number of substrings is independent of the string length.
    """
    return f"""
        flatten(transform(sequence(length({column}) - 2, length({column})), n ->
            flatten(transform(sequence(0, 2), third -> transform(sequence(-2, 2), moved ->
                xxhash64(n, third, substr(
                    {column}, greatest(1, 1 + third * int(n / 3) + moved), int(n / 3)
                ))
            )))
        ))"""
