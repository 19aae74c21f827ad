"""Detect likely duplicate students by fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from headway.functions.text import clean_text
from headway.inputs import InputTables
from headway.operators.joins import prepare_lookup_table
from headway.operators.spellings import find_fuzzy_matches
from headway.sources.scratch import materialize

UNKNOWN_BIRTH_DATE = "1900-01-01"

_PAIR_KEYS = ["student_a", "student_b"]


def duplicate_student_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students sharing a birth date and one name, with the other name within edit distance 2.

    Case, extra spaces and Unicode form are ignored. ``already_linked`` is true if ``id_links``
    has a direct link between the two ids.
    """
    inputs = InputTables(spark, input_dir)
    links = inputs.table("id_links").selectExpr(
        "least(student_id, other_student_id) AS student_a",
        "greatest(student_id, other_student_id) AS student_b",
        "true AS already_linked",
    )
    candidates = find_duplicate_candidates(inputs.table("students"))
    return candidates.join(links.distinct(), _PAIR_KEYS, "left").fillna(
        {"already_linked": False}
    )


def find_duplicate_candidates(students: DataFrame) -> DataFrame:
    """Return unique candidate pairs (``student_a < student_b``) with ``birth_date`` and ``edits``.

    Distinct spellings in a block are compared once, regardless of how many students share them.
    """
    members = _build_candidate_blocks(students)
    # Students matching on both names share two blocks. Use only one to avoid duplicate pairs.
    exact_matches = (
        members.filter("shared.part = 'given'")
        .groupBy("block", "spelling")
        .count()
        .filter("count > 1")
        .selectExpr("block", "spelling AS text_a", "spelling AS text_b", "0 AS edits")
    )
    left = members.selectExpr(
        "block", "spelling AS text_a", "struct(student_id, shared) AS a"
    )
    right = members.selectExpr(
        "block", "spelling AS text_b", "struct(student_id, shared) AS b"
    )
    return (
        find_fuzzy_matches(members, "block", "block_size", "spelling")
        .unionByName(exact_matches)
        .join(left, ["block", "text_a"])
        .join(right, ["block", "text_b"])
        .filter("a.shared = b.shared AND (edits > 0 OR a.student_id < b.student_id)")
        .selectExpr(
            "least(a.student_id, b.student_id) AS student_a",
            "greatest(a.student_id, b.student_id) AS student_b",
            "a.shared.birth_date",
            "edits",
        )
    )


def _build_candidate_blocks(students: DataFrame) -> DataFrame:
    """Assign each student to two blocks, keyed by birth date and either given or family name.

    ``block`` is a hash of the blocking key ``shared``, and ``spelling`` holds the other name.
    Most blocks have a single member and are dropped.
    """
    stack_names_sql = "stack(2, 'given', given, family, 'family', family, given)"
    members = materialize(
        students.filter(f"birth_date != DATE '{UNKNOWN_BIRTH_DATE}'")
        .withColumns(
            {"given": clean_text("given_name"), "family": clean_text("family_name")}
        )
        .filter("given IS NOT NULL AND family IS NOT NULL")
        .selectExpr(
            "student_id", "birth_date", f"{stack_names_sql} AS (part, name, spelling)"
        )
        .selectExpr(
            "student_id", "struct(birth_date, part, name) AS shared", "spelling"
        )
        .withColumn("block", xxhash64("shared"))
    )
    sizes = members.groupBy("block").agg(expr("count(*) AS block_size"))
    return materialize(
        members.join(prepare_lookup_table(sizes.filter("block_size > 1")), "block")
    )
