"""Ingest district score uploads and reconcile them with the scores table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from headway.operators.joins import prepare_lookup_table
from headway.operators.ranking import first_row_per_group, deduplicate_by_key
from headway.operators.uploads import parse_upload_lines
from headway.sources.schemas import SCHEMAS, UPLOAD_RECORD_SCHEMA, as_ddl
from headway.sources.scratch import materialize, resolve_output_folder
from headway.sources.tables import read_table
from headway.storage.stored import StoredTable

_COMPARISON_COLUMNS = ("student_id", "school_id", "school_year", "tested_at", "score")


class LoadedUploads:
    """Table of all ingested upload lines, partitioned by parse status.

    Valid and quarantined records are written in a single commit, so they stay consistent.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = f"{as_ddl(SCHEMAS['upload_lines'])}, status STRING, {as_ddl(UPLOAD_RECORD_SCHEMA)}"
        self.lines = StoredTable(spark, f"{output_dir}/uploads", schema, "status")

    def load(self, lines: DataFrame) -> None:
        """Parse and append the lines that have not been ingested yet."""
        parsed = parse_upload_lines(lines.join(self.lines.read(), "line_id", "anti"))
        quarantined_text = expr("if(status = 'ok', NULL, line_text)")
        self.lines.append(parsed.withColumn("line_text", quarantined_text))

    def records(self) -> DataFrame:
        return self.lines.read(["ok"]).drop("line_text", "status")

    def quarantine(self) -> DataFrame:
        return self.lines.read(["malformed", "bad_value"]).drop(
            *UPLOAD_RECORD_SCHEMA.names
        )


def load_score_uploads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load district CSV lines into a typed table and quarantine those that fail to parse.

    The lines are written to ``uploads``. The load is idempotent.
    """
    uploads = LoadedUploads(spark, resolve_output_folder(spark, output_dir))
    uploads.load(read_table(spark, input_dir, "upload_lines"))
    return uploads.lines.read().select("line_id", "status", *UPLOAD_RECORD_SCHEMA.names)


def reconcile_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mismatches between the latest upload of each record and the scores table.

    ``finding`` is ``different``, ``only_uploaded`` or ``only_held`` (only in the scores table).
    ``only_held`` is reported only for school years that appear in the uploads.
    """
    struct_sql = f"struct({', '.join(_COMPARISON_COLUMNS)})"
    records = parse_upload_lines(read_table(spark, input_dir, "upload_lines"))
    latest = first_row_per_group(
        records, ["record_id"], "uploaded_at DESC, line_id DESC"
    )
    latest_values = materialize(
        latest.selectExpr("record_id", f"{struct_sql} AS uploaded")
    )
    # Unparseable lines have no record id. Filtering them any earlier would parse each line twice.
    uploaded = latest_values.filter("record_id IS NOT NULL")
    # Safe to collect: uploaded years have four digits, so there are at most 10,000.
    years = [
        year for (year,) in uploaded.select("uploaded.school_year").distinct().collect()
    ]
    in_uploaded_years = col("school_year").isin(
        [year for year in years if year is not None]
    )

    def prepare_scores(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, "record_id").selectExpr(
            "record_id", f"{struct_sql} AS held"
        )

    # Shuffle only the uploaded years, then look up unmatched uploads in the other years.
    scores = read_table(spark, input_dir, "scores")
    is_mismatch = "held IS DISTINCT FROM uploaded"
    comparison = prepare_scores(scores.filter(in_uploaded_years)).join(
        uploaded, "record_id", "full"
    )
    comparison = materialize(comparison.filter(is_mismatch))
    unmatched = comparison.filter("held IS NULL").drop("held")
    other_year_scores = scores.filter(~in_uploaded_years.eqNullSafe(True)).join(
        prepare_lookup_table(unmatched.select("record_id")), "record_id", "semi"
    )
    diff_columns_sql = ", ".join(
        f"if(held.{name} <=> uploaded.{name}, NULL, '{name}')"
        for name in _COMPARISON_COLUMNS
    )
    finding_sql = """CASE
        WHEN held IS NULL THEN 'only_uploaded'
        WHEN uploaded IS NULL THEN 'only_held'
        ELSE 'different'
    END"""
    return (
        comparison.filter("held IS NOT NULL")
        .unionByName(
            unmatched.join(
                prepare_scores(other_year_scores), "record_id", "left"
            ).filter(is_mismatch)
        )
        .withColumn("finding", expr(finding_sql))
        .selectExpr(
            "record_id",
            "finding",
            f"if(finding = 'different', concat_ws(',', {diff_columns_sql}), NULL) AS differing",
            "held.score AS held_score",
            "uploaded.score AS uploaded_score",
        )
    )
