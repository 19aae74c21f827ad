"""Summarize the parsing results for each file uploaded by a district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.functions.arithmetic import basis_points
from headway.operators.uploads import parse_upload_lines
from headway.sources.tables import read_table

_STATUSES = ("ok", "skipped", "malformed", "bad_value")


def upload_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one receipt per uploaded file, with line counts by status and the first invalid line.

    ``readable_bp`` is the parse success rate in basis points, excluding blank lines and headers.
    """
    is_invalid = "status IN ('malformed', 'bad_value')"
    return (
        parse_upload_lines(read_table(spark, input_dir, "upload_lines"))
        .groupBy("file_name", "uploaded_at")
        .agg(
            expr("count(*) AS n_lines"),
            *(
                expr(f"count_if(status = '{status}') AS n_{status}")
                for status in _STATUSES
            ),
            expr(f"min(line_no) FILTER (WHERE {is_invalid}) AS first_unreadable_line"),
        )
        .withColumn("readable_bp", basis_points("n_ok", "n_lines - n_skipped"))
    )
