"""Apply the data retention policy to the student tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr

from headway.errors import ReportCheckError
from headway.inputs import InputTables
from headway.operators.joins import prepare_lookup_table
from headway.plans.identity.resolution import group_linked_ids
from headway.rules import SCHOOL_YEAR_START_MONTH, LAST_REPORTED_YEAR
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.releases import DraftRelease

RETENTION_CUTOFF_DATE = date(LAST_REPORTED_YEAR - 5, SCHOOL_YEAR_START_MONTH, 1)

# Tables with student data, mapped to the date columns that indicate activity.
_ACTIVITY_DATE_COLUMNS = {
    "students": (),
    "scores": ("tested_at", "received_at"),
    "enrollments": ("start_date", "end_date"),
    "program_changes": ("effective_date", "recorded_at"),
    "score_corrections": ("tested_at", "issued_at"),
    "id_links": (),
}


def purge_expired_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_from: date = RETENTION_CUTOFF_DATE,
) -> DataFrame:
    """Rebuild the student tables without the people last active before ``keep_from``.

    Linked ids count as one person, and anyone with an open enrollment is retained. The output is
    published as ``retained_tables``, with the same layout as the input, after validating that row
    counts reconcile and no expired ids remain. The input is not modified. Returns the number of
    rows removed per expired person and table.
    """
    inputs = InputTables(spark, input_dir)
    tables = {name: _with_owner(inputs, name) for name in _ACTIVITY_DATE_COLUMNS}
    activity = materialize(
        _with_person_id(_summarize_activity(tables), inputs.table("id_links"))
    )
    expired = (
        activity.filter("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(expr("max(active_on) AS last_active"), expr("any(enrolled) AS stays"))
        .filter(f"last_active < DATE '{keep_from}' AND NOT stays")
    )
    expired_activity = materialize(
        activity.join(prepare_lookup_table(expired), "person_id")
    )
    expired_ids = prepare_lookup_table(expired_activity.select("owner").distinct())
    n_removed = dict(expired_activity.groupBy("table_name").sum("n_rows").collect())

    draft = DraftRelease(
        spark, f"{resolve_output_folder(spark, output_dir)}/retained_tables"
    )
    for name, df in tables.items():
        retained = draft.write(
            df.join(expired_ids, "owner", "anti").drop("owner"), f"{name}.parquet"
        )
        _validate_purged_table(
            name,
            retained,
            inputs.table(name).count() - n_removed.get(name, 0),
            expired_ids,
        )
    draft.release()
    return expired_activity.groupBy("person_id", "table_name", "last_active").agg(
        F.sum("n_rows").alias("n_removed")
    )


def _with_owner(inputs: InputTables, table_name: str) -> DataFrame:
    """Add the student id as ``owner``. Corrections without one inherit it from the score record."""
    df = inputs.table(table_name)
    if table_name != "score_corrections":
        return df.withColumn("owner", col("student_id"))
    unowned_ids = prepare_lookup_table(
        df.filter("student_id IS NULL").select("record_id").distinct()
    )
    records = inputs.table("scores").join(unowned_ids, "record_id", "semi")
    owners = prepare_lookup_table(
        records.selectExpr("record_id", "student_id AS owner").distinct()
    )
    return df.join(owners, "record_id", "left").selectExpr(
        *df.columns, "coalesce(student_id, owner) AS owner"
    )


def _summarize_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, latest activity date and open-enrollment flag per owner and table."""

    def select_activity(name: str) -> DataFrame:
        dates = ", ".join(
            f"date({column})" for column in (*_ACTIVITY_DATE_COLUMNS[name], "NULL")
        )
        return tables[name].selectExpr(
            "owner",
            f"'{name}' AS table_name",
            f"array_max(array({dates})) AS active_on",
            f"{'end_date IS NULL' if name == 'enrollments' else 'false'} AS enrolled",
        )

    return (
        reduce(DataFrame.union, map(select_activity, tables))
        .groupBy("owner", "table_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("max(active_on) AS active_on"),
            expr("any(enrolled) AS enrolled"),
        )
    )


def _with_person_id(activity: DataFrame, id_links: DataFrame) -> DataFrame:
    """Add ``person_id``, the smallest id linked to the owner, even if it is not in ``students``."""
    groups = group_linked_ids(id_links).withColumnRenamed("student_id", "owner")
    min_ids = prepare_lookup_table(
        groups.groupBy("id_group").agg(F.min("owner").alias("person_id"))
    )
    persons = prepare_lookup_table(groups.join(min_ids, "id_group").drop("id_group"))
    return activity.join(persons, "owner", "left").withColumn(
        "person_id", coalesce("person_id", "owner")
    )


def _validate_purged_table(
    name: str, retained: DataFrame, n_expected: int, expired_ids: DataFrame
) -> None:
    if (n_written := retained.count()) != n_expected:
        raise ReportCheckError(
            f"{name} should keep {n_expected} rows, but has {n_written}"
        )
    id_columns = [
        column for column in retained.columns if column.endswith("student_id")
    ]
    ids = retained.select(explode(array(*id_columns)).alias("owner"))
    if n_expired := ids.join(expired_ids, "owner", "semi").count():
        raise ReportCheckError(
            f"{name} still holds {n_expired} ids of people who have expired"
        )
