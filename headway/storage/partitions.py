"""SQL partition expressions for stored tables, chosen so small updates touch few partitions."""

IDS_PER_RANGE = 1 << 16
N_ID_PARTITIONS = 128


def id_range_partition_sql(column: str) -> str:
    """Build SQL to partition by ID range. The modulo caps the partition count for sparse IDs."""
    return f"pmod({column} DIV {IDS_PER_RANGE}, {N_ID_PARTITIONS})"


def month_partition_sql(timestamp_expr: str) -> str:
    return f"100 * year({timestamp_expr}) + month({timestamp_expr})"


def year_student_partition_sql(year_expr: str = "school_year") -> str:
    return (
        f"{N_ID_PARTITIONS}L * ({year_expr}) + {id_range_partition_sql('student_id')}"
    )
