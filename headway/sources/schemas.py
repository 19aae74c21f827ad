"""Schemas of the input tables. Undeclared columns in the files are ignored."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from headway.rules import SKILLS

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
SCORE = DecimalType(18, 2)


def as_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string. Unlike ``toDDL``, this needs no active SparkSession."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


SCHEMAS = {
    "scores": _build_schema(
        record_id=ID,
        student_id=ID,
        school_id=ID,
        school_year=INT,
        tested_at=TIME,
        score=SCORE,
        grade=INT,
        test_mode=TEXT,
        skills=_build_schema(**dict.fromkeys(SKILLS, INT)),
        received_at=TIME,
        remark=TEXT,
    ),
    "students": _build_schema(
        student_id=ID,
        given_name=TEXT,
        family_name=TEXT,
        birth_date=DATE,
        home_language=TEXT,
        income_group=TEXT,
        disability=TEXT,
    ),
    "schools": _build_schema(
        school_id=ID,
        school_name=TEXT,
        district_id=ID,
        region_name=TEXT,
        successor_id=ID,
    ),
    "enrollments": _build_schema(
        enrollment_id=ID, student_id=ID, school_id=ID, start_date=DATE, end_date=DATE
    ),
    "program_changes": _build_schema(
        change_id=ID,
        student_id=ID,
        effective_date=DATE,
        program_name=TEXT,
        recorded_at=TIME,
    ),
    "score_corrections": _build_schema(
        correction_id=ID,
        record_id=ID,
        change_kind=TEXT,
        issued_at=TIME,
        student_id=ID,
        school_id=ID,
        school_year=INT,
        tested_at=TIME,
        score=SCORE,
    ),
    "upload_lines": _build_schema(
        line_id=ID, file_name=TEXT, line_no=INT, uploaded_at=TIME, line_text=TEXT
    ),
    "id_links": _build_schema(student_id=ID, other_student_id=ID, linked_date=DATE),
    "bands": _build_schema(band=ID, lo=SCORE, hi=SCORE, required_growth=SCORE),
    "band_proposals": _build_schema(
        proposal=TEXT, band=ID, lo=SCORE, hi=SCORE, required_growth=SCORE
    ),
    "orders": _build_schema(
        o_orderkey=ID, o_custkey=ID, o_totalprice=DoubleType(), o_orderdate=TIME
    ),
    "customer": _build_schema(c_custkey=ID, c_nationkey=INT),
    "nation": _build_schema(n_nationkey=INT, n_regionkey=INT),
    "region": _build_schema(r_regionkey=INT, r_name=TEXT),
}

# Schema of one record in a district's CSV result file, in field order.
UPLOAD_RECORD_SCHEMA = _build_schema(
    record_id=ID,
    student_id=ID,
    school_id=ID,
    school_year=INT,
    tested_at=TIME,
    score=SCORE,
    remark=TEXT,
)
