"""Declared schemas of the input tables as they are stored (codes and dates as text)."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S = StringType()

RAW_SCHEMAS = {
    "terms": _schema(
        ("term", S), ("state_term", S), ("reporting_year", S),
        ("begin_date", DateType()), ("end_date", DateType()),
    ),
    "courses": _schema(("course_id", S), ("ics", S), ("eff_term", S), ("end_term", S)),
    "award_catalog": _schema(
        ("course_id", S), ("point_type", S), ("letter", S), ("seq", IntegerType()),
        ("cip_code", S), ("level_code", S), ("eff_term", S), ("end_term", S),
    ),
    "course_subjects": _schema(("course_id", S), ("subject", S), ("level_code", S)),
    "codes": _schema(("code_id", LongType()), ("table_name", S), ("code", S)),
    "code_attributes": _schema(
        ("code_id", LongType()), ("position", IntegerType()), ("value", S),
    ),
    "classes": _schema(
        ("class_isn", LongType()), ("student_id", S), ("course_id", S), ("term", S),
        ("section_id", S), ("txn_type", S), ("attendance_date", S), ("grade", S),
        ("grade_date", S),
    ),
    "class_log": _schema(("student_id", S), ("section_id", S), ("action", S), ("log_date", S)),
    "assessments": _schema(
        ("subtest_isn", LongType()), ("student_id", S), ("test_type", S), ("form", S),
        ("subject", S), ("score", DecimalType(6, 2)), ("test_date", S),
    ),
    "reported_enrollments": _schema(
        ("student_id", S), ("state_term", S), ("ics", S), ("level_code", S),
    ),
    "reported_awards": _schema(
        ("student_id", S), ("state_term", S), ("cip_code", S), ("letter", S),
        ("submission_type", S),
    ),
    "award_feed": _schema(("student_id", S), ("type", S), ("letter", S), ("term", S)),
}

# Lookup tables have a fixed size that does not grow with the number of
# students; the others are facts.
LOOKUP_TABLES = ("terms", "courses", "award_catalog", "course_subjects", "codes", "code_attributes")
FACT_TABLES = (
    "classes", "class_log", "assessments", "reported_enrollments", "reported_awards", "award_feed",
)
