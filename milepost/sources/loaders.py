"""Typed loads of the input tables.

Each loader turns a table as stored (text codes, text dates) into typed,
normalized columns: codes upper-cased without trailing blanks, identifiers
trimmed, terms as integers and dates as dates. Rows without a student ID are
left out, so no blank ID can become a hot join key.

Loads of dated tables fail at an invalid date. For rows that were checked
before (`checked`), they parse each date once and don't look for bad ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.config import OPEN_END_TERM
from milepost.functions.columns import code, dated_or_fail, is_blank, lenient_date, strict_date, text_id
from milepost.functions.terms import next_term, reporting_year_of, state_term_of


def _end_term(c: str) -> F.Column:
    """End term as int: blank text is open-ended (99999); NULL stays NULL (never in force)."""
    col = F.col(c)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(
        F.trim(col) == "", F.lit(OPEN_END_TERM)
    ).otherwise(F.trim(col).cast("int"))


def _with_student(raw: DataFrame, date: str, checked: bool) -> DataFrame:
    """The rows with a student; fails at an invalid date unless the dates were checked before."""
    rows = raw.where(~is_blank("student_id"))
    return rows if checked else rows.where(dated_or_fail(date, date))


def _parsed(date: str, checked: bool) -> F.Column:
    return lenient_date(date) if checked else strict_date(date, date)


def load_classes(raw: DataFrame, checked: bool = False) -> DataFrame:
    """Class enrollments with typed term and dates; invalid grade dates fail the job."""
    return _with_student(raw, "grade_date", checked).select(
        "class_isn",
        text_id("student_id").alias("student_id"),
        code("course_id").alias("course_id"),
        F.trim("term").cast("int").alias("term"),
        text_id("section_id").alias("section_id"),
        code("txn_type").alias("txn_type"),
        lenient_date("attendance_date").alias("attendance_date"),
        code("grade").alias("grade"),
        _parsed("grade_date", checked).alias("grade_date"),
    )


def load_class_log(raw: DataFrame, checked: bool = False) -> DataFrame:
    """Registration actions with parsed dates; invalid log dates fail the job."""
    return _with_student(raw, "log_date", checked).select(
        text_id("student_id").alias("student_id"),
        text_id("section_id").alias("section_id"),
        code("action").alias("action"),
        _parsed("log_date", checked).alias("log_date"),
    )


def load_assessments(raw: DataFrame, checked: bool = False) -> DataFrame:
    """Test sittings with exact decimal scores; invalid test dates fail the job."""
    return _with_student(raw, "test_date", checked).select(
        "subtest_isn",
        text_id("student_id").alias("student_id"),
        code("test_type").alias("test_type"),
        code("form").alias("form"),
        code("subject").alias("subject"),
        F.col("score").cast("decimal(6,2)").alias("score"),
        _parsed("test_date", checked).alias("test_date"),
    )


def load_courses(raw: DataFrame) -> DataFrame:
    """Course versions with typed effective terms; blank end terms are open."""
    return raw.select(
        code("course_id").alias("course_id"),
        F.trim("ics").alias("ics"),
        F.trim("eff_term").cast("int").alias("eff_term"),
        _end_term("end_term").alias("end_term"),
    )


def load_award_catalog(raw: DataFrame) -> DataFrame:
    """Completion-point catalog rows with typed terms and normalized codes."""
    return raw.select(
        code("course_id").alias("course_id"),
        code("point_type").alias("point_type"),
        code("letter").alias("letter"),
        F.col("seq").cast("int").alias("seq"),
        F.trim("cip_code").alias("cip_code"),
        code("level_code").alias("level_code"),
        F.trim("eff_term").cast("int").alias("eff_term"),
        _end_term("end_term").alias("end_term"),
    )


def load_course_subjects(raw: DataFrame) -> DataFrame:
    """ABE course to subject and level, normalized."""
    return raw.select(
        code("course_id").alias("course_id"),
        code("subject").alias("subject"),
        code("level_code").alias("level_code"),
    )


def load_codes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "code_id",
        code("table_name").alias("table_name"),
        code("code").alias("code"),
    )


def load_code_attributes(raw: DataFrame) -> DataFrame:
    return raw.select("code_id", "position", F.upper(F.trim("value")).alias("value"))


def term_calendar(raw_terms: DataFrame) -> DataFrame:
    """Term dimension: state code, reporting year and next term of each term."""
    term = F.trim("term").cast("int")
    return raw_terms.select(
        term.alias("term"),
        state_term_of(term).alias("state_term"),
        reporting_year_of(F.col("reporting_year")).alias("reporting_year"),
        next_term(term).alias("next_term"),
        "begin_date",
        "end_date",
    )


def _with_term(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Translate the state code of each fact row to its term (NULL if none).

    The calendar is a lookup table; callers pass it already size-checked and
    hinted for broadcast, so the translation is a map-side join.
    """
    codes = calendar.select(
        F.col("state_term").alias("_state_term"), F.col("term").alias("term")
    )
    return facts.join(codes, facts["state_term"] == F.col("_state_term"), "left").drop(
        "_state_term"
    )


def load_reported_enrollments(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """State-reported course enrollments with state codes translated to terms."""
    facts = raw.where(~is_blank("student_id")).select(
        text_id("student_id").alias("student_id"),
        F.trim("state_term").try_cast("int").alias("state_term"),
        F.trim("ics").alias("ics"),
        code("level_code").alias("level_code"),
    )
    return _with_term(facts, calendar).select(
        "student_id", "state_term", "term", "ics", "level_code"
    )


def load_reported_awards(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """State-reported awards with state codes translated to terms."""
    facts = raw.where(~is_blank("student_id")).select(
        text_id("student_id").alias("student_id"),
        F.trim("state_term").try_cast("int").alias("state_term"),
        F.trim("cip_code").alias("cip_code"),
        code("letter").alias("letter"),
        code("submission_type").alias("submission_type"),
    )
    return _with_term(facts, calendar).select(
        "student_id", "state_term", "term", "cip_code", "letter", "submission_type"
    )
