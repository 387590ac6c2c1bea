"""Passed courses, the input of all course-based awards.

Passing grades come from the code tables (a lookup); passed courses are a
semi join of a term's classes to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import fail_unless

# Code table and attribute position that mark a passing grade.
GRADE_TABLE = "GRADE"
PASS_POSITION = 8


def passing_grades(codes: DataFrame, attributes: DataFrame) -> DataFrame:
    """Grade codes of table GRADE whose attribute 8 is 'Y'."""
    flags = attributes.where(
        (F.col("position") == PASS_POSITION) & (F.col("value") == "Y")
    ).select("code_id")
    grades = codes.where(F.col("table_name") == GRADE_TABLE)
    return grades.join(flags, "code_id", "left_semi").select(F.col("code").alias("grade")).distinct()


def passed_in_terms(classes: DataFrame, grades: DataFrame, terms: list[int]) -> DataFrame:
    """Distinct (student, course, grade date, term) of the terms' classes with a passing grade.

    The transaction type is not checked. A pass without a grade date fails the job.
    """
    passes = classes.where(F.col("term").isin(terms)).join(grades, "grade", "left_semi")
    grade_date = fail_unless(
        F.col("grade_date").isNotNull(),
        F.concat(
            F.lit("passing class without grade date: student "),
            F.col("student_id"),
            F.lit(", course "),
            F.col("course_id"),
        ),
        F.col("grade_date"),
    )
    return passes.select("student_id", "course_id", grade_date.alias("grade_date"), "term").distinct()


def passed_courses(classes: DataFrame, grades: DataFrame, term: int) -> DataFrame:
    """Distinct (student, course, grade date) of one term's passes."""
    return passed_in_terms(classes, grades, [term]).drop("term")
