"""Enrollment operators: registration dates, course versions and program enrollments.

All joins here are keyed by student (and section); course and catalog
versions are lookup tables joined by broadcast with an effective-term range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.config import ESOL_EXCLUDED_LEVELS, ESOL_LEVEL_CODES, ICS_ABE, ICS_ESOL, OPEN_END_TERM
from milepost.functions.columns import fail_unless


def in_force(at: Column, eff_term: Column, end_term: Column) -> Column:
    """A version is in force at a term when eff_term <= term <= end_term (NULL end never)."""
    return (eff_term <= at) & (at <= end_term)


def effective_join(
    facts: DataFrame, dim: DataFrame, key: str, at: str, how: str = "inner"
) -> DataFrame:
    """Join each fact to every dimension version in force at the fact's term.

    The dimension is a lookup table (already size-checked for broadcast); the
    range test rides on the equi-join key as a residual condition.
    """
    d = dim.alias("_dim")
    f = facts.alias("_fact")
    cond = (F.col(f"_fact.{key}") == F.col(f"_dim.{key}")) & in_force(
        F.col(f"_fact.{at}"), F.col("_dim.eff_term"), F.col("_dim.end_term")
    )
    return f.join(d, cond, how)


def registration_dates(class_log: DataFrame) -> DataFrame:
    """Latest add date per student and class section.

    A plain grouped max: the partial aggregate collapses repeated and late
    adds before the shuffle, so a student with many log rows costs little.
    """
    return (
        class_log.where(F.col("action") == "A")
        .groupBy("student_id", "section_id")
        .agg(F.max("log_date").alias("registration_date"))
    )


def class_course_versions(classes: DataFrame, courses: DataFrame) -> DataFrame:
    """Each class with every course version in force at its term."""
    joined = effective_join(classes, courses, "course_id", "term")
    return joined.select(
        F.col("_fact.class_isn").alias("class_isn"),
        F.col("_fact.student_id").alias("student_id"),
        F.col("_fact.course_id").alias("course_id"),
        F.col("_fact.term").alias("term"),
        F.col("_dim.ics").alias("ics"),
        F.col("_dim.eff_term").alias("eff_term"),
    )


def added_in_category(classes: DataFrame, courses: DataFrame, ics: tuple) -> DataFrame:
    """Added classes whose course has a version in one of the categories at the class term."""
    versions = courses.where(F.col("ics").isin(*ics))
    added = classes.where(F.col("txn_type") == "A")
    return effective_join(added, versions, "course_id", "term", "left_semi").select(
        "student_id", "course_id", "term", "section_id", "attendance_date", "grade_date"
    )


def esol_level(level_code: Column) -> Column:
    """ESOL level codes B..G are levels 0..5; any other code is level 0."""
    codes = F.expr(f"array({', '.join(repr(c) for c in ESOL_LEVEL_CODES)})")
    return F.greatest(F.array_position(codes, level_code) - 1, F.lit(0)).cast("int")


def initial_levels(catalog: DataFrame) -> DataFrame:
    """Catalog rows that give an ESOL course its initial level."""
    valid = F.col("level_code").isNotNull() & ~F.col("level_code").isin(*ESOL_EXCLUDED_LEVELS)
    return catalog.where((F.col("point_type") == "AF") & valid).select("course_id", "level_code", "eff_term", "end_term")


def placed_classes(classes: DataFrame, courses: DataFrame, catalog: DataFrame, subjects: DataFrame) -> DataFrame:
    """The ESOL and ABE classes among those given, with program, subject (NULL in ESOL) and level code.

    A class has a row for each of its course's levels in force, and for each of its subjects.
    """
    esol = initial_levels(catalog).select("*", F.lit("ESOL").alias("program"), F.lit(None).cast("string").alias("subject"))
    abe = subjects.select("*", F.lit("ABE").alias("program"), F.lit(0).alias("eff_term"), F.lit(OPEN_END_TERM).alias("end_term"))
    placed = effective_join(classes, esol.unionByName(abe), "course_id", "term").select(
        "_fact.*", "_dim.program", "_dim.subject", "_dim.level_code"
    )
    program = F.when(F.col("ics").isin(*ICS_ESOL), "ESOL").when(F.col("ics").isin(*ICS_ABE), "ABE")
    versions = courses.select("course_id", "eff_term", "end_term", program.alias("v_program")).where("v_program IS NOT NULL")
    p, v = placed.alias("p"), versions.alias("v")
    same = (F.col("p.course_id") == F.col("v.course_id")) & (F.col("program") == F.col("v_program"))
    return p.join(v, same & in_force(F.col("term"), F.col("eff_term"), F.col("end_term")), "left_semi").select(
        "program", "student_id", "course_id", "term", "section_id", "attendance_date", "subject", "level_code", "grade_date"
    )


def has_abe_level() -> Column:
    """Whether an ABE course subject has a level code from 1 to 4."""
    return F.coalesce(F.col("level_code").isin("1", "2", "3", "4"), F.lit(False))


def abe_level() -> Column:
    """ABE level codes 1..4 are levels 0..3; any other code fails the job, naming the course."""
    problem = F.concat(
        F.lit("ABE level code outside 1..4: '"),
        F.coalesce(F.col("level_code"), F.lit("NULL")),
        F.lit("' for course "),
        F.col("course_id"),
    )
    return fail_unless(has_abe_level(), problem, F.col("level_code").try_cast("int") - 1).cast("int")


def esol_enrollments(
    classes: DataFrame, courses: DataFrame, catalog: DataFrame, registrations: DataFrame
) -> DataFrame:
    """ESOL enrollments of all terms with registration date and initial level."""
    added = added_in_category(classes, courses, ICS_ESOL)
    with_level = effective_join(added, initial_levels(catalog), "course_id", "term").select(
        "_fact.*", F.col("_dim.level_code").alias("level_code")
    )
    keyed = with_level.join(registrations, ["student_id", "section_id"])
    return keyed.select(
        "student_id",
        "course_id",
        "term",
        "section_id",
        "registration_date",
        "attendance_date",
        "level_code",
        esol_level(F.col("level_code")).alias("level"),
        "grade_date",
    ).distinct()


def abe_enrollments(
    classes: DataFrame, courses: DataFrame, subjects: DataFrame, registrations: DataFrame
) -> DataFrame:
    """ABE enrollments of all terms with registration date, subject and initial level.

    A qualifying class whose level code is not 1..4 fails the job, naming it.
    """
    added = added_in_category(classes, courses, ICS_ABE)
    with_subject = added.join(subjects, "course_id")
    keyed = with_subject.join(registrations, ["student_id", "section_id"])
    return keyed.select(
        "student_id",
        "course_id",
        "term",
        "section_id",
        "registration_date",
        "attendance_date",
        "subject",
        "level_code",
        abe_level().alias("level"),
        "grade_date",
    ).distinct()


def reported_program() -> Column:
    """The program whose history a reported enrollment belongs to: ESOL (with a valid initial level), ABE or NULL."""
    valid = F.col("level_code").isNotNull() & ~F.col("level_code").isin(*ESOL_EXCLUDED_LEVELS)
    return F.when(F.col("ics").isin(*ICS_ESOL) & valid, "ESOL").when(F.col("ics").isin(*ICS_ABE), "ABE")


def enrollment_history(
    enrollments: DataFrame,
    reported: DataFrame,
    calendar: DataFrame,
    ics: tuple,
    term: int,
    excluded_levels: tuple | None = None,
) -> DataFrame:
    """Each enrolled student's state-reported terms before T, with reporting years.

    Students without history keep one row with NULL term and year. Both the
    student list and the history are reduced by aggregates before the join,
    so each student contributes at most one row per reported term.
    """
    students = enrollments.select("student_id").distinct()
    rows = reported.where(
        F.col("ics").isin(*ics) & F.col("term").isNotNull() & (F.col("term") < F.lit(term))
    )
    if excluded_levels is not None:
        rows = rows.where(
            F.col("level_code").isNotNull() & ~F.col("level_code").isin(*excluded_levels)
        )
    history = (
        rows.select("student_id", "term")
        .distinct()
        .join(calendar.select("term", "reporting_year"), "term")
    )
    return students.join(history, "student_id", "left").select(
        "student_id", "term", "reporting_year"
    )


def esol_history(enrollments, reported, calendar, term):
    """ESOL history: category 13204 with a valid initial level."""
    return enrollment_history(
        enrollments, reported, calendar, ICS_ESOL, term, ESOL_EXCLUDED_LEVELS
    )


def abe_history(enrollments, reported, calendar, term):
    """ABE history: the ABE categories, any level."""
    return enrollment_history(enrollments, reported, calendar, ICS_ABE, term)
