"""Continuous-enrollment spells: where a student's current run of enrollment began.

History is at most one row per student and reported term, so every
per-student group here is bounded by the term calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.gains import latest_before


def spell_starts_recent(history: DataFrame, term: int, year: int, gap_years: int = 2) -> DataFrame:
    """ESOL rule: the oldest history term, unless there is no history or any
    history year is gap_years or more before the reporting year of T."""
    per_student = history.groupBy("student_id").agg(
        F.min("term").alias("oldest"),
        F.count("term").alias("n"),
        F.max((F.col("reporting_year") <= F.lit(year - gap_years)).cast("int")).alias("old"),
    )
    start = F.when((F.col("n") == 0) | (F.col("old") == 1), F.lit(term)).otherwise(F.col("oldest"))
    return per_student.select("student_id", start.cast("int").alias("start_term"))


def spell_starts_gap(history: DataFrame, term: int, year: int, gap_years: int = 2) -> DataFrame:
    """ABE rule, gaps and islands: the first term of the unbroken run of years reaching T.

    Walking from the newest history term back, the run breaks before the
    first term whose reporting year is gap_years or more below the previous
    term's. If the newest history year is already that far before T's year,
    or there is no history, the spell starts at T.
    """
    walk = Window.partitionBy("student_id").orderBy(F.col("term").desc())
    running = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_year = F.lag("reporting_year").over(walk)
    breaks = F.when(previous_year - F.col("reporting_year") >= gap_years, 1).otherwise(0)
    known = history.where(F.col("term").isNotNull())
    islands = known.withColumn("brk", breaks).withColumn("island", F.sum("brk").over(running))
    per_student = islands.groupBy("student_id").agg(
        F.max("reporting_year").alias("newest_year"),
        F.min(F.when(F.col("island") == 0, F.col("term"))).alias("run_start"),
    )
    students = history.select("student_id").distinct()
    start = F.when(
        F.col("newest_year").isNull() | (F.col("newest_year") <= F.lit(year - gap_years)),
        F.lit(term),
    ).otherwise(F.col("run_start"))
    return students.join(per_student, "student_id", "left").select(
        "student_id", start.cast("int").alias("start_term")
    )


def spell_start_dates(spells: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Earliest registration among the student's enrollments in the spell's first term."""
    firsts = enrollments.select(
        "student_id", F.col("term").alias("start_term"), "registration_date"
    )
    return (
        spells.join(firsts, ["student_id", "start_term"])
        .groupBy("student_id")
        .agg(F.min("registration_date").alias("start_date"))
    )


def with_spell_starts(classes: DataFrame, history: DataFrame, gap_years: int = 2) -> DataFrame:
    """Give each class the start of the student's current ESOL and ABE spells at the class's term.

    `classes` have student_id, term, the term's reporting_year and any_esol; `history` has each student's
    reported terms by program. Adds esol_recent_start, esol_gap_start, abe_recent_start and abe_gap_start: the results of both
    rules above for each program. Those for ESOL are NULL for students without any ESOL class.

    One pass over each student's history in the order of terms serves all terms: the oldest and newest years
    so far, and the first term of the run of years that is still unbroken, are all that the rules need.
    """
    terms = Window.partitionBy("student_id", "program").orderBy("term")
    unbroken = F.col("reporting_year") - F.lag("reporting_year").over(terms) < gap_years
    facts = {
        "oldest": -F.col("term"),  # the pass keeps the largest value of each
        "oldest_year": -F.col("reporting_year"),
        "newest_year": F.col("reporting_year"),
        "run": F.when(F.coalesce(unbroken, F.lit(False)), None).otherwise(F.col("term")),
    }
    reports = history.select("student_id", "program", "term", *[c.cast("int").alias(name) for name, c in facts.items()])
    carried = {f"{p}_{name}": F.when(F.col("program") == p.upper(), F.col(name)) for p in ("esol", "abe") for name in facts}
    # terms are doubled, so that a report falls after the classes of its own term
    reported = reports.select("student_id", (F.col("term") * 2 + 1).alias("t_date"), *[c.alias(n) for n, c in carried.items()])
    swept = latest_before(classes.withColumn("_t", F.col("term") * 2), reported, ["student_id"], "_t", list(carried))

    def start(p: str, year: str, first: Column) -> Column:
        old = F.col(f"{p}_{year}").isNull() | (F.abs(f"{p}_{year}") <= F.col("reporting_year") - gap_years)
        found = F.when(old, F.col("term")).otherwise(first)
        return F.when(F.col("any_esol"), found) if p == "esol" else found

    starts = {f"{p}_recent_start": start(p, "oldest_year", -F.col(f"{p}_oldest")) for p in ("esol", "abe")}
    starts |= {f"{p}_gap_start": start(p, "newest_year", F.col(f"{p}_run")) for p in ("esol", "abe")}
    return swept.select(*classes.columns, *[c.alias(n) for n, c in starts.items()])
