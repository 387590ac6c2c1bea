"""Adult-high-school awards: ordered allocation of ladder letters to passed courses.

A passed course takes the first letter of its matching ladders that the
student does not hold yet, and that letter then counts as held. The order
of passes matters, so the allocation is a fold over each student's passes,
sorted by term, grade date and course. The fold runs as one
`aggregate` expression per student; its state is that student's held
letters and awards. Only passes that can still earn a letter enter the
fold (see `useful_passes`), so its input is bounded by the catalog, not by
how many passes a student has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.config import CIP_AHS, ICS_AHS
from milepost.functions.columns import letter_key
from milepost.operators.enrollment import in_force
from milepost.operators.lookups import bounded_broadcast

_AWARD = "struct<letter:string,completion_date:date,term:int>"


def ladders_by_term(catalog: DataFrame, terms: list[int]) -> DataFrame:
    """Letter ladders in force at each term: per course prefix, letters by ascending sequence.

    The prefix is the catalog course ID with every '*' removed. Missing
    sequence numbers are skipped; of two rows on one sequence number only the
    greatest letter stays.
    """
    rows = (
        catalog.where((F.col("point_type") == "LS") & F.col("letter").isNotNull() & F.col("seq").isNotNull())
        .withColumn("term", F.explode(F.lit(terms)))
        .where(in_force(F.col("term"), F.col("eff_term"), F.col("end_term")))
        .withColumn("prefix", F.replace(F.col("course_id"), F.lit("*"), F.lit("")))
    )
    slots = rows.groupBy("term", "prefix", "seq").agg(F.max("letter").alias("letter"))
    ladders = slots.groupBy("term", "prefix").agg(
        F.sort_array(F.collect_list(F.struct("seq", "letter"))).alias("steps")
    )
    return ladders.select("term", "prefix", F.transform("steps", lambda s: s["letter"]).alias("letters"))


def award_ladders(catalog: DataFrame, term: int) -> DataFrame:
    """The letter ladders in force at one term."""
    return ladders_by_term(catalog, [term]).drop("term")


def ahs_passes(passed: DataFrame, courses: DataFrame) -> DataFrame:
    """Passes in courses that have some version in the adult-high-school category."""
    ahs_courses = courses.where(F.col("ics") == ICS_AHS).select("course_id")
    return passed.join(ahs_courses, "course_id", "left_semi")


def prefix_matches(course_ids: DataFrame, ladders: DataFrame) -> DataFrame:
    """Prefix join: every ladder whose prefix starts each course ID.

    Each course ID is expanded into its own prefixes (lengths 0..n), so the
    match is an equi-join on the prefix rather than a nested loop.
    """
    prefixes = course_ids.select("course_id").distinct().select(
        "course_id",
        F.explode(F.sequence(F.lit(0), F.length("course_id"))).alias("n"),
    ).select("course_id", F.left(F.col("course_id"), F.col("n")).alias("prefix"))
    return prefixes.join(ladders.select("prefix"), "prefix").select("course_id", "prefix").distinct()


def course_candidates(courses: DataFrame, catalog: DataFrame, terms: list[int]) -> DataFrame:
    """Each adult-high-school course's candidate letters at each term.

    A course's ladders come in the order of their prefixes, each with its letters in order.
    """
    ladders = ladders_by_term(catalog, terms)
    matches = prefix_matches(courses.where(F.col("ics") == ICS_AHS), ladders)
    per_course = matches.join(ladders, "prefix").groupBy("term", "course_id").agg(
        F.sort_array(F.collect_list(F.struct("prefix", "letters"))).alias("ladders")
    )
    return per_course.select(
        "term", "course_id", F.flatten(F.transform("ladders", lambda l: l["letters"])).alias("candidates")
    )


def useful_passes(passes: DataFrame, candidates: DataFrame) -> DataFrame:
    """The passes that can still earn a letter: per student, term and course, the first |C|.

    All passes of one course in one term share its candidate letters C. Held letters only
    grow and each award takes a distinct letter of C, so by the (|C|+1)-th
    pass every letter of C is held and later passes earn nothing; dropping them changes no award. The
    longest candidate list (one number, read from the catalog-sized candidates) bounds the numbering, which is
    therefore planned as a group limit that trims each map task before the shuffle, so a
    student with a great many passes sends only a bounded number on.
    """
    candidates = bounded_broadcast(candidates)
    most = candidates.agg(F.max(F.size("candidates"))).collect()[0][0] or 0
    order = Window.partitionBy("student_id", "term", "course_id").orderBy("grade_date")
    numbered = passes.join(candidates, ["term", "course_id"]).withColumn("n", F.row_number().over(order))
    return numbered.where(F.col("n") <= F.lit(most)).where(F.col("n") <= F.size("candidates")).drop("n")


def allocate_letters(passes: DataFrame, candidates: DataFrame, reported: DataFrame) -> DataFrame:
    """Fold each student's passes in order of term and date, awarding the first candidate letter not held.

    A letter is held in a term if it was reported for an earlier one, or awarded to an earlier pass.
    """
    per_student = useful_passes(passes, candidates).groupBy("student_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "grade_date", "course_id", "candidates"))).alias("passes")
    )
    letters = reported.where((F.col("cip_code") == CIP_AHS) & F.col("term").isNotNull())
    first_reports = letters.groupBy("student_id", letter_key("letter").alias("letter")).agg(F.min("term").alias("term"))
    held = first_reports.groupBy("student_id").agg(F.collect_list(F.struct("letter", "term")).alias("reports"))
    start = F.struct(
        F.array().cast("array<string>").alias("awarded"), F.array().cast(f"array<{_AWARD}>").alias("out")
    )

    def step(acc, p):
        reported_before = F.transform(F.filter("reports", lambda r: r["term"] < p["term"]), lambda r: r["letter"])
        taken = F.concat(acc["awarded"], F.coalesce(reported_before, F.array().cast("array<string>")))
        pick = F.get(F.filter(p["candidates"], lambda x: ~F.array_contains(taken, x)), 0)
        award = F.struct(pick.alias("letter"), p["grade_date"].alias("completion_date"), p["term"].alias("term"))
        more = F.struct(
            F.array_append(acc["awarded"], pick).alias("awarded"), F.array_append(acc["out"], award).alias("out")
        )
        return F.when(pick.isNull(), acc).otherwise(more)

    folded = per_student.join(held, "student_id", "left").select(
        "student_id", F.inline(F.aggregate("passes", start, step)["out"])
    )
    return folded.select(
        "student_id", F.lit(CIP_AHS).alias("cip_code"), "letter", "completion_date", F.lit("AHS").alias("program"), "term"
    )
