"""Assessment operators: valid sittings, baseline scores and ESOL designations.

Assessments is the largest table and one placeholder student may hold a
large share of it. Every per-student step therefore first reduces sittings
to at most one row per student, skill and test day with a grouped aggregate
(which combines map-side before the shuffle), so the rows any student brings
to a join are bounded by the calendar, not by how many sittings were entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_casas(assessments: DataFrame) -> DataFrame:
    """Valid CASAS sittings with modality R (form contains R) or L (any other form)."""
    return assessments.where((F.col("test_type") == "CASA") & (F.col("score") > 0)).select(
        "subtest_isn",
        "student_id",
        "form",
        "score",
        "test_date",
        F.when(F.col("form").contains("R"), F.lit("R")).otherwise(F.lit("L")).alias("modality"),
    )


def valid_tabe(assessments: DataFrame) -> DataFrame:
    """Valid TABE sittings; a sitting entered twice under new keys counts once."""
    return (
        assessments.where((F.col("test_type") == "TABE") & (F.col("score") > 0))
        .select("student_id", "form", "subject", "score", "test_date")
        .distinct()
    )


def baseline_scores(start_dates: DataFrame, casas: DataFrame) -> DataFrame:
    """Backward as-of join: latest R and L score on or before each spell start date.

    On equal dates the higher score wins. Sittings are first reduced to the
    best score per student, modality and day.
    """
    days = casas.groupBy("student_id", "modality", "test_date").agg(F.max("score").alias("score"))
    eligible = days.join(start_dates, "student_id").where(F.col("test_date") <= F.col("start_date"))
    latest = eligible.groupBy("student_id", "modality").agg(
        F.max_by("score", "test_date").alias("score"), F.max("test_date").alias("test_date")
    )
    return latest.select("student_id", "modality", "score", "test_date")


def designations(
    baseline: DataFrame, spells: DataFrame, term: int, cutover: int
) -> DataFrame:
    """Designate the weaker skill, L or R (a tie gives R); older spells are forced to R."""
    pivot = baseline.groupBy("student_id").agg(
        F.max(F.when(F.col("modality") == "R", F.col("score"))).alias("reading"),
        F.max(F.when(F.col("modality") == "L", F.col("score"))).alias("listening"),
    )
    weaker = (
        F.when(F.col("reading").isNull(), F.lit("L"))
        .when(F.col("listening").isNull(), F.lit("R"))
        .when(F.col("listening") < F.col("reading"), F.lit("L"))
        .otherwise(F.lit("R"))
    )
    designated = pivot.join(spells, "student_id", "left")
    if term >= cutover:
        forced = F.col("start_term").isNotNull() & (F.col("start_term") < F.lit(cutover))
        designation = F.when(forced, F.lit("R")).otherwise(weaker)
    else:
        designation = weaker
    return designated.select("student_id", designation.alias("designation"))


def designated_tests(designated: DataFrame, casas: DataFrame) -> DataFrame:
    """Theta join: each designated student's valid CASAS sittings whose form holds the letter."""
    return casas.join(designated, "student_id").where(
        F.col("form").contains(F.col("designation"))
    ).select("student_id", "subtest_isn", "score", "test_date")
