"""Awards already held: letters reported to the state in earlier terms.

Each program searches a different span of terms (its own spell, the earlier
of two spells, or all earlier terms). The span joins on student with a term
range as residual condition; every result is a distinct (student, letter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.config import CIP_ABE, CIP_AHS, CIP_ESOL, NO_AWARD_LETTER
from milepost.functions.columns import letter_key


def _reported_before(reported: DataFrame, term: int) -> DataFrame:
    return reported.where(F.col("term").isNotNull() & (F.col("term") < F.lit(term))).withColumn(
        "letter", letter_key("letter")
    )


def _in_spell(rows: DataFrame, starts: DataFrame) -> DataFrame:
    spans = starts.select("student_id", F.col("start_term").alias("_start"))
    return rows.join(spans, "student_id").where(F.col("term") >= F.col("_start"))


def esol_held(reported: DataFrame, esol_spells: DataFrame, term: int) -> DataFrame:
    """ESOL letters reported within the current ESOL spell, before T.

    Submission type LE is not a report of this kind; NULL types are left out too.
    """
    rows = _reported_before(reported, term).where(
        (F.col("cip_code") == CIP_ESOL)
        & (F.col("letter") != NO_AWARD_LETTER)
        & F.col("submission_type").isNotNull()
        & (F.col("submission_type") != "LE")
    )
    return _in_spell(rows, esol_spells).select("student_id", "letter").distinct()


def abe_held(
    reported: DataFrame, abe_spells: DataFrame, esol_spells: DataFrame, term: int
) -> DataFrame:
    """ABE letters reported since the earlier of the ABE and ESOL spell starts, before T."""
    starts = (
        abe_spells.select("student_id", F.col("start_term").alias("abe"))
        .join(esol_spells.select("student_id", F.col("start_term").alias("esol")), "student_id", "full")
        .select("student_id", F.least("abe", "esol").alias("start_term"))
    )
    rows = _reported_before(reported, term).where(
        (F.col("cip_code") == CIP_ABE) & (F.col("letter") != NO_AWARD_LETTER)
    )
    return _in_spell(rows, starts).select("student_id", "letter").distinct()


def ahs_held(reported: DataFrame, term: int) -> DataFrame:
    """Adult-high-school letters reported in any term before T."""
    rows = _reported_before(reported, term).where(
        (F.col("cip_code") == CIP_AHS) & (F.col("letter") != NO_AWARD_LETTER)
    )
    return rows.select("student_id", "letter").distinct()


def completion_held(reported: DataFrame, term: int) -> DataFrame:
    """Letters reported under any award code before T ('Z' included); they block completions."""
    return _reported_before(reported, term).select("student_id", "letter").distinct()
