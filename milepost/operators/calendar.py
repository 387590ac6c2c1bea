"""Term calendar operators: term bounds, reported terms and per-term parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.columns import fail_unless


def term_bounds(calendar: DataFrame) -> DataFrame:
    """Each term's begin and end dates and the first day of the following term.

    The calendar is a lookup table, so this self join is a broadcast join of
    a few dozen rows.
    """
    following = calendar.select(
        F.col("term").alias("_next"), F.col("begin_date").alias("next_begin_date")
    )
    return calendar.join(following, calendar["next_term"] == F.col("_next"), "left").select(
        "term", "begin_date", "end_date", "next_begin_date"
    )


def with_session_dates(calendar: DataFrame, sessions: DataFrame, session: int = 1) -> DataFrame:
    """The calendar with each term's dates taken from one of its sessions, by default the main one.

    `sessions` has session_key (the term, a space and the session's number), begin_date and end_date. Repeated
    rows count once; a session with two different begin or end dates fails the job, naming it. A term without
    the session has no dates, and awards of that term, or of the one before it, then fail.
    """

    def only(name: str) -> Column:
        message = F.concat(F.lit(f"session has more than one {name}: "), F.col("_key"))
        return fail_unless(F.min(name).eqNullSafe(F.max(name)), message, F.min(name)).alias(name)

    dates = sessions.groupBy(F.trim("session_key").alias("_key")).agg(only("begin_date"), only("end_date"))
    own = calendar.drop("begin_date", "end_date").withColumn("_key", F.concat("term", F.lit(f" {session}")))
    return own.join(dates, "_key", "left").select(calendar.columns)


def reported_terms(reported: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct terms present in a reported table, numbered in term order.

    The distinct runs as a partial and final aggregate over the facts; only
    the distinct terms, bounded by the calendar, reach the numbering window,
    which is the one unpartitioned window of the library.
    """
    terms = reported.where(F.col("term").isNotNull()).select("term").distinct()
    bounds = term_bounds(calendar).join(
        calendar.select("term", "state_term"), "term"
    )
    numbered = terms.join(bounds, "term").withColumn(
        "term_number", F.row_number().over(Window.orderBy("term")).cast("int")
    )
    return numbered.select(
        "term_number", "term", "state_term", "begin_date", "end_date", "next_begin_date"
    )


@dataclass(frozen=True)
class TermParameters:
    """Scalar facts about the reporting term that every rule needs."""

    term: int
    reporting_year: int
    next_term: int
    next_begin_date: date


def term_parameters(calendar: DataFrame, term: int) -> TermParameters:
    """Look up term T's reporting year and the next term's first day.

    Fails, naming the term, if T or the term after it is missing. Reads one
    row of the fixed-size calendar.
    """
    rows = (
        term_bounds(calendar)
        .join(calendar.select("term", "reporting_year", "next_term"), "term")
        .where(F.col("term") == F.lit(term))
        .collect()
    )
    if not rows:
        raise ValueError(f"term {term} is missing from the term calendar")
    row = rows[0]
    if row["next_begin_date"] is None:
        raise ValueError(
            f"the term after {term} ({row['next_term']}) is missing from the term calendar"
        )
    return TermParameters(term, row["reporting_year"], row["next_term"], row["next_begin_date"])


def terms_between(calendar: DataFrame, first: int, last: int) -> list[int]:
    """The calendar's terms from first to last, ascending (a bounded lookup)."""
    rows = (
        calendar.where((F.col("term") >= first) & (F.col("term") <= last))
        .select("term")
        .orderBy("term")
        .collect()
    )
    return [r["term"] for r in rows]
