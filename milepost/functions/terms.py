"""Term arithmetic on five-digit terms YYYYS (S = 1 fall, 2 spring, 3 summer)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _year(term: Column) -> Column:
    return F.floor(term / 10).cast("int")


def _season(term: Column) -> Column:
    return (term % 10).cast("int")


def next_term(term: Column) -> Column:
    """The following term: summer rolls to the next year's fall (20153 to 20161)."""
    return F.when(_season(term) == 3, term + 8).otherwise(term + 1).cast("int")


def state_term_of(term: Column) -> Column:
    """State reporting code Syy of a term.

    Fall YYYY1 is 200 + (YYYY - 1) mod 100, spring 300 + YYYY mod 100 and
    summer 100 + YYYY mod 100; so 20161 is 215, 20162 is 316, 20153 is 115.
    The codes are join keys only; their numeric order is not chronological.
    """
    year = _year(term)
    season = _season(term)
    return (
        F.when(season == 1, F.lit(200) + F.pmod(year - 1, F.lit(100)))
        .when(season == 2, F.lit(300) + F.pmod(year, F.lit(100)))
        .when(season == 3, F.lit(100) + F.pmod(year, F.lit(100)))
        .cast("int")
    )


def reporting_year_of(label: Column) -> Column:
    """Reporting year from a label such as '2016-2017': its first four characters."""
    return F.substring(label, 1, 4).cast("int")
