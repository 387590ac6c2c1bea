"""Code normalization and text-to-date parsing.

Source systems store codes with stray case and trailing blanks, and dates as
eight-digit text. Normalizing once at load lets every later comparison be a
plain equality that Catalyst can push down and hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def code(c: Column | str) -> Column:
    """Upper-case a code and drop its trailing blanks; NULL stays NULL."""
    return F.upper(F.rtrim(_col(c)))


def letter_key(c: Column | str) -> Column:
    """Upper-case a letter and drop blanks on both sides, for held-award matching."""
    return F.upper(F.trim(_col(c)))


def text_id(c: Column | str) -> Column:
    """Trim an identifier, keeping its leading zeros."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when a text value is NULL or only blanks."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")


def lenient_date(c: Column | str) -> Column:
    """Date of a valid yyyyMMdd text, else NULL (blank, zeros, impossible dates).

    Eight digits are rearranged to ISO text and cast; the cast yields NULL
    for an impossible date such as 20150231, and for anything but digits
    except after the day, where it takes a blank or a T.
    """
    col = _col(c)
    iso = F.concat(F.substring(col, 1, 4), F.lit("-"), F.substring(col, 5, 2), F.lit("-"), F.substring(col, 7, 2))
    return F.when((F.length(col) == 8) & F.substring(col, 8, 1).between("0", "9"), iso.try_cast("date"))


def strict_date(c: Column | str, what: str) -> Column:
    """Date of a yyyyMMdd text; NULL stays NULL, anything else invalid fails the job."""
    col = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: '"), col, F.lit("'")))
    return F.coalesce(lenient_date(col), F.when(col.isNotNull(), failure))


def dated_or_fail(c: Column | str, what: str) -> Column:
    """A filter that keeps every row and fails the job at a date text that strict_date rejects.

    A projected column is not computed for rows that later filters drop, or if nobody reads it. As the
    first filter of a load, this check sees all rows.
    """
    return strict_date(c, what).isNotNull() | _col(c).isNull()


def fail_unless(ok: Column, message: Column, value: Column) -> Column:
    """Return value where ok holds; otherwise fail the job with message."""
    return F.when(ok, value).otherwise(F.raise_error(message))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
