"""Column expressions shared by the operators; all are Spark built-ins."""

from milepost.functions.columns import (
    code,
    fail_unless,
    is_blank,
    lenient_date,
    letter_key,
    strict_date,
    text_id,
)
from milepost.functions.terms import next_term, reporting_year_of, state_term_of
from milepost.functions.widths import cp1252_storable

__all__ = [
    "code",
    "cp1252_storable",
    "fail_unless",
    "is_blank",
    "lenient_date",
    "letter_key",
    "next_term",
    "reporting_year_of",
    "state_term_of",
    "strict_date",
    "text_id",
]
