"""Helpers to compare DataFrames with expected rows as multisets."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal


def _plain(value):
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def rows_of(df, columns=None) -> Counter:
    """Rows of a Spark DataFrame as a multiset of plain tuples."""
    cols = columns or df.columns
    return Counter(tuple(_plain(r[c]) for c in cols) for r in df.select(*cols).collect())


def tuples(rows) -> Counter:
    return Counter(tuple(_plain(v) for v in r) for r in rows)
