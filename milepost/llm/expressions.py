"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed once, also if lambdas in it use the value."""
    return F.get(F.transform(F.array(value), result), F.lit(0))
