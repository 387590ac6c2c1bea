"""Small fact tables built in the tests, over the real lookup tables.

All students, classes, tests and reports here are made up for the tests.
Facts are given as plain tuples and stored as text, as the source system
stores them, so every test also exercises the typed loads.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from milepost.sources.schemas import LOOKUP_TABLES, RAW_SCHEMAS
from milepost.sources.tables import Tables, read_table
from tests.conftest import data_dir

# State codes of the terms used below.
STATE = {20152: "315", 20153: "115", 20161: "215", 20162: "316", 20163: "116", 20171: "216", 20172: "317"}


class Facts:
    """Builder of one synthetic data set; call tables() when done."""

    def __init__(self) -> None:
        self.rows = {name: [] for name in RAW_SCHEMAS if name not in LOOKUP_TABLES}
        self._isn = 0

    def _next(self) -> int:
        self._isn += 1
        return self._isn

    def enroll(self, student, course, term, section, registered, txn="A", grade=None, grade_date=None):
        """A class row plus its registration-log add."""
        self.rows["classes"].append(
            (self._next(), student, course, str(term), section, txn, registered, grade, grade_date)
        )
        self.rows["class_log"].append((student, section, "A", registered))
        return self

    def test(self, student, test_type, form, subject, score, date):
        self.rows["assessments"].append(
            (self._next(), student, test_type, form, subject, Decimal(str(score)), date)
        )
        return self

    def reported_enrollment(self, student, term, ics, level_code):
        self.rows["reported_enrollments"].append((student, STATE[term], ics, level_code))
        return self

    def reported_award(self, student, term, cip, letter, submission="E"):
        self.rows["reported_awards"].append((student, STATE[term], cip, letter, submission))
        return self

    def tables(self, spark: SparkSession) -> Tables:
        lookups = data_dir("sf0.01")
        raw = {name: read_table(spark, lookups, name) for name in LOOKUP_TABLES}
        for name, rows in self.rows.items():
            raw[name] = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        return Tables(spark, raw)
