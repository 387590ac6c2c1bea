"""The set of input tables of one run, read once and typed on first use.

A `Tables` wraps the stored tables (a folder of Parquet files, or frames
handed in by the caller) and exposes each one typed and normalized. Lookup
tables are size-checked once and then hinted for broadcast; fact tables are
never broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import calendar
from milepost.operators.lookups import bounded_broadcast
from milepost.sources import loaders
from milepost.sources.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one stored table from source/name.parquet with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source.rstrip('/')}/{name}.parquet")


class Tables:
    """Typed input tables of one run."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame]):
        self.spark = spark
        self._raw = raw

    @classmethod
    def from_path(cls, spark: SparkSession, source: str) -> Tables:
        """Tables stored as Parquet files named after the tables in one folder."""
        return cls(spark, _LazyFolder(spark, source))

    def with_typed(self, **frames: DataFrame) -> Tables:
        """The same tables with some of them given as their typed loads would give them."""
        out = Tables(self.spark, self._raw)
        out.__dict__.update(frames)
        return out

    def with_session_dates(self, sessions: DataFrame) -> Tables:
        """The same tables with terms dated by their main session (see calendar.with_session_dates)."""
        return self.with_typed(calendar=bounded_broadcast(calendar.with_session_dates(self.calendar, sessions)))

    def raw(self, name: str) -> DataFrame:
        return self._raw[name]

    # Lookup tables: fixed size, checked once, broadcast on join.

    @cached_property
    def calendar(self) -> DataFrame:
        return bounded_broadcast(loaders.term_calendar(self.raw("terms")))

    @cached_property
    def courses(self) -> DataFrame:
        return bounded_broadcast(loaders.load_courses(self.raw("courses")))

    @cached_property
    def award_catalog(self) -> DataFrame:
        return bounded_broadcast(loaders.load_award_catalog(self.raw("award_catalog")))

    @cached_property
    def course_subjects(self) -> DataFrame:
        return bounded_broadcast(loaders.load_course_subjects(self.raw("course_subjects")))

    @cached_property
    def codes(self) -> DataFrame:
        return bounded_broadcast(loaders.load_codes(self.raw("codes")))

    @cached_property
    def code_attributes(self) -> DataFrame:
        return bounded_broadcast(loaders.load_code_attributes(self.raw("code_attributes")))

    # Fact tables: grow with the number of students.

    @cached_property
    def classes(self) -> DataFrame:
        return loaders.load_classes(self.raw("classes"))

    @cached_property
    def class_log(self) -> DataFrame:
        return loaders.load_class_log(self.raw("class_log"))

    @cached_property
    def assessments(self) -> DataFrame:
        return loaders.load_assessments(self.raw("assessments"))

    @cached_property
    def reported_enrollments(self) -> DataFrame:
        return loaders.load_reported_enrollments(self.raw("reported_enrollments"), self.calendar)

    @cached_property
    def reported_awards(self) -> DataFrame:
        return loaders.load_reported_awards(self.raw("reported_awards"), self.calendar)

    @cached_property
    def award_feed(self) -> DataFrame:
        return self.raw("award_feed")


class _LazyFolder(dict):
    """Mapping of table name to its Parquet file in a folder, read on first access."""

    def __init__(self, spark: SparkSession, source: str):
        super().__init__()
        self._spark = spark
        self._source = source

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self._spark, self._source, name)
        self[name] = df
        return df
