"""The steps of the award rules for one reporting term, each as a table of its own.

`TermRun` declares the intermediates by which a term's awards can be followed and explained: enrollments,
spells, designations, windows, tests and held letters. Nothing is collected except the term's own calendar
row. The awards themselves come from `milepost.plans.award_runs`, which takes the same steps for many terms
and rule sets at once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import config
from milepost.config import ABE, ESOL, GainProgram
from milepost.operators import allocation, assessment, calendar, completion, enrollment, gains, held, spells
from milepost.plans.award_runs import AWARD_COLUMNS, AwardRuns
from milepost.sources.tables import Tables

ESOL_KEYS = ("student_id",)
ABE_KEYS = ("student_id", "subject")


def _steps(program: GainProgram) -> list[tuple]:
    return [(subject, b.level, b.upper, letters[b.level]) for subject, letters in program.letters for b in program.bands]


class TermRun:
    """The steps and awards of one term T over one set of tables."""

    def __init__(self, tables: Tables, term: int = config.DEFAULT_TERM, cutover: int = config.DEFAULT_TERM):
        self.tables = tables
        self.term = term
        self.cutover = cutover

    # Calendar

    @cached_property
    def params(self) -> calendar.TermParameters:
        return calendar.term_parameters(self.tables.calendar, self.term)

    # Enrollments and spells

    @cached_property
    def registrations(self) -> DataFrame:
        return enrollment.registration_dates(self.tables.class_log)

    @cached_property
    def esol_enrollments(self) -> DataFrame:
        t = self.tables
        return enrollment.esol_enrollments(t.classes, t.courses, t.award_catalog, self.registrations)

    @cached_property
    def abe_enrollments(self) -> DataFrame:
        t = self.tables
        return enrollment.abe_enrollments(t.classes, t.courses, t.course_subjects, self.registrations)

    @cached_property
    def esol_history(self) -> DataFrame:
        t = self.tables
        return enrollment.esol_history(self.esol_enrollments, t.reported_enrollments, t.calendar, self.term)

    @cached_property
    def abe_history(self) -> DataFrame:
        t = self.tables
        return enrollment.abe_history(self.abe_enrollments, t.reported_enrollments, t.calendar, self.term)

    @cached_property
    def esol_spells(self) -> DataFrame:
        return spells.spell_starts_recent(self.esol_history, self.term, self.params.reporting_year)

    @cached_property
    def abe_spells(self) -> DataFrame:
        return spells.spell_starts_gap(self.abe_history, self.term, self.params.reporting_year)

    @cached_property
    def esol_start_dates(self) -> DataFrame:
        return spells.spell_start_dates(self.esol_spells, self.esol_enrollments)

    # Assessments

    @cached_property
    def casas(self) -> DataFrame:
        return assessment.valid_casas(self.tables.assessments)

    @cached_property
    def tabe(self) -> DataFrame:
        return assessment.valid_tabe(self.tables.assessments)

    @cached_property
    def baseline(self) -> DataFrame:
        return assessment.baseline_scores(self.esol_start_dates, self.casas)

    @cached_property
    def designations(self) -> DataFrame:
        return assessment.designations(self.baseline, self.esol_spells, self.term, self.cutover)

    @cached_property
    def designated_tests(self) -> DataFrame:
        return assessment.designated_tests(self.designations, self.casas)

    @cached_property
    def esol_test_days(self) -> DataFrame:
        return gains.designated_test_days(self.casas, self.designations, config.ESOL_BANDS)

    @cached_property
    def abe_test_days(self) -> DataFrame:
        return gains.test_days(self.tabe, ABE_KEYS, config.ABE_BANDS)

    # ESOL level gains

    def esol_windows(self, start: str = ESOL.window_start) -> DataFrame:
        return gains.course_windows(
            self.esol_enrollments, self.term, self.params.next_begin_date, ESOL_KEYS, start
        )

    def esol_qualified(self, start: str = ESOL.window_start) -> DataFrame:
        return gains.pretest_qualified(
            self.esol_windows(start), self.esol_test_days, ESOL_KEYS, ESOL.pretest_months
        )

    def esol_posttests(self, start: str = ESOL.window_start) -> DataFrame:
        return gains.latest_posttests(self.esol_qualified(start), self.esol_test_days, ESOL_KEYS)

    def esol_gains(self, start: str = ESOL.window_start) -> DataFrame:
        return gains.level_gains(self.esol_posttests(start), _steps(ESOL), ESOL_KEYS)

    # ABE level gains

    def abe_windows(self) -> DataFrame:
        return gains.course_windows(
            self.abe_enrollments, self.term, self.params.next_begin_date, ABE_KEYS, ABE.window_start
        )

    def abe_qualified(self) -> DataFrame:
        return gains.pretest_qualified(self.abe_windows(), self.abe_test_days, ABE_KEYS, ABE.pretest_months)

    def abe_posttests(self) -> DataFrame:
        return gains.latest_posttests(self.abe_qualified(), self.abe_test_days, ABE_KEYS)

    def abe_gains(self) -> DataFrame:
        return gains.level_gains(self.abe_posttests(), _steps(ABE), ABE_KEYS)

    # Held awards

    @cached_property
    def esol_held(self) -> DataFrame:
        return held.esol_held(self.tables.reported_awards, self.esol_spells, self.term)

    @cached_property
    def abe_held(self) -> DataFrame:
        return held.abe_held(self.tables.reported_awards, self.abe_spells, self.esol_spells, self.term)

    @cached_property
    def ahs_held(self) -> DataFrame:
        return held.ahs_held(self.tables.reported_awards, self.term)

    @cached_property
    def completion_held(self) -> DataFrame:
        return held.completion_held(self.tables.reported_awards, self.term)

    # Course-based inputs

    @cached_property
    def passing_grades(self) -> DataFrame:
        return completion.passing_grades(self.tables.codes, self.tables.code_attributes)

    @cached_property
    def passed(self) -> DataFrame:
        return completion.passed_courses(self.tables.classes, self.passing_grades, self.term)

    @cached_property
    def ladders(self) -> DataFrame:
        return allocation.award_ladders(self.tables.award_catalog, self.term)

    @cached_property
    def ahs_passes(self) -> DataFrame:
        return allocation.ahs_passes(self.passed, self.tables.courses)

    @cached_property
    def prefix_matches(self) -> DataFrame:
        return allocation.prefix_matches(self.ahs_passes.select("course_id"), self.ladders)

    # Awards

    def awards(self, *programs: str, window_start: str = ESOL.window_start) -> DataFrame:
        """New awards of T in the given programs, or in all of them."""
        rules = replace(config.RULES, esol=replace(ESOL, window_start=window_start))
        runs = AwardRuns(self.tables, [self.term], {"": rules}, self.cutover)
        if programs == ("AHS",):
            return runs.ahs_awards
        found = runs.awards() if not programs else runs.earned.where(F.col("program").isin(*programs))
        return found.select(*AWARD_COLUMNS)
